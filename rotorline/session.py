"""Spark session setup and helpers for tuning parallelism and memory use."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# These settings do not affect results, so jobs can also run in an externally created session.
_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming and iterative jobs reuse plans whose generated code exceeds the default 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Unlike the default type, this has the statistics needed for data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Parquet data expands about 4x when loaded for a sort, so this gives tasks of about 256 MB.
_STORED_BYTES_PER_TASK = 64 << 20

# A hash table of full rows takes about 8x their Parquet size, and about 250 bytes per row.
_GROUPED_BYTES_PER_TASK = 16 << 20
_GROUPED_ROWS_PER_TASK = 1 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("rotorline").config(
        map=_DEFAULTS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless the user has already set it.

    Adaptive query execution coalesces small partitions, but never splits a sort's partitions.
    """
    setting = "spark.sql.shuffle.partitions"
    if spark.conf.get(setting, None) is None:
        num_tasks = max(
            spark.sparkContext.defaultParallelism, input_bytes // _STORED_BYTES_PER_TASK
        )
        spark.conf.set(setting, num_tasks)


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan across all cores by unique ``keys`` before expensive per-row work.

    Spark divides a small input into one split per core, but if it is a single Parquet row group,
    one of those splits gets every row. A scan with more splits than cores is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if df.rdd.getNumPartitions() <= num_cores
        else df
    )


@contextmanager
def configured(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Set a config value for the actions in the block, unless the user has already set it."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


@contextmanager
def sized_for_grouping(spark: SparkSession, rows: int) -> Iterator[None]:
    """Size the block's tasks to aggregate the given number of mostly distinct rows in memory."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(shuffle_partitions, rows // _GROUPED_ROWS_PER_TASK)
    with (
        configured(
            spark, "spark.sql.files.maxPartitionBytes", str(_GROUPED_BYTES_PER_TASK)
        ),
        configured(
            spark,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            str(num_tasks),
        ),
    ):
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions in the block. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
