"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from rotorline.session import configured
from rotorline.sources.folders import Folder

MAX_BROADCAST_BYTES = 8 << 20
MAX_BROADCAST_UNPACKED_BYTES = 64 << 20
MAX_BROADCAST_KEYS = 200_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset. It then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="rotorline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this application's subdirectory of the shared directory."""
    app_dir = f"rotorline-{spark.sparkContext.applicationId}"
    return f"{get_shared_dir(spark)}/{app_dir}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet once and read it back, so later steps benefit from column pruning."""
    return df.sparkSession.read.schema(df.schema).parquet(_store(df))


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Like ``materialize``, for a lookup table that will be joined to a much larger table.

    Spark cannot tell at planning time that an aggregate will be small, and would shuffle the large
    side of the join before the actual size is known.
    """
    return read_lookup(df.sparkSession, _store(df), df.schema)


def write_table_atomically(df: DataFrame, folder: Folder, name: str) -> None:
    """Atomically write ``df`` to ``folder`` as the Parquet table ``name``."""
    staging_name = f"_{name}-{uuid.uuid4().hex}"
    _write_parquet(df, f"{folder.path}/{staging_name}")
    folder.rename(staging_name, name)


def read_lookup(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table with a broadcast hint if small on disk and in memory, else a sort-merge hint.

    Spark only considers file size, which underestimates memory use for highly repetitive values.
    """
    df = spark.read.schema(schema).parquet(path)
    can_broadcast = (
        Folder(spark, path).size() <= MAX_BROADCAST_BYTES
        and _estimate_unpacked_bytes(df) <= MAX_BROADCAST_UNPACKED_BYTES
    )
    return df.hint("broadcast" if can_broadcast else "merge")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` with ``keys_df`` on ``key`` if there are few enough keys to broadcast.

    This only reduces shuffle input. The caller must still apply the exact join.
    """
    can_broadcast = keys_df.count() <= MAX_BROADCAST_KEYS
    return (
        df.join(F.broadcast(keys_df.select(key)), key, "left_semi")
        if can_broadcast
        else df
    )


def _store(df: DataFrame) -> str:
    path = new_workspace(df.sparkSession, "step")
    _write_parquet(df, path)
    return path


def _write_parquet(df: DataFrame, path: str) -> None:
    # Shuffle files are not needed after the write, so remove them without waiting for GC.
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path)


def _estimate_unpacked_bytes(small_df: DataFrame) -> int:
    row_sizes = small_df.select(
        _estimate_value_bytes(F.struct("*"), small_df.schema).alias("size")
    )
    return row_sizes.coalesce(1).agg(F.sum("size")).first()[0] or 0


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in a Spark row: an 8-byte slot plus any variable-length data."""
    slot_bytes = F.lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            slot_bytes,
        )
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _estimate_value_bytes(F.map_entries(value), ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        total = F.aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return slot_bytes + F.zeroifnull(total)
    if isinstance(kind, StringType | BinaryType):
        return slot_bytes + F.zeroifnull(F.octet_length(value))
    return slot_bytes
