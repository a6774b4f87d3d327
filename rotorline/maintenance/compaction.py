"""Compacts the small files written by a loader into a table optimized for time-range queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorline.functions import clock
from rotorline.schema import READING_KEY, READING_SCHEMA
from rotorline.sources.tables import AppendTable, VersionedTable


def daily_table(
    spark: SparkSession, path: str, schema: str = READING_SCHEMA
) -> VersionedTable:
    """Return a time-series table partitioned by UTC day, with files sorted by turbine and time."""
    return VersionedTable(
        spark, path, f"{schema}, event_day date", "event_day", READING_KEY
    )


def with_event_day(readings: DataFrame) -> DataFrame:
    """Add the ``daily_table`` partition column, which is null for rows without a timestamp."""
    return readings.withColumn("event_day", clock.utc_day("ts"))


def compact(landing: AppendTable, table: VersionedTable) -> None:
    """Merge new ``landing`` batches into ``table``, rewriting only the affected day partitions.

    The new version records which batches it contains, so an interrupted run is safe to retry.
    """
    base_version = table.current()
    pending_steps = [
        step for step in landing.steps() if not base_version.includes(step)
    ]
    if pending_steps:
        table.merge(with_event_day(landing.read(pending_steps)), *pending_steps)


def compute_daily_stats(table: VersionedTable) -> DataFrame:
    """Return row and turbine counts and id and timestamp ranges per day of a ``daily_table``."""
    return (
        table.read()
        .groupBy("event_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("turbine_id").alias("turbines"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
