"""Replaces old raw readings with hourly summaries of all 12 metrics."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorline.functions import clock
from rotorline.operators.domains import Domains
from rotorline.operators.summaries import Summary
from rotorline.schema import METRICS
from rotorline.sources.tables import VersionedTable

_HOURLY_KEYS = ("turbine_id", "hour_start")
_ARCHIVE_SUMMARY = Summary(_HOURLY_KEYS, METRICS)


def archive_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the hourly summary table, partitioned by month.

    An hour with late-arriving rows has one summary per retention run.
    """
    schema = f"turbine_id string, hour_start timestamp, {_ARCHIVE_SUMMARY.schema}, pass_no int, month date"
    return VersionedTable(spark, path, schema, "month", _HOURLY_KEYS)


def apply_retention(
    raw: VersionedTable, archive: VersionedTable, cutoff: datetime, domains: Domains
) -> None:
    """Roll up rows before ``cutoff`` into ``archive`` and delete them from the daily ``raw`` table.

    Summaries are committed before raw rows are deleted, and fully expired days are dropped without
    a rewrite. If interrupted in between, the retry reuses its ``pass_no`` and replaces its summaries.
    """
    is_expired = F.col("ts") < clock.timestamp_literal(cutoff)
    if cutoff.timestamp() % clock.HOUR:
        raise ValueError("the cutoff must fall on a whole UTC hour")
    raw_version = raw.current()
    archive_version = archive.current()
    last_day = (cutoff.astimezone(UTC) - timedelta(hours=1)).date().isoformat()
    days = [day for day in raw_version.partitions if day <= last_day]
    readings = raw.read(days, raw_version)
    step = raw_version.next_step("retention")
    if not archive_version.includes(step) and readings.filter(is_expired).isEmpty():
        return

    months = (
        set(archive_version.partitions) if archive_version.includes(step) else set()
    )
    months |= {f"{day[:-2]}01" for day in days}
    summaries = _aggregate_hourly(
        readings.filter(is_expired), _ARCHIVE_SUMMARY, domains
    ).withColumns(
        {"pass_no": F.lit(step.number), "month": clock.utc_month("hour_start")}
    )
    previous_summaries = archive.read(months, archive_version).filter(
        F.col("pass_no") != step.number
    )
    archive.replace(
        archive_version, months, summaries.unionByName(previous_summaries), step
    )
    raw.replace(
        raw_version, days, raw.read([last_day], raw_version).filter(~is_expired), step
    )


def compute_hourly_power(
    raw: VersionedTable, archive: VersionedTable, domains: Domains
) -> DataFrame:
    """Return power statistics per turbine and hour from both tables, tagged by source ``tier``."""
    power_summary = Summary(_HOURLY_KEYS, ["power"])
    tiers = {
        "archive": power_summary.combine(archive.read()),
        "raw": _aggregate_hourly(raw.read(), power_summary, domains),
    }
    archived, recent = (
        df.withColumn("tier", F.lit(tier)) for tier, df in tiers.items()
    )
    return archived.unionByName(recent).select(
        *_HOURLY_KEYS,
        "tier",
        "row_count",
        "power_count",
        "power_min",
        "power_max",
        Summary.mean("power"),
    )


def _aggregate_hourly(
    readings: DataFrame, summary: Summary, domains: Domains
) -> DataFrame:
    readings_with_hour = readings.withColumn(
        "hour_start", clock.period_start("ts", clock.HOUR)
    )
    return summary.combine(summary.of_each(readings_with_hour, domains))
