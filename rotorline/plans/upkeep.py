"""Maintenance jobs that clean, compact, downsample and roll up a stored copy of the table."""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorline.maintenance import compaction, retention
from rotorline.maintenance.cleaning import CleanTable
from rotorline.maintenance.hourly_rollup import HourlyRollup
from rotorline.maintenance.recovery import recover_skipped
from rotorline.maintenance.widening import NewColumn, backfill_columns
from rotorline.operators.copies import deduplicate_readings
from rotorline.schema import FLEET_ZONE, READING_KEY, READING_SCHEMA
from rotorline.sources.dataset import Dataset
from rotorline.sources.tables import AppendTable, Step
from rotorline.streaming.loader import Quarantine
from rotorline.workspace import new_workspace

RAW_RETENTION_CUTOFF = datetime(2025, 7, 1, tzinfo=UTC)
NEW_COLUMNS = (
    NewColumn("Firmware", "firmware", "string"),
    NewColumn("Heater_On", "heater_on", "boolean"),
)


def remove_replayed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table without the duplicates introduced by at-least-once loading.

    Among rows equal in all 14 fields, the first to arrive is kept, with the count in ``copies``.
    Corrections and rows missing a turbine ID or timestamp are not treated as duplicates.
    """
    schema = f"{READING_SCHEMA}, copies bigint"
    table = AppendTable(spark, new_workspace(spark, "no-replays"), schema)
    table.append(deduplicate_readings(Dataset(spark, data_dir).readings()))
    return table.read()


def clean_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned table for analysis, and store rejected rows separately with their reasons.

    IDs are matched to the roster ignoring ASCII case and surrounding spaces. The latest row per
    turbine and timestamp is kept. Out-of-range values are nulled and counted in ``masked_count``.
    """
    dataset = Dataset(spark, data_dir)
    table = CleanTable(spark, new_workspace(spark, "clean"))
    table.write(dataset.readings(), dataset.roster(), dataset.domains())
    return table.read()


def compact_readings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the readings into a table partitioned by day and sorted by turbine.

    Batches land in arrival order, as they would from a loader, and are compacted two at a time,
    so late rows are merged into existing partitions. Returns statistics per day; rows without a
    timestamp are grouped under a null day.
    """
    workspace = new_workspace(spark, "compact")
    landing = AppendTable(spark, f"{workspace}/landing", READING_SCHEMA)
    table = compaction.daily_table(spark, f"{workspace}/readings")
    for batch_id, batch in enumerate(
        _split_by_id_range(Dataset(spark, data_dir).readings(), batches=4)
    ):
        landing.append(batch, Step("load", batch_id))
        if batch_id % 2:
            compaction.compact(landing, table)
    return compaction.compute_daily_stats(table)


def retention_downsample(
    spark: SparkSession, data_dir: str, cutoff: datetime = RAW_RETENTION_CUTOFF
) -> DataFrame:
    """Replace the readings before ``cutoff`` with hourly aggregates so queries scan less data.

    The old files remain until the storage layer expires the table's ``superseded_folders``.
    Returns row counts and in-range power per turbine and hour. ``tier`` indicates whether the
    values come from the archive or from the remaining raw rows.
    """
    dataset = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "retention")
    domains = dataset.domains()
    raw = compaction.daily_table(spark, f"{workspace}/readings")
    raw.merge(compaction.with_event_day(dataset.readings()))
    archive = retention.archive_table(spark, f"{workspace}/archive")
    retention.apply_retention(raw, archive, cutoff, domains)
    return retention.compute_hourly_power(raw, archive, domains)


def refresh_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly rollup of the table, then refresh the hours affected by the topic's events.

    Readings are deduplicated within and across both sources, so the result matches a full
    rebuild. ``status`` indicates whether an hour is new, changed or unchanged.
    """
    dataset = Dataset(spark, data_dir)
    rollup = HourlyRollup(
        spark, new_workspace(spark, "hourly-rollup"), dataset.domains()
    )
    rollup.build(dataset.readings())
    rollup.refresh(dataset.readings(), dataset.events())
    return rollup.read()


def recover_skipped_messages(
    spark: SparkSession, data_dir: str, group_name: str = "loader"
) -> DataFrame:
    """Append and return the events that a consumer group committed past but never stored.

    A loader that continues after a failed insert silently drops that row. Missing rows are
    identified by turbine and timestamp, which avoids duplicates and preserves stored corrections.
    """
    dataset = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "recover")
    table = AppendTable(spark, f"{workspace}/readings", READING_SCHEMA)
    table.append(dataset.readings())
    messages = dataset.messages_to_parse()
    quarantine = Quarantine(spark, f"{workspace}/set_aside")
    return recover_skipped(
        messages, dataset.commits(), group_name, table, quarantine, FLEET_ZONE
    )


def backfill_new_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[NewColumn] = NEW_COLUMNS
) -> DataFrame:
    """Write the table with new columns for fields the loader ignored, backfilled from the topic.

    Every row is kept and gets the latest value found in its matching messages. Returns each
    row's ID, turbine and timestamp, along with the new columns.
    """
    dataset = Dataset(spark, data_dir)
    schema = ", ".join(
        [READING_SCHEMA, *(f"{name} {data_type}" for _, name, data_type in columns)]
    )
    table = AppendTable(spark, new_workspace(spark, "widened"), schema)
    table.append(
        backfill_columns(
            dataset.readings(), dataset.messages_to_parse(), columns, FLEET_ZONE
        )
    )
    return table.read().select("id", *READING_KEY, *(column.name for column in columns))


def _split_by_id_range(readings: DataFrame, batches: int) -> list[DataFrame]:
    """Split the readings into equal-width ID ranges."""
    min_id, max_id = readings.agg(
        F.zeroifnull(F.min("id")), F.zeroifnull(F.max("id"))
    ).first()
    bounds = [min_id + (max_id + 1 - min_id) * i // batches for i in range(batches + 1)]
    return [
        readings.filter(F.col("id").between(low, high - 1))
        for low, high in pairwise(bounds)
    ]
