"""Loader targets for deduplication, upserts, latest turbine state and domain violations.

Any state lives in the target table itself, and each batch adds only its own rows. Unlike a state
store, the table needs no watermark to bound its size, so late events are never dropped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorline.audits.conformance import find_violations
from rotorline.functions import clock
from rotorline.operators.admission import IDENTIFIED, LOADABLE, NOT_FUTURE_DATED
from rotorline.operators.copies import find_missing_events
from rotorline.operators.domains import Domains
from rotorline.operators.pruning import collect_periods
from rotorline.operators.series import get_latest_versions
from rotorline.schema import (
    ARRIVAL_ORDER,
    EVENT_SCHEMA,
    FIELDS,
    LOADED_SCHEMA,
    METRICS,
    READING_KEY,
    POSITION_SCHEMA,
)
from rotorline.sources.tables import AppendTable, Step, VersionedTable
from rotorline.sources.tiered import TieredTable
from rotorline.streaming.slices import DAILY, TimePartitioning


class DistinctEvents:
    """Deduplicates events on append, regardless of how far apart the duplicates arrive."""

    admission = IDENTIFIED

    def __init__(
        self, spark: SparkSession, path: str, partitioning: TimePartitioning = DAILY
    ):
        schema = partitioning.extend(EVENT_SCHEMA)
        self.table = TieredTable(
            spark, path, schema, partitioning.column, ["ts", "turbine_id"]
        )
        self.slices = partitioning

    def append(self, df: DataFrame, step: Step) -> None:
        """Append new events, deduplicating against stored ones in the same ten-minute periods."""
        existing_df = self.slices.read_periods(
            self.table, collect_periods(df, clock.TEN_MINUTES), "ts"
        )
        self.table.append(
            self.slices.assign(find_missing_events(existing_df, df), "ts"), step
        )

    def read(self) -> DataFrame:
        """Return the 14 fields of every distinct event."""
        return self.table.read().select(*FIELDS)


class MergedReadings:
    """Upserts readings by turbine and timestamp, keeping the message that arrived last.

    Each row stores its message's topic position, so the result is independent of batch order.
    Batches are appended, and their rows supersede existing ones on read or during compaction.
    """

    admission = IDENTIFIED

    def __init__(
        self, spark: SparkSession, path: str, partitioning: TimePartitioning = DAILY
    ):
        schema = partitioning.extend(
            f"{LOADED_SCHEMA}, broker_ts timestamp, seeded boolean"
        )
        self.table = TieredTable(
            spark, path, schema, partitioning.column, READING_KEY, self._last_arrivals
        )
        self.slices = partitioning

    def seed(self, readings: DataFrame) -> None:
        """Seed the table once with each reading's latest version. Any message supersedes it."""
        if self.table.folder.holds("_seeded"):
            return
        seed_metadata = {
            "partition_no": F.lit(None).cast("bigint"),
            "msg_offset": F.lit(None).cast("bigint"),
            "broker_ts": F.lit(None).cast("timestamp"),
            "seeded": F.lit(True),
        }
        seed_df = self.slices.assign(
            get_latest_versions(readings, *METRICS), "ts"
        ).withColumns(seed_metadata)
        self.table.append(seed_df, Step("seed", 0), combined=True)
        self.table.folder.write_text("_seeded", "")

    def append(self, df: DataFrame, step: Step) -> None:
        """Upsert readings, replacing all 12 metrics for existing keys."""
        df = self.slices.assign(df, "ts").withColumn("seeded", F.lit(False))
        self.table.append(df, step)

    def read(self) -> DataFrame:
        """Return the 14 fields and each row's ``origin``: table, updated or inserted."""
        origin = (
            F.when(F.col("broker_ts").isNull(), "table")
            .when(F.col("seeded"), "updated")
            .otherwise("inserted")
        )
        return self.table.read().select(*FIELDS, origin.alias("origin"))

    def _last_arrivals(self, df: DataFrame) -> DataFrame:
        key_cols = ["ts", "turbine_id", self.slices.column]
        return (
            df.groupBy(*key_cols)
            .agg(
                _max_struct(*ARRIVAL_ORDER, *METRICS),
                F.bool_or("seeded").alias("seeded"),
            )
            .select(*key_cols, "winner.*", "seeded")
        )


class LatestState:
    """Tracks the latest event and the event count for each turbine.

    Turbines are hash-partitioned into ``num_shards`` shards, and a batch rewrites only the affected
    ones. The shard count is fixed when the table is created.
    """

    admission = NOT_FUTURE_DATED

    def __init__(self, spark: SparkSession, path: str, num_shards: int = 4):
        schema = f"{LOADED_SCHEMA}, broker_ts timestamp, events bigint, shard int"
        self.table = VersionedTable(spark, path, schema, "shard", ["turbine_id"])
        self.shards = int(self.table.folder.remember("shards", str(num_shards)))

    def append(self, df: DataFrame, step: Step) -> None:
        """Update event counts, replacing a turbine's state only with a newer event."""
        shard = F.pmod(F.hash("turbine_id"), F.lit(self.shards))
        df = df.withColumns({"shard": shard, "events": F.lit(1)})
        self.table.merge(df, step, combine=self._newest)

    def read(self) -> DataFrame:
        """Return one row per turbine with the 14 fields and the ``events`` count."""
        return self.table.read().select(*FIELDS, "events")

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("shard", "turbine_id")
            .agg(
                _max_struct("ts", *ARRIVAL_ORDER, *METRICS),
                F.sum("events").alias("events"),
            )
            .select("shard", "turbine_id", "winner.*", "events")
        )


class DomainViolations:
    """Appends a row for each value outside its metric's domain, with the turbine's site."""

    admission = LOADABLE

    def __init__(
        self, spark: SparkSession, path: str, domains: Domains, roster: DataFrame
    ):
        columns = "metric string, turbine_id string, site_id bigint, ts timestamp"
        schema = f"{POSITION_SCHEMA}, {columns}, metric_value double, violation string"
        self.table = AppendTable(spark, path, schema)
        self.domains = domains
        self.roster = roster

    def append(self, df: DataFrame, step: Step) -> None:
        """Append the violations found in the batch."""
        self.table.append(find_violations(df, self.domains, self.roster), step)

    def read(self) -> DataFrame:
        """Return all violations found so far."""
        return self.table.read()


def _max_struct(*columns: str) -> Column:
    return F.max(F.struct(*columns)).alias("winner")
