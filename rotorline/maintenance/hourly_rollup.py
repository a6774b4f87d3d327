"""A materialized hourly rollup, refreshed incrementally for new, late and replayed events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorline.functions import clock
from rotorline.operators.domains import Domains
from rotorline.operators.events import has_reading_key
from rotorline.operators.pruning import build_event_day_filter
from rotorline.schema import EVENT_SCHEMA, FIELDS
from rotorline.sources.tables import Step, VersionedTable
from rotorline.sources.tiered import TieredTable
from rotorline.workspace import materialize, materialize_lookup

_HOURLY_KEYS = ["turbine_id", "hour_start"]
_AGGREGATE_COLUMNS = ("readings", "power_mean", "power_max", "wind_speed_mean")


class HourlyRollup:
    """Distinct reading counts and in-range power and wind aggregates per turbine and UTC hour."""

    def __init__(self, spark: SparkSession, path: str, domains: Domains):
        schema = (
            "turbine_id string, hour_start timestamp, readings bigint, power_mean double, "
            "power_max double, wind_speed_mean double, readings_when_built bigint, month date"
        )
        self.table = VersionedTable(spark, path, schema, "month", _HOURLY_KEYS)
        self.domains = domains

    def build(self, readings: DataFrame) -> None:
        """Rebuild the entire rollup from ``readings`` only."""
        base_version = self.table.current()
        rollup = self._summarize(_with_hour_and_month(readings))
        rollup = rollup.withColumn("readings_when_built", F.col("readings"))
        self.table.replace(
            base_version,
            base_version.partitions,
            rollup,
            base_version.next_step("build"),
        )

    def refresh(self, readings: DataFrame, events: DataFrame) -> None:
        """Recompute the hours affected by ``events``, given the ``readings`` passed to ``build``.

        The events are persisted so that later refreshes include them. Each is counted once, even
        if it also appears in ``readings`` or in an earlier refresh.
        """
        events = materialize(_with_hour_and_month(events))
        base_version = self.table.current()
        months = self.table.partitions_in(events)
        event_log = self._added_before(base_version.next_step("build"))
        event_log.append(events, Step.one_off("refresh"))

        affected_hours = materialize_lookup(events.select(*_HOURLY_KEYS).distinct())
        source_df = (
            _with_hour_and_month(readings)
            .union(_with_hour_and_month(event_log.read(months)))
            .filter(build_event_day_filter(events))
        )
        recomputed = self._summarize(
            source_df.join(affected_hours, _HOURLY_KEYS, "semi")
        )
        recomputed = recomputed.withColumn("is_fresh", F.lit(True))
        existing = self.table.read(months, base_version).withColumn(
            "is_fresh", F.lit(False)
        )
        merged = (
            existing.unionByName(recomputed, allowMissingColumns=True)
            .groupBy("month", *_HOURLY_KEYS)
            .agg(
                *(
                    F.max_by(col_name, "is_fresh").alias(col_name)
                    for col_name in _AGGREGATE_COLUMNS
                ),
                F.max("readings_when_built").alias("readings_when_built"),
            )
        )
        self.table.replace(base_version, months, merged)

    def read(self) -> DataFrame:
        """Return the rollup with each hour's ``status`` since the build: new, changed or same."""
        count_at_build = F.col("readings_when_built")
        status = (
            F.when(count_at_build.isNull(), "new")
            .when(F.col("readings") > count_at_build, "changed")
            .otherwise("same")
        )
        return self.table.read().select(
            *_HOURLY_KEYS, *_AGGREGATE_COLUMNS, status.alias("status")
        )

    def _added_before(self, next_build: Step) -> TieredTable:
        path = f"{self.table.folder.path}/events-{next_build.number}"
        return TieredTable(
            self.table.spark, path, f"{EVENT_SCHEMA}, month date", "month", ["ts"]
        )

    def _summarize(self, df: DataFrame) -> DataFrame:
        power = self.domains.masked("power")
        return (
            df.distinct()
            .groupBy("month", *_HOURLY_KEYS)
            .agg(
                F.count("*").alias("readings"),
                F.avg(power).alias("power_mean"),
                F.max(power).alias("power_max"),
                F.avg(self.domains.masked("wind_speed")).alias("wind_speed_mean"),
            )
        )


def _with_hour_and_month(df: DataFrame) -> DataFrame:
    return df.filter(has_reading_key()).select(
        *FIELDS,
        clock.period_start("ts", clock.HOUR).alias("hour_start"),
        clock.utc_month("ts").alias("month"),
    )
