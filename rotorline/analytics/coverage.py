"""Telemetry coverage: reporting gaps, availability, last known states and event counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotorline.functions import clock
from rotorline.operators.domains import Domains
from rotorline.operators.events import has_reading_key
from rotorline.operators.grid import cross_join_lookup
from rotorline.operators.ordered import TIME_BLOCK_BITS, with_preceding
from rotorline.operators.positions import single_bit
from rotorline.operators.series import block_index, deduplicate_skewed_blocks
from rotorline.schema import READING_KEY
from rotorline.sources.tables import AppendTable
from rotorline.workspace import materialize

NOMINAL_CYCLE_SECONDS = 8

# 2 ** 16 registers: at most 64 KB per day, and a standard error of 0.4 percent.
_SKETCH_BITS = 16
_SNAPSHOT_BLOCK_BITS = 12


def find_reporting_gaps(
    readings: DataFrame, roster: DataFrame, min_seconds: int = 30
) -> DataFrame:
    """Find each turbine's gaps longer than ``min_seconds`` and count its site's reports in each.

    A count of zero suggests a site logger or link outage rather than a turbine fault. The count
    is the difference between the site's running totals at the start and end of the gap.
    """
    boundaries = materialize(_find_gap_boundaries(readings, roster, min_seconds))
    block_window = Window.partitionBy("site_id").orderBy("block")
    block_offsets = (
        boundaries.groupBy("site_id", "block")
        .agg(F.max("site_until").alias("held"))
        .withColumn("carried", F.sum("held").over(block_window) - F.col("held"))
    )
    boundaries = with_preceding(
        boundaries.join(block_offsets, ["site_id", "block"]).withColumn(
            "micros", F.unix_micros("ts")
        ),
        ["turbine_id"],
        "micros",
        TIME_BLOCK_BITS,
        previous={
            "gap_start": F.col("ts"),
            "site_at_start": F.expr("carried + site_until"),
        },
    )
    gap_seconds = clock.seconds_between("gap_start", "ts")
    return boundaries.filter(~F.col("follows") & (gap_seconds > min_seconds)).select(
        "turbine_id",
        "gap_start",
        F.col("ts").alias("gap_end"),
        gap_seconds.alias("gap_seconds"),
        (F.floor(gap_seconds / NOMINAL_CYCLE_SECONDS) - 1).alias("missed_cycles"),
        F.expr("carried + site_before - site_at_start").alias("site_reports"),
    )


def compute_daily_availability(
    readings: DataFrame, roster: DataFrame, domains: Domains
) -> DataFrame:
    """Compute availability for every roster turbine on each day with data.

    Availability is the turbine's reported minutes divided by the minutes in which any turbine
    reported. Minutes are packed into a bitmask, so only one row per turbine and hour is shuffled.
    """
    minute_bit = single_bit(F.pmod(clock.period_index("ts", clock.MINUTE), F.lit(60)))
    complete_bit = F.when(domains.in_range(*domains.metrics), minute_bit)
    hourly_masks = materialize(
        readings.filter(has_reading_key())
        .join(roster, "turbine_id", "left_semi")
        .groupBy("turbine_id", clock.period_start("ts", clock.HOUR).alias("hour"))
        .agg(
            F.bit_or(minute_bit).alias("reported"),
            F.bit_or(complete_bit).alias("complete"),
        )
        .withColumn("event_day", clock.utc_day("hour"))
    )
    turbine_days = hourly_masks.groupBy("turbine_id", "event_day").agg(
        F.sum(F.bit_count("reported")).alias("reported_minutes"),
        F.sum(F.bit_count("complete")).alias("complete_minutes"),
    )
    fleet_days = (
        hourly_masks.groupBy("event_day", "hour")
        .agg(F.bit_or("reported").alias("reported"))
        .groupBy("event_day")
        .agg(F.sum(F.bit_count("reported")).alias("fleet_minutes"))
    )
    return (
        cross_join_lookup(fleet_days, roster.select("turbine_id"))
        .join(turbine_days, ["turbine_id", "event_day"], "left")
        .fillna(0)
        .withColumn("availability", F.col("reported_minutes") / F.col("fleet_minutes"))
    )


def get_last_known_states(
    readings: DataFrame,
    roster: DataFrame,
    period_seconds: int = clock.TEN_MINUTES,
    max_age_seconds: int = 60,
) -> DataFrame:
    """Return every roster turbine's latest reading before the end of each period with any data.

    Only the latest reading per turbine and period is shuffled, and then forward-filled.
    """
    metrics = ["power", "wind_speed", "generator_temp"]
    last_in_period = materialize(
        readings.filter(has_reading_key())
        .join(roster, "turbine_id", "left_semi")
        .groupBy(clock.period_index("ts", period_seconds).alias("period"), "turbine_id")
        .agg(F.max(F.struct("ts", "id", *metrics)).alias("reading"))
    )
    grid = cross_join_lookup(
        last_in_period.select("period").distinct(), roster.select("turbine_id")
    )
    grid = with_preceding(
        grid.join(last_in_period, ["turbine_id", "period"], "left"),
        ["turbine_id"],
        "period",
        _SNAPSHOT_BLOCK_BITS,
        maxima={"earlier": F.col("reading")},
    )
    state = F.coalesce("reading", "earlier")
    snapshot_ts = F.timestamp_seconds((F.col("period") + 1) * period_seconds)
    is_stale = clock.seconds_between(state["ts"], snapshot_ts) > max_age_seconds
    return grid.select(
        snapshot_ts.alias("snapshot_ts"),
        "turbine_id",
        state["ts"].alias("reading_ts"),
        *(state[metric].alias(metric) for metric in metrics),
        F.coalesce(is_stale, F.lit(True)).alias("stale"),
    )


def open_sketch_table(spark: SparkSession, path: str) -> AppendTable:
    """Open a table for ``build_daily_event_sketches`` output. New sketches can be appended."""
    return AppendTable(spark, path, "event_day date, row_count bigint, sketch binary")


def build_daily_event_sketches(readings: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of (turbine_id, ts) keys per UTC day."""
    return (
        readings.filter(has_reading_key())
        .groupBy(clock.utc_day("ts").alias("event_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("turbine_id", "ts"), _SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )


def estimate_distinct_events(sketches: DataFrame) -> DataFrame:
    """Return row counts and estimated distinct events per day, per month and overall.

    A difference between the two indicates replayed events.
    """

    def estimate_for_scope(scope: str, *group_cols: Column) -> DataFrame:
        totals = sketches.groupBy(*group_cols).agg(
            F.zeroifnull(F.sum("row_count")).alias("row_count"),
            F.zeroifnull(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).alias(
                "distinct_events"
            ),
        )
        return totals.select(F.lit(scope).alias("scope"), "*")

    daily = estimate_for_scope("day", F.col("event_day").alias("period_start"))
    monthly = estimate_for_scope(
        "month", F.trunc("event_day", "month").alias("period_start")
    )
    return daily.union(monthly).unionByName(
        estimate_for_scope("all"), allowMissingColumns=True
    )


def _find_gap_boundaries(
    readings: DataFrame, roster: DataFrame, min_seconds: int
) -> DataFrame:
    """Find reports that may start or end a gap, using one shuffle by site and time block.

    ``follows`` is true if the turbine's previous report in the block is within ``min_seconds``.
    ``site_before`` and ``site_until`` count the site's reports in the block up to the report's
    timestamp, exclusive and inclusive respectively.
    """
    site_window = Window.partitionBy("block", "site_id").orderBy("ts")
    turbine_window = Window.partitionBy("block", "site_id", "turbine_id").orderBy("ts")
    reports = (
        deduplicate_skewed_blocks(
            readings.filter(has_reading_key()).select("id", *READING_KEY)
        )
        .join(roster, "turbine_id")
        .select(block_index("ts").alias("block"), "site_id", *READING_KEY)
        .repartition("block", "site_id")
        .withColumn("previous_ts", F.lag("ts").over(turbine_window))
        .filter(~F.col("previous_ts").eqNullSafe(F.col("ts")))
    )

    def is_contiguous(start: Column, end: Column) -> Column:
        return F.coalesce(
            clock.seconds_between(start, end) <= min_seconds, F.lit(False)
        )

    ts = F.col("ts")
    contiguity_flags = {
        "follows": is_contiguous(F.col("previous_ts"), ts),
        "followed": is_contiguous(ts, F.lead(ts).over(turbine_window)),
    }
    totals = {
        "site_before": F.rank().over(site_window) - 1,
        "site_until": F.count("*").over(site_window),
    }
    reports = reports.withColumns(contiguity_flags).withColumns(totals)
    return reports.filter(~(F.col("follows") & F.col("followed"))).drop(
        "previous_ts", "followed"
    )
