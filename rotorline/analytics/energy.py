"""Resampling of power time series and their integration into energy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorline.functions import clock
from rotorline.operators.domains import Domains
from rotorline.operators.series import (
    series_window,
    is_in_own_block,
    get_in_range_readings,
)
from rotorline.schema import RATED_POWER_KW


def regular_grid(
    readings: DataFrame, domains: Domains, step: int = 10, max_gap: int = 300
) -> DataFrame:
    """Resample power every ``step`` seconds, both forward-filled and linearly interpolated.

    Gaps longer than ``max_gap`` seconds are not filled.
    """
    # A reading covers the grid ticks in the half-open interval [ts, next_ts).
    start_micros = F.unix_micros("ts")
    end_micros = F.coalesce(F.unix_micros("next_ts") - 1, start_micros)
    first_tick = clock.period_index(F.timestamp_micros(start_micros - 1), step) + 1
    last_tick = clock.period_index(F.timestamp_micros(end_micros), step)
    ticks = F.explode(
        F.when(first_tick <= last_tick, F.sequence(first_tick, last_tick))
    )
    grid = _build_power_intervals(readings, domains, max_gap).withColumn("tick", ticks)

    grid_ts = F.timestamp_seconds(F.col("tick") * step)
    is_observed = grid_ts == F.col("ts")
    return grid.select(
        "turbine_id",
        grid_ts.alias("grid_ts"),
        is_observed.alias("observed"),
        F.col("power").alias("power_held"),
        F.when(is_observed, F.col("power"))
        .otherwise(_interpolate_power(grid_ts))
        .alias("power_linear"),
    )


def compute_daily_energy(
    readings: DataFrame, domains: Domains, max_gap: int = 60
) -> DataFrame:
    """Compute energy and capacity factor per turbine and UTC day, over the time readings cover.

    Power is integrated with the trapezoidal rule between readings at most ``max_gap`` seconds
    apart. Intervals that span midnight are split at the day boundary.
    """
    days = F.sequence(
        clock.period_index("ts", clock.DAY), clock.period_index("next_ts", clock.DAY)
    )
    day_start = F.timestamp_seconds(F.col("day") * clock.DAY)
    intervals = (
        _build_power_intervals(readings, domains, max_gap)
        .withColumn("day", F.explode(days))
        .withColumn("start", F.greatest("ts", day_start))
        .withColumn("end", F.least("next_ts", clock.add_seconds(day_start, clock.DAY)))
        .filter(F.col("start") < F.col("end"))
    )
    seconds = clock.seconds_between("start", "end")
    kw_seconds = F.sum(
        (_interpolate_power(F.col("start")) + _interpolate_power(F.col("end")))
        / 2
        * seconds
    )
    return intervals.groupBy(
        "turbine_id", clock.utc_day("start").alias("event_day")
    ).agg(
        F.sum(seconds).alias("covered_seconds"),
        (kw_seconds / clock.HOUR).alias("energy_kwh"),
        (kw_seconds / F.sum(seconds) / RATED_POWER_KW).alias("capacity_factor"),
    )


def with_next_reading(series: DataFrame, max_gap: int) -> DataFrame:
    """Add ``next_power`` and ``next_ts``, which is null if more than ``max_gap`` seconds away.

    ``series`` must be built with a look-ahead of ``max_gap``.
    """
    next_ts = F.lead("ts").over(series_window())
    lead_cols = {
        "next_ts": F.when(clock.seconds_between("ts", next_ts) <= max_gap, next_ts),
        "next_power": F.lead("power").over(series_window()),
    }
    return series.withColumns(lead_cols).filter(is_in_own_block())


def _build_power_intervals(
    readings: DataFrame, domains: Domains, max_gap: int
) -> DataFrame:
    series = get_in_range_readings(readings, domains, "power", look_ahead=max_gap)
    return with_next_reading(series, max_gap)


def _interpolate_power(target_ts: Column) -> Column:
    fraction = clock.seconds_between("ts", target_ts) / clock.seconds_between(
        "ts", "next_ts"
    )
    return F.col("power") + (F.col("next_power") - F.col("power")) * fraction
