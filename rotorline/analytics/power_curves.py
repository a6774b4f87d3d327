"""Power curves: power output by wind speed, in 0.5 m/s bins."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorline.analytics.energy import with_next_reading
from rotorline.functions import clock
from rotorline.operators.domains import Domains
from rotorline.operators.quantiles import compute_medians
from rotorline.operators.series import get_latest_versions, get_in_range_readings
from rotorline.workspace import materialize, materialize_lookup

_CURVE_KEYS = ["turbine_id", "wind_bin"]
_CELLS_PER_KW = 100
_CLIPPED_SCHEMA = (
    "turbine_id string, wind_bin double, readings bigint, kept bigint, rounds int, "
    "power_mean double, power_min double, power_max double, centre double, reach double"
)


def bin_by_wind_speed(readings: DataFrame, domains: Domains) -> DataFrame:
    """Return in-range wind and power readings with ``wind_bin``, rounded half up to 0.5 m/s."""
    return get_in_range_readings(readings, domains, "wind_speed", "power").select(
        "*", _wind_bin()
    )


def compute_power_curves(readings: DataFrame, domains: Domains) -> DataFrame:
    """Compute the mean, exact median and standard deviation of power per turbine and wind bin.

    All statistics are derived from counts per distinct power value. The sensor's range and
    resolution bound the number of distinct values per bin, regardless of history length.
    """
    count, power = F.col("count"), F.col("power")
    window = Window.partitionBy(*_CURVE_KEYS)
    value_counts = (
        bin_by_wind_speed(readings, domains)
        .groupBy(*_CURVE_KEYS, "power")
        .agg(F.count("*").alias("count"), F.sum("wind_speed").alias("wind"))
        .select(
            "*",
            F.sum(count).over(window.orderBy(power)).alias("reached"),
            F.sum(count).over(window).alias("total"),
            (F.sum(count * power).over(window) / F.sum(count).over(window)).alias(
                "mean"
            ),
        )
    )
    lower_median = F.min(F.when(F.expr("2 * reached >= total"), power))
    upper_median = F.min(F.when(F.expr("2 * reached > total"), power))
    sum_squares = F.when(
        F.count("*") > 1, F.sum(count * (power - F.col("mean")) ** 2)
    ).otherwise(0)
    return value_counts.groupBy(*_CURVE_KEYS).agg(
        F.sum(count).alias("readings"),
        (F.sum("wind") / F.sum(count)).alias("wind_speed_mean"),
        F.min("mean").alias("power_mean"),
        ((lower_median + upper_median) / 2).alias("power_median"),
        F.sqrt(F.try_divide(sum_squares, F.sum(count) - 1)).alias("power_stddev"),
    )


def rank_turbine_performance(
    readings: DataFrame, roster: DataFrame, domains: Domains
) -> DataFrame:
    """Rank turbines per month, worst first, by output relative to the fleet median power curve."""
    binned_readings = materialize(
        bin_by_wind_speed(readings, domains)
        .join(roster, "turbine_id", "left_semi")
        .select(*_CURVE_KEYS, _month_start(), "power")
    )
    fleet_curve = materialize_lookup(
        compute_medians(binned_readings, ["wind_bin"], "power", "expected")
    )
    rank_window = Window.partitionBy("month_start").orderBy(F.round("performance", 6))
    return (
        binned_readings.join(fleet_curve, "wind_bin")
        .groupBy("month_start", "turbine_id")
        .agg(
            F.count("*").alias("readings"),
            F.avg("power").alias("actual_mean"),
            F.avg("expected").alias("expected_mean"),
        )
        .withColumn("performance", F.try_divide("actual_mean", "expected_mean"))
        .withColumn("worst_rank", F.rank().over(rank_window))
    )


def estimate_energy_losses(
    readings: DataFrame,
    domains: Domains,
    curtailment_ratio: float = 0.75,
    max_gap: int = 60,
) -> DataFrame:
    """Estimate stopped, curtailed and unreported time, and energy lost, per turbine and month.

    Expected power is the turbine's median in-range power per wind bin. A reading counts as stopped
    if its power is non-negative but below the valid range, and as curtailed if it is in range but
    below ``curtailment_ratio`` times the expected power. Each reading covers the time until the
    next, if that is within ``max_gap`` seconds. The remaining time between the month's readings
    is ``silent_hours``. No loss can be estimated without a wind speed and an expected power.
    """
    power = F.col("power")
    expected = F.col("usual")
    is_running = domains.in_range("power")
    series = get_latest_versions(
        readings, "wind_speed", "power", look_ahead=max_gap
    ).filter(
        domains.in_range("wind_speed") & power.between(0, domains.bounds["power"][1])
    )
    intervals = materialize(
        with_next_reading(series, max_gap).select(
            "turbine_id",
            _wind_bin(),
            "power",
            "ts",
            F.coalesce("next_ts", "ts").alias("until"),
        )
    )
    turbine_curves = materialize_lookup(
        compute_medians(intervals.filter(is_running), _CURVE_KEYS, "power", "usual")
    )
    seconds = clock.seconds_between("ts", "until")
    causes = {
        "stopped": ~is_running,
        "curtailed": is_running & (power < expected * curtailment_ratio),
    }

    def sum_in_hours(value: Column, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, value))) / clock.HOUR

    gap_seconds = clock.seconds_between(F.min("ts"), F.max("until")) - F.sum(seconds)
    shortfall = seconds * (expected - power)
    return (
        intervals.join(turbine_curves, _CURVE_KEYS, "left")
        .groupBy("turbine_id", _month_start())
        .agg(
            (F.sum(seconds) / clock.HOUR).alias("covered_hours"),
            (gap_seconds / clock.HOUR).alias("silent_hours"),
            *(
                sum_in_hours(seconds, cond).alias(f"{name}_hours")
                for name, cond in causes.items()
            ),
            *(
                sum_in_hours(shortfall, cond).alias(f"{name}_kwh")
                for name, cond in causes.items()
            ),
        )
        .withColumn("lost_kwh", F.col("stopped_kwh") + F.col("curtailed_kwh"))
    )


def compute_sigma_clipped_curves(
    readings: DataFrame, domains: Domains, sigmas: float = 3.0
) -> DataFrame:
    """Compute power curves, iteratively dropping outliers beyond ``sigmas`` standard deviations.

    Each pass aggregates a wind bin into 0.01 kW histogram cells, whose number is bounded by the
    power range, and runs the clipping iterations on those cells. This is exact unless a clipping
    threshold splits a cell, which cannot happen for values with two decimal places. If one does,
    the bin's readings are filtered at that threshold and processed in another pass.
    """
    # ``rounds`` and ``readings`` carry state between passes; 0 readings marks the first pass.
    pending_readings = bin_by_wind_speed(readings, domains).select(
        *_CURVE_KEYS,
        "power",
        F.lit(0).alias("rounds"),
        F.lit(0).cast("bigint").alias("readings"),
    )
    converged_dfs = []
    while True:
        bins = materialize(
            _aggregate_power_cells(pending_readings)
            .groupBy(*_CURVE_KEYS)
            .applyInArrow(
                lambda cells: _sigma_clip_cells(cells, sigmas), _CLIPPED_SCHEMA
            )
        )
        converged_dfs.append(
            bins.filter(F.col("reach").isNull()).drop("centre", "reach")
        )
        unconverged_bins = bins.filter(F.col("reach").isNotNull())
        if unconverged_bins.isEmpty():
            return reduce(DataFrame.union, converged_dfs)
        pending_readings = materialize(
            pending_readings.drop("rounds", "readings")
            .join(unconverged_bins, _CURVE_KEYS)
            .filter(F.abs(F.col("power") - F.col("centre")) <= F.col("reach"))
            .select(*pending_readings.columns)
        )


def _wind_bin() -> Column:
    return (F.floor((F.floor(F.col("wind_speed") * 4) + 1) / 2) / 2).alias("wind_bin")


def _month_start() -> Column:
    return clock.utc_month("ts").alias("month_start")


def _aggregate_power_cells(binned_readings: DataFrame) -> DataFrame:
    cell = F.rint(F.col("power") * _CELLS_PER_KW).alias("cell")
    return binned_readings.groupBy(*_CURVE_KEYS, "rounds", "readings", cell).agg(
        F.count("*").alias("count"),
        F.avg("power").alias("mean"),
        F.var_pop("power").alias("variance"),
        F.min("power").alias("least"),
        F.max("power").alias("greatest"),
    )


def _sigma_clip_cells(table: pa.Table, sigmas: float) -> pa.Table:
    """Sigma-clip one wind bin's cells until convergence, or until a threshold splits a cell.

    On a split, ``centre`` and ``reach`` hold that iteration's mean and maximum allowed deviation.
    On convergence, ``reach`` is null.
    """
    stat_cols = ("count", "mean", "variance", "least", "greatest")
    cells = np.array([table[name].to_numpy() for name in stat_cols])
    cells = cells[:, np.argsort(cells[3])]
    n_readings = table["readings"][0].as_py() or round(cells[0].sum())
    iterations = table["rounds"][0].as_py()
    has_split = False
    while not has_split:
        counts, means, variances, mins, maxes = cells
        n_inliers = counts.sum()
        bin_mean = counts @ means / n_inliers
        if mins[0] == maxes[-1]:
            break
        threshold = sigmas * np.sqrt(
            counts @ (variances + (means - bin_mean) ** 2) / (n_inliers - 1)
        )
        is_inlier = (bin_mean - mins <= threshold) & (maxes - bin_mean <= threshold)
        if is_inlier.all():
            break
        is_outlier = (bin_mean - maxes > threshold) | (mins - bin_mean > threshold)
        iterations = iterations + 1
        has_split = not (is_inlier | is_outlier).all()
        cells = cells[:, is_inlier]
    return pa.table(
        {
            **{name: table[name][:1] for name in _CURVE_KEYS},
            "readings": [n_readings],
            "kept": [round(n_inliers)],
            "rounds": pa.array([iterations], pa.int32()),
            "power_mean": [bin_mean],
            "power_min": [mins[0]],
            "power_max": [maxes[-1]],
            "centre": [bin_mean],
            "reach": pa.array([threshold if has_split else None], pa.float64()),
        }
    )
