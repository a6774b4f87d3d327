"""Wind resource statistics and yaw misalignment."""

import math
import operator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorline.functions import clock
from rotorline.functions.statistics import circular_mean
from rotorline.operators.domains import Domains
from rotorline.operators.series import get_in_range_readings

WEIBULL_SHAPE_RANGE = (0.1, 50.0)

# These keep the Taylor series for speed ** shape accurate to 13 digits even at the maximum shape.
_CELLS_PER_LOG_UNIT = 256
_SERIES_TERMS = 9
_FIT_SCHEMA = (
    "turbine_id string, readings bigint, mean_speed double, "
    "weibull_shape double, weibull_scale double"
)


def compute_wind_rose(
    readings: DataFrame, roster: DataFrame, domains: Domains
) -> DataFrame:
    """Compute each site's wind frequency across 16 direction sectors and 5 m/s speed bins."""
    # Sector boundaries are multiples of 0.25 degrees, and scaling by 4 is exact in floating point.
    sector = F.pmod(
        F.floor((F.floor(F.col("wind_direction") * 4) + 45) / 90), F.lit(16)
    )
    speed_from = F.floor(F.floor("wind_speed") / 5) * 5
    site_total = F.sum("readings").over(Window.partitionBy("site_id"))
    return (
        get_in_range_readings(readings, domains, "wind_direction", "wind_speed")
        .join(roster, "turbine_id")
        .withColumns(
            {"sector": sector.cast("int"), "speed_from": speed_from.cast("int")}
        )
        .groupBy("site_id", "sector", "speed_from")
        .agg(F.count("*").alias("readings"))
        .withColumn("site_share", F.col("readings") / site_total)
    )


def compute_yaw_errors(
    readings: DataFrame, domains: Domains, min_readings: int = 10
) -> DataFrame:
    """Compute the mean absolute yaw error and signed bias per turbine and month."""
    error = (
        F.pmod(F.col("wind_direction") - F.col("nacelle_position") + 180, F.lit(360.0))
        - 180
    )
    bias = F.round(circular_mean(error), 9)
    return (
        get_in_range_readings(readings, domains, "wind_direction", "nacelle_position")
        .groupBy("turbine_id", clock.utc_month("ts").alias("month_start"))
        .agg(
            F.count("*").alias("readings"),
            F.round(F.avg(F.abs(error)), 9).alias("mean_abs_error"),
            F.when(bias == -180, 180.0).otherwise(bias).alias("bias"),
        )
        .filter(F.col("readings") >= min_readings)
    )


def fit_weibull_distributions(
    readings: DataFrame, roster: DataFrame, domains: Domains, min_readings: int = 30
) -> DataFrame:
    """Fit a Weibull distribution to each roster turbine's wind speeds by maximum likelihood.

    The likelihood needs sums of ``speed ** shape`` for many shapes. A single pass aggregates
    moments of the log speed in narrow bins, from which those sums can be derived for any shape.
    The solver then runs on a few hundred bins per turbine, regardless of the number of readings.
    """
    log_speed = F.log("wind_speed")
    speeds = (
        get_in_range_readings(readings, domains, "wind_speed")
        .join(roster, "turbine_id", "left_semi")
        .withColumn(
            "centre", F.rint(log_speed * _CELLS_PER_LOG_UNIT) / _CELLS_PER_LOG_UNIT
        )
        .withColumn("offset", log_speed - F.col("centre"))
    )
    offset_powers = accumulate(
        [F.col("offset")] * (_SERIES_TERMS - 1), operator.mul, initial=F.lit(1.0)
    )
    bin_stats = speeds.groupBy("turbine_id", "centre").agg(
        F.array(*map(F.sum, offset_powers)).alias("moments"),
        F.sum("wind_speed").alias("total"),
        F.min("wind_speed").alias("least"),
        F.max("wind_speed").alias("greatest"),
    )
    fits = bin_stats.groupBy("turbine_id").applyInArrow(_fit_weibull, _FIT_SCHEMA)
    return fits.filter(F.col("readings") >= min_readings)


def _fit_weibull(cells: pa.Table) -> pa.Table:
    """Solve one turbine's likelihood equation for the shape by bisection, then derive the scale."""
    moments = np.stack(cells["moments"].to_numpy())
    max_centre = cells["centre"].to_numpy().max()
    centres = cells["centre"].to_numpy() - max_centre
    count = moments[:, 0].sum()
    mean_log = (centres @ moments[:, 0] + moments[:, 1].sum()) / count

    def compute_power_sums(shape: float) -> tuple[float, float]:
        """Return the sums of x ** shape and x ** shape * log(x) for x = speed / exp(max_centre)."""
        coefficients = np.array(
            [shape**j / math.factorial(j) for j in range(_SERIES_TERMS - 1)]
        )
        weights = np.exp(shape * centres)
        bin_sums = moments[:, :-1] @ coefficients
        return weights @ bin_sums, weights @ (
            centres * bin_sums + moments[:, 1:] @ coefficients
        )

    low, high = WEIBULL_SHAPE_RANGE
    while high - low > 1e-13:
        shape = (low + high) / 2
        power_sum, power_log_sum = compute_power_sums(shape)
        low, high = (
            (low, shape)
            if power_log_sum / power_sum - 1 / shape > mean_log
            else (shape, high)
        )

    min_speed = cells["least"].to_numpy().min()
    max_speed = cells["greatest"].to_numpy().max()
    scale = math.exp(max_centre) * (compute_power_sums(high)[0] / count) ** (1 / high)
    return pa.table(
        {
            "turbine_id": cells["turbine_id"][:1],
            "readings": [round(count)],
            "mean_speed": [cells["total"].to_numpy().sum() / count],
            "weibull_shape": [high],
            "weibull_scale": [min(max(scale, min_speed), max_speed)],
        }
    )
