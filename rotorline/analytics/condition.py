"""Condition monitoring: baseline temperature models for detecting wear and damage."""

from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorline.functions import clock
from rotorline.functions.statistics import gram_matrix
from rotorline.operators.domains import Domains
from rotorline.operators.series import get_in_range_readings
from rotorline.schema import COMPONENT_TEMPERATURES
from rotorline.workspace import materialize, materialize_lookup

ANOMALY_METRICS = ("power", "ambient_air_temp", *COMPONENT_TEMPERATURES)

_SEGMENT_SCHEMA = "turbine_id string, first_day date, last_day date, day_count bigint, mean_offset double"

# One-letter aliases for the gearbox model's variables. Covariance columns combine two, e.g. "pa".
_GEARBOX_VARIABLES = {"p": "power", "a": "ambient_air_temp", "y": "gearbox_sump_temp"}
_GEARBOX_PAIRS = list(combinations_with_replacement(_GEARBOX_VARIABLES, 2))
_MAX_SQUARED_CORRELATION = 0.9999
_ROUNDING_TOLERANCE = 1e-12


def segment_bearing_temperatures(
    readings: DataFrame, roster: DataFrame, domains: Domains, penalty: float = 20.0
) -> DataFrame:
    """Segment each turbine's daily bearing temperature offset from its site's median.

    Change points minimise the squared error plus ``penalty`` per segment. Detection runs per
    turbine on daily means, so its cost depends on the number of days, not the number of readings.
    """
    daily_means = (
        get_in_range_readings(readings, domains, "bearing_temp")
        .groupBy("turbine_id", clock.utc_day("ts").alias("day"))
        .agg(F.avg("bearing_temp").alias("mean"))
        .join(roster, "turbine_id")
    )
    offset = F.col("mean") - F.median("mean").over(Window.partitionBy("site_id", "day"))
    return (
        daily_means.select("turbine_id", "day", offset.alias("offset"))
        .groupBy("turbine_id")
        .applyInArrow(
            lambda group: _segment_with_pelt(group.sort_by("day"), penalty),
            _SEGMENT_SCHEMA,
        )
        .withColumn("mean_offset", F.round("mean_offset", 9))
    )


def compute_gearbox_residuals(
    readings: DataFrame, domains: Domains, train_until: datetime, min_readings: int = 20
) -> DataFrame:
    """Compare actual and predicted gearbox sump temperature per turbine and month.

    The model is a least-squares regression on power and air temperature, fitted per turbine on
    readings before ``train_until``. Turbines with too few training readings, or with constant or
    collinear predictors, are excluded. Both the fit and its residuals are derived from monthly
    means and covariances, so one pass suffices.
    """
    monthly_stats = (
        get_in_range_readings(readings, domains, *_GEARBOX_VARIABLES.values())
        .withColumnsRenamed(
            {metric: alias for alias, metric in _GEARBOX_VARIABLES.items()}
        )
        .groupBy(
            "turbine_id",
            clock.utc_month("ts").alias("month_start"),
            (F.col("ts") < clock.timestamp_literal(train_until)).alias("is_training"),
        )
        .agg(
            F.count("*").alias("readings"),
            *(F.avg(x).alias(x) for x in _GEARBOX_VARIABLES),
            *(F.covar_pop(x, z).alias(x + z) for x, z in _GEARBOX_PAIRS),
            *(F.min(x).alias(f"min_{x}") for x in "pa"),
            *(F.max(x).alias(f"max_{x}") for x in "pa"),
        )
    )
    expected = F.expr("fit_y + per_kw * (p - fit_p) + per_degree * (a - fit_a)")
    variance = F.expr(
        "yy - 2 * (per_kw * py + per_degree * ay)"
        " + per_kw * per_kw * pp + 2 * per_kw * per_degree * pa + per_degree * per_degree * aa"
    )
    stddev = F.when(
        variance > F.col("yy") * _ROUNDING_TOLERANCE, F.sqrt(variance)
    ).otherwise(0)
    return _with_gearbox_fit(monthly_stats, min_readings).select(
        "turbine_id",
        "month_start",
        "is_training",
        "readings",
        F.col("y").alias("actual_mean"),
        expected.alias("expected_mean"),
        F.round(F.hypot(stddev, F.col("y") - expected), 9).alias("rmse"),
    )


def compute_anomaly_scores(
    readings: DataFrame,
    roster: DataFrame,
    domains: Domains,
    min_readings: int = 30,
    ridge: float = 0.01,
    threshold: float = 30.0,
) -> DataFrame:
    """Score readings by squared Mahalanobis distance from their site's mean power and temperatures.

    ``ridge`` is added to the covariance diagonal, so that a stuck sensor does not make the distance
    infinite. A reading is flagged as an anomaly if its score exceeds ``threshold``.
    """
    metrics = ANOMALY_METRICS
    valid_readings = materialize(
        get_in_range_readings(readings, domains, *metrics)
        .join(roster, "turbine_id")
        .select(
            "id",
            "site_id",
            "turbine_id",
            *(domains.hundredths(m).alias(m) for m in metrics),
        )
    )
    count = F.count("*")
    means = F.array(*map(F.avg, metrics))
    site_baselines = (
        valid_readings.groupBy("site_id")
        .agg(
            count.alias("n"),
            means.alias("means"),
            gram_matrix(metrics).alias("products"),
        )
        .filter(F.col("n") >= min_readings)
        .select(
            "site_id",
            "means",
            _whitening_matrix(len(metrics), ridge * 100**2).alias("whitening"),
        )
    )
    deviations = {
        metric: F.col(metric) - F.col("means")[j] for j, metric in enumerate(metrics)
    }
    z_scores = {
        f"z{i}": F.expr(
            " + ".join(f"whitening[{i}][{j}] * {metrics[j]}" for j in range(i + 1))
        )
        for i in range(len(metrics))
    }
    score = sum(F.col(z) * F.col(z) for z in z_scores)
    return (
        valid_readings.join(materialize_lookup(site_baselines), "site_id")
        .withColumns(deviations)
        .withColumns(z_scores)
        .select("id", "site_id", "turbine_id", score.alias("score"))
        .withColumn("is_anomaly", F.col("score") > threshold)
    )


def _with_gearbox_fit(monthly_stats: DataFrame, min_readings: int) -> DataFrame:
    """Pool each turbine's training months into ``fit_`` moments and solve for the two slopes."""
    window = Window.partitionBy("turbine_id")

    def if_training(expr: str) -> Column:
        return F.when(F.col("is_training"), F.expr(expr))

    count = F.sum(if_training("readings")).over(window)

    def pooled_mean(expr: str) -> Column:
        return F.sum(if_training(f"readings * ({expr})")).over(window) / count

    def has_variance(x: str) -> Column:
        return F.min(if_training(f"min_{x}")).over(window) < F.max(
            if_training(f"max_{x}")
        ).over(window)

    means = {f"fit_{x}": pooled_mean(x) for x in _GEARBOX_VARIABLES}
    covariances = {
        f"fit_{x}{z}": pooled_mean(f"{x}{z} + ({x} - fit_{x}) * ({z} - fit_{z})")
        for x, z in _GEARBOX_PAIRS
    }
    determinant = F.expr("fit_pp * fit_aa - fit_pa * fit_pa")
    slopes = {
        "per_kw": F.try_divide(
            F.expr("fit_py * fit_aa - fit_ay * fit_pa"), determinant
        ),
        "per_degree": F.try_divide(
            F.expr("fit_ay * fit_pp - fit_py * fit_pa"), determinant
        ),
    }
    return (
        monthly_stats.withColumn(
            "determined",
            (count >= min_readings) & has_variance("p") & has_variance("a"),
        )
        .withColumns(means)
        .withColumns(covariances)
        .filter(
            f"determined AND fit_pa * fit_pa <= fit_pp * fit_aa * {_MAX_SQUARED_CORRELATION}"
        )
        .withColumns(slopes)
    )


def _whitening_matrix(num_metrics: int, ridge: float) -> Column:
    """Compute a site's whitening matrix: the inverse Cholesky factor of its covariance matrix."""

    @F.arrow_udf("array<array<double>>")
    def inverse_cholesky(
        counts: pa.Array, means: pa.Array, products: pa.Array
    ) -> pa.Array:
        n = counts.to_numpy().reshape(-1, 1, 1)
        mean = means.flatten().to_numpy().reshape(-1, num_metrics, 1)
        gram = (
            products.flatten()
            .flatten()
            .to_numpy()
            .reshape(-1, num_metrics, num_metrics)
        )
        covariance = (gram - n * mean @ mean.mT) / (n - 1) + ridge * np.eye(num_metrics)
        factors = np.linalg.inv(np.linalg.cholesky(covariance))
        return pa.array(factors.tolist(), pa.list_(pa.list_(pa.float64())))

    return inverse_cholesky("n", "means", "products")


def _segment_with_pelt(daily_offsets: pa.Table, penalty: float) -> pa.Table:
    """Split daily offsets at change points using PELT (Killick, Fearnhead and Eckley, 2012)."""
    offsets = daily_offsets["offset"].to_numpy()
    sums, sq_sums = (
        np.concatenate([[0.0], np.cumsum(terms)]) for terms in (offsets, offsets**2)
    )
    best_cost = np.zeros(len(sums))
    best_start = np.zeros(len(sums), dtype=int)
    starts = np.array([0])
    for end in range(1, len(sums)):
        errors = (
            sq_sums[end]
            - sq_sums[starts]
            - (sums[end] - sums[starts]) ** 2 / (end - starts)
        )
        costs = best_cost[starts] + errors
        best_cost[end], best_start[end] = costs.min() + penalty, starts[costs.argmin()]
        starts = np.append(starts[costs <= best_cost[end]], end)

    boundaries = [len(offsets)]
    while boundaries[0] > 0:
        boundaries.insert(0, best_start[boundaries[0]])
    seg_starts = np.array(boundaries[:-1])
    seg_ends = np.array(boundaries[1:])
    return pa.table(
        {
            "turbine_id": daily_offsets["turbine_id"].take(seg_starts),
            "first_day": daily_offsets["day"].take(seg_starts),
            "last_day": daily_offsets["day"].take(seg_ends - 1),
            "day_count": seg_ends - seg_starts,
            "mean_offset": (sums[seg_ends] - sums[seg_starts])
            / (seg_ends - seg_starts),
        }
    )
