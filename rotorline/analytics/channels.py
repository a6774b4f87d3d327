"""Percentiles and pairwise correlations of sensor channels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorline.functions.statistics import gram_matrix
from rotorline.operators.domains import Domains
from rotorline.operators.series import get_masked_readings
from rotorline.schema import ANGLES

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# A KLL sketch of this size takes about 100 KB and has a rank error of about 0.02 percent.
_SKETCH_SIZE = 4096


def compute_channel_correlations(
    readings: DataFrame, roster: DataFrame, domains: Domains
) -> DataFrame:
    """Compute the Pearson correlation of each metric pair per site, excluding compass angles.

    Each pair uses only rows where both metrics are in range. Rows are pre-aggregated once by a
    bitmask of in-range metrics, and each pair then merges the partial aggregates that cover it.
    """
    metrics = sorted(metric for metric in domains.metrics if metric not in ANGLES)
    in_range_mask = sum(
        F.col(m).isNotNull().cast("int") * 2**bit for bit, m in enumerate(metrics)
    )
    partial_aggs = (
        get_masked_readings(readings, domains, *metrics)
        .join(roster, "turbine_id")
        .select(
            "site_id", *(domains.hundredths(metric).alias(metric) for metric in metrics)
        )
        .groupBy("site_id", in_range_mask.alias("in_range"))
        .agg(
            F.count("*").alias("rows"),
            F.array(*map(F.sum, metrics)).alias("sums"),
            F.array(*map(F.min, metrics)).alias("lows"),
            F.array(*map(F.max, metrics)).alias("highs"),
            gram_matrix(metrics).alias("products"),
        )
    )

    def if_pair_valid(expr: str) -> Column:
        return F.when(F.expr("products[a][b]").isNotNull(), F.expr(expr))

    pair_count = F.sum(if_pair_valid("rows"))

    def comoment(x: str, y: str) -> Column:
        sum_x = F.sum(if_pair_valid(f"sums[{x}]"))
        sum_y = F.sum(if_pair_valid(f"sums[{y}]"))
        return pair_count * F.sum(if_pair_valid(f"products[{x}][{y}]")) - sum_x * sum_y

    def has_variance(x: str) -> Column:
        return F.min(if_pair_valid(f"lows[{x}]")) < F.max(if_pair_valid(f"highs[{x}]"))

    correlation = F.try_divide(
        comoment("a", "b"), F.sqrt(comoment("a", "a") * comoment("b", "b"))
    )
    return (
        partial_aggs.select("*", F.posexplode(F.lit(metrics)).alias("a", "metric_a"))
        .select("*", F.posexplode(F.lit(metrics)).alias("b", "metric_b"))
        .filter("a < b")
        .groupBy("site_id", "metric_a", "metric_b")
        .agg(
            F.zeroifnull(pair_count).alias("pair_count"),
            F.when(has_variance("a") & has_variance("b"), correlation).alias(
                "correlation"
            ),
        )
    )


def estimate_percentiles(readings: DataFrame, domains: Domains) -> DataFrame:
    """Estimate percentiles of in-range values per turbine and metric, shuffling only KLL sketches.

    Each estimate is an observed value. Beyond a few thousand values, randomized sketch compaction
    can make results differ slightly between runs.
    """

    def build_metric_sketch(metric: str) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"),
            F.count(metric).alias("value_count"),
            F.kll_sketch_agg_double(metric, _SKETCH_SIZE).alias("sketch"),
        )

    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit(list(PERCENTILES.values()))
    )
    percentile_cols = [
        F.col("estimates")[i].alias(name) for i, name in enumerate(PERCENTILES)
    ]
    return (
        domains.mask(readings.filter(F.col("turbine_id").isNotNull()), *domains.metrics)
        .groupBy("turbine_id")
        .agg(F.array(*map(build_metric_sketch, domains.metrics)).alias("metrics"))
        .select("turbine_id", F.inline("metrics"))
        .filter(F.col("value_count") > 0)
        .withColumn("estimates", estimates)
        .select("turbine_id", "metric", "value_count", *percentile_cols)
    )
