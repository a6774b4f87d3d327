"""Aggregations of readings by time period: minutes, hours and months."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorline.functions import clock
from rotorline.functions.numbers import round_half_away
from rotorline.functions.statistics import mean_bearing, sample_stddev
from rotorline.operators.domains import Domains
from rotorline.operators.series import (
    group_by_period,
    series_window,
    get_masked_readings,
    get_in_range_readings,
)
from rotorline.schema import ANGLES, RATED_POWER_KW


def period_statistics(
    readings: DataFrame, domains: Domains, seconds: int = clock.TEN_MINUTES
) -> DataFrame:
    """Compute count, mean, min, max and stddev of in-range values per turbine, period and metric.

    Compass angles get only a count and a circular mean. Metrics are aggregated in wide format
    and then unpivoted, so each reading is shuffled and grouped once.
    """

    def build_metric_stats(metric: str) -> Column:
        value = F.col(metric)
        linear_value = F.lit(None).cast("double") if metric in ANGLES else value
        return F.struct(
            F.lit(metric).alias("metric"),
            F.count(value).alias("value_count"),
            (mean_bearing(value) if metric in ANGLES else F.avg(value)).alias(
                "mean_value"
            ),
            F.min(linear_value).alias("min_seen"),
            F.max(linear_value).alias("max_seen"),
            sample_stddev(linear_value).alias("stddev_value"),
        )

    return (
        group_by_period(
            get_masked_readings(readings, domains, *domains.metrics), seconds
        )
        .agg(F.array(*map(build_metric_stats, domains.metrics)).alias("metrics"))
        .select("turbine_id", "period_start", F.inline("metrics"))
        .filter(F.col("value_count") > 0)
    )


def chart_points(
    readings: DataFrame, domains: Domains, seconds: int = clock.HOUR
) -> DataFrame:
    """Downsample power to the first, last, min and max reading per turbine and period (M4).

    A line chart with one pixel per period looks the same with these points as with all readings.
    """
    ts, power = F.col("ts"), F.col("power")
    # For each flag, pick the reading with the lowest sort key. Ties go to the earliest timestamp.
    sort_keys = {
        "is_first": ts,
        "is_last": -F.unix_micros(ts),
        "is_min": power,
        "is_max": -power,
    }
    agg_exprs = [
        F.min(F.struct(sort_key.alias("order"), ts, power))
        .dropFields("order")
        .alias(flag)
        for flag, sort_key in sort_keys.items()
    ]
    extrema = group_by_period(
        get_in_range_readings(readings, domains, "power"), seconds
    ).agg(*agg_exprs)
    points = extrema.select("*", F.inline(F.array_distinct(F.array(*sort_keys))))
    flag_cols = [(F.col(flag)["ts"] == ts).alias(flag) for flag in sort_keys]
    return points.select("turbine_id", ts, power, *flag_cols)


def compute_monthly_production(
    readings: DataFrame, roster: DataFrame, domains: Domains
) -> DataFrame:
    """Roll up monthly production at turbine, site and fleet level.

    Aggregates use ten-minute means, so turbines that report more often are not overweighted.
    """
    turbine_months = (
        group_by_period(
            get_in_range_readings(readings, domains, "power"), clock.TEN_MINUTES
        )
        .agg(F.avg("power").alias("power"))
        .groupBy("turbine_id", clock.utc_month("period_start").alias("month_start"))
        .agg(
            F.count("*").alias("periods"),
            F.sum("power").alias("total"),
            F.max("power").alias("peak"),
        )
        .join(roster, "turbine_id")
    )
    keys = ["month_start", "site_id", "turbine_id"]
    mean_power = F.sum("total") / F.sum("periods")
    agg_exprs = {
        "turbines": F.count("*"),
        "periods": F.sum("periods"),
        "mean_power": mean_power,
        "peak_power": F.max("peak"),
        "capacity_factor": mean_power / RATED_POWER_KW,
    }
    scope = (
        F.when(F.col("site_id").isNull(), "fleet")
        .when(F.col("turbine_id").isNull(), "site")
        .otherwise("turbine")
    )
    return (
        turbine_months.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .select(
            "month_start", scope.alias("scope"), "site_id", "turbine_id", *agg_exprs
        )
    )


def find_largest_ramps(
    readings: DataFrame, roster: DataFrame, domains: Domains, top_n: int = 10
) -> DataFrame:
    """Find the ``top_n`` largest minute-to-minute turbine power changes per site and month."""
    change = round_half_away(F.col("mean_power") - F.col("previous.mean_power"), 6)
    # Spark keeps only each task's ``top_n`` rows for this window, so large sites do not cause skew.
    rank_window = Window.partitionBy("site_id", "month_start").orderBy(
        F.abs("change_kw").desc(), "minute_start", "turbine_id"
    )
    return (
        consecutive_minutes(readings, domains)
        .withColumns(
            {"change_kw": change, "month_start": clock.utc_month("minute_start")}
        )
        .join(roster, "turbine_id")
        .withColumn("ramp_rank", F.row_number().over(rank_window))
        .filter(F.col("ramp_rank") <= top_n)
        .select(
            "site_id",
            "month_start",
            "ramp_rank",
            "turbine_id",
            "minute_start",
            "change_kw",
        )
    )


def consecutive_minutes(readings: DataFrame, domains: Domains) -> DataFrame:
    """Return ``mean_power`` per turbine and minute, where the preceding minute also has data.

    The ``previous`` struct holds the preceding minute's mean_power, first_power and last_power.
    """
    series = get_in_range_readings(readings, domains, "power", look_back=clock.MINUTE)
    minute_stats = group_by_period(series, clock.MINUTE).agg(
        F.avg("power").alias("mean_power"),
        F.min_by("power", "ts").alias("first_power"),
        F.max_by("power", "ts").alias("last_power"),
    )
    col_names = ("period_start", "mean_power", "first_power", "last_power")
    lag_cols = [
        F.lag(name).over(series_window("period_start")).alias(name)
        for name in col_names
    ]
    is_consecutive = (
        clock.seconds_between("previous.period_start", "period_start") == clock.MINUTE
    )
    return (
        minute_stats.withColumn("previous", F.struct(*lag_cols))
        .filter(is_consecutive)
        .select(
            "turbine_id",
            F.col("period_start").alias("minute_start"),
            "mean_power",
            "previous",
        )
    )
