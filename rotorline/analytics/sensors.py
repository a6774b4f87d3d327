"""Anomaly detection for sensors and turbine components."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorline.functions import clock
from rotorline.functions.numbers import round_half_away
from rotorline.operators.domains import INTEGER_METRICS, Domains
from rotorline.operators.ordered import TIME_BLOCK_BITS, with_preceding
from rotorline.operators.series import (
    group_by_period,
    series_window,
    is_in_own_block,
    get_masked_readings,
    get_in_range_readings,
)
from rotorline.operators.spans import merge_spans
from rotorline.schema import COMPONENT_TEMPERATURES
from rotorline.workspace import materialize


def detect_stuck_sensors(
    readings: DataFrame,
    domains: Domains,
    max_gap: int = 60,
    min_readings: int = 10,
    min_seconds: int = 60,
) -> DataFrame:
    """Find runs in which a sensor's value stayed constant while its turbine kept reporting.

    A single sort compares all metrics with their previous in-range values. Only the few pairs of
    consecutive equal values are kept as spans, which are then merged into runs.
    """
    metrics = [metric for metric in domains.metrics if metric not in INTEGER_METRICS]
    df = get_masked_readings(readings, domains, *metrics, look_back=max_gap)
    preceding_window = series_window().rowsBetween(Window.unboundedPreceding, -1)

    def previous_ts_if_equal(metric: str) -> Column:
        value = F.col(metric)
        previous_ts = F.max(F.when(value.isNotNull(), F.col("ts"))).over(
            preceding_window
        )
        return F.when(
            F.last(value, ignorenulls=True).over(preceding_window) == value, previous_ts
        )

    df = df.withColumns(
        {f"{m}_since": previous_ts_if_equal(m) for m in metrics}
    ).filter(is_in_own_block())
    stack_args = ", ".join(f"'{m}', {m}, {m}_since" for m in metrics)
    spans = df.selectExpr(
        "turbine_id",
        f"stack({len(metrics)}, {stack_args}) AS (metric, stuck_value, span_start)",
        "ts AS span_end",
        "1 AS weight",
    ).filter(clock.seconds_between("span_start", "span_end") <= max_gap)
    runs = merge_spans(
        spans, ["turbine_id", "metric", "stuck_value"], max_gap=0
    ).selectExpr(
        "turbine_id",
        "metric",
        "span_start AS run_start",
        "span_end AS run_end",
        "weight + 1 AS readings",
        "stuck_value",
    )
    meets_min_duration = clock.seconds_between("run_start", "run_end") >= min_seconds
    return runs.filter((F.col("readings") >= min_readings) & meets_min_duration)


def spikes(
    readings: DataFrame,
    domains: Domains,
    history_seconds: int = 600,
    min_history: int = 20,
    min_stddev: float = 0.1,
    z_limit: float = 5.0,
) -> DataFrame:
    """Find component temperatures whose absolute rolling z-score exceeds ``z_limit``.

    Rolling sums are computed as the difference of two cumulative sums. A sliding window frame
    would re-aggregate the whole window for every reading.
    """
    preceding_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    expired_window = series_window().rangeBetween(
        Window.unboundedPreceding, -history_seconds * clock.MICROS - 1
    )

    def rolling_total(agg_expr: Column) -> Column:
        return agg_expr.over(preceding_window) - F.coalesce(
            agg_expr.over(expired_window), F.lit(0)
        )

    metrics = COMPONENT_TEMPERATURES
    scaled_columns = {}
    rolling_sums = {}
    for metric in metrics:
        value = F.col(f"{metric}_scaled")
        scaled_columns[f"{metric}_scaled"] = domains.hundredths(metric)
        rolling_sums[f"{metric}_n"] = rolling_total(F.count(value))
        rolling_sums[f"{metric}_total"] = rolling_total(F.sum(value))
        rolling_sums[f"{metric}_squares"] = rolling_total(F.sum(value * value))
    stack_args = ", ".join(
        f"'{m}', {m}, {m}_scaled, {m}_n, {m}_total, {m}_squares" for m in metrics
    )
    aliases = "metric, metric_value, scaled, history_count, total, squares"

    count = F.col("history_count")
    total = F.col("total")
    count_or_null = F.when(count >= max(min_history, 2), count)
    deviation = (F.col("scaled") - total / count_or_null) / 100
    variance = (F.col("squares") * count - total * total) / (
        count_or_null * (count - 1)
    )
    stddev = F.when(variance > 0, F.sqrt(variance) / 100)
    return (
        get_masked_readings(readings, domains, *metrics, look_back=history_seconds)
        .withColumns(scaled_columns)
        .withColumns(rolling_sums)
        .filter(is_in_own_block())
        .selectExpr(
            "turbine_id", "ts", f"stack({len(metrics)}, {stack_args}) AS ({aliases})"
        )
        .withColumn("z_score", F.when(stddev >= min_stddev, deviation / stddev))
        .filter(F.abs("z_score") > z_limit)
        .withColumn("history_mean", F.col("metric_value") - deviation)
        .select(
            "turbine_id",
            "metric",
            "ts",
            "metric_value",
            count,
            "history_mean",
            "z_score",
        )
    )


def detect_overheating(
    readings: DataFrame,
    domains: Domains,
    start_above: float = 120.0,
    hold_above: float = 110.0,
    max_gap: int = 60,
) -> DataFrame:
    """Find generator overheating episodes using hysteresis thresholds.

    An episode starts at the first reading over ``start_above`` and lasts while consecutive
    readings stay over ``hold_above``. ``ended_by`` is ``cooled``, ``silence`` or ``open``.
    """
    temp = F.col("generator_temp")
    ts_micros = F.col("micros")
    window = series_window()
    series = get_in_range_readings(
        readings, domains, "generator_temp", look_back=max_gap, look_ahead=max_gap
    )
    has_previous = clock.seconds_between(F.lag("ts").over(window), "ts") <= max_gap
    has_next = clock.seconds_between("ts", F.lead("ts").over(window)) <= max_gap
    continuity_flags = {
        "continues": has_previous & (F.lag(temp).over(window) > hold_above),
        "followed": F.coalesce(has_next, F.lit(False)),
    }
    # Keep readings at or below hold_above only before a gap: one may be a turbine's last reading.
    candidates = materialize(
        series.withColumns(continuity_flags)
        .filter(is_in_own_block() & ((temp > hold_above) | ~F.col("followed")))
        .drop("id", "block")
    )

    markers = {
        "warm_since": F.when(F.col("continues"), None).otherwise(ts_micros),
        "hot_at": F.when(temp > start_above, ts_micros),
    }
    elevated_readings = candidates.filter(temp > hold_above)
    episodes = (
        with_preceding(
            elevated_readings, ["turbine_id"], "micros", TIME_BLOCK_BITS, maxima=markers
        )
        .withColumns(
            {name: F.greatest(name, current) for name, current in markers.items()}
        )
        .filter(F.col("hot_at") >= F.col("warm_since"))
        .groupBy("turbine_id", "warm_since")
        .agg(
            F.min("ts").alias("episode_start"),
            F.max("ts").alias("episode_end"),
            F.count("*").alias("readings"),
            F.max(temp).alias("peak_temp"),
            F.max_by("followed", "ts").alias("followed"),
        )
    )
    ended_by = (
        F.when(F.col("followed"), "cooled")
        .when(F.col("episode_end") < F.col("last_ts"), "silence")
        .otherwise("open")
    )
    last_readings = candidates.groupBy("turbine_id").agg(F.max("ts").alias("last_ts"))
    return (
        episodes.join(last_readings, "turbine_id")
        .withColumn("ended_by", ended_by)
        .drop("warm_since", "followed", "last_ts")
    )


def detect_peer_temperature_outliers(
    readings: DataFrame,
    roster: DataFrame,
    domains: Domains,
    min_peers: int = 3,
    min_excess: float = 8.0,
) -> DataFrame:
    """Find ten-minute mean temperatures far above the median of the site's other turbines.

    The leave-one-out median depends only on the site's middle-ranked values, so those are looked
    up once, avoiding a self-join of turbines.
    """
    metrics = COMPONENT_TEMPERATURES
    means = (
        group_by_period(
            get_masked_readings(readings, domains, *metrics), clock.TEN_MINUTES
        )
        .agg(*(F.avg(metric).alias(metric) for metric in metrics))
        .join(roster, "turbine_id")
        .unpivot(
            ["site_id", "turbine_id", "period_start"], metrics, "metric", "own_mean"
        )
        .filter(F.col("own_mean").isNotNull())
    )
    site_window = Window.partitionBy("site_id", "period_start", "metric")
    rank, peer_count = F.col("place"), F.col("peers")
    ranked = means.withColumns(
        {
            "place": F.row_number().over(site_window.orderBy("own_mean", "turbine_id")),
            "peers": F.count("*").over(site_window) - 1,
        }
    )

    def get_peer_value(peer_rank: Column) -> Column:
        lower, upper = (
            F.max(F.when(rank == peer_rank + k, F.col("own_mean"))) for k in (0, 1)
        )
        return F.when(rank > peer_rank, lower.over(site_window)).otherwise(
            upper.over(site_window)
        )

    median = (
        get_peer_value(F.ceil(peer_count / 2))
        + get_peer_value(F.floor(peer_count / 2) + 1)
    ) / 2
    return (
        ranked.withColumn("peer_median", median)
        .withColumn(
            "excess", round_half_away(F.col("own_mean") - F.col("peer_median"), 6)
        )
        .filter((peer_count >= min_peers) & (F.col("excess") > min_excess))
        .select(
            "turbine_id",
            "period_start",
            "metric",
            peer_count,
            "own_mean",
            "peer_median",
            "excess",
        )
    )
