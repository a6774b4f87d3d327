"""Data quality checks for value ranges, turbine ids, conflicting versions and late arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorline.functions import clock
from rotorline.functions.numbers import is_finite
from rotorline.functions.text import full_match
from rotorline.operators.domains import INTEGER_METRICS, Domains
from rotorline.operators.events import has_reading_key
from rotorline.operators.ordered import ID_BLOCK_BITS, with_preceding
from rotorline.operators.series import mark_latest
from rotorline.schema import METRICS, READING_KEY, POSITION_KEY
from rotorline.workspace import materialize_lookup

TURBINE_ID_PATTERN = "Turbine_[1-9][0-9]*"


def profile_metric_conformance(readings: DataFrame, domains: Domains) -> DataFrame:
    """Compute each metric's value counts by category and finite min/max in a single scan."""

    def profile_metric(metric: str) -> Column:
        value, (low, high) = F.col(metric), domains.bounds[metric]
        finite_value = F.when(is_finite(value), value)
        row_count = F.count("*")
        non_null_count = F.count(value)
        nan_count = F.count_if(F.isnan(value))
        # Spark sorts NaN above every number.
        below_count = F.count_if(value < low)
        above_or_nan_count = F.count_if(value > high)
        stats = {
            "metric": F.lit(metric),
            "row_count": row_count,
            "null_count": row_count - non_null_count,
            "nan_count": nan_count,
            "below_count": below_count,
            "above_count": above_or_nan_count - nan_count,
            "in_range_count": non_null_count - below_count - above_or_nan_count,
            "fraction_count": F.count_if(_is_non_integer(metric)),
            "min_seen": F.min(finite_value),
            "max_seen": F.max(finite_value),
        }
        return F.struct(*(stat.alias(name) for name, stat in stats.items()))

    profiles = readings.agg(
        F.array(*map(profile_metric, domains.metrics)).alias("metrics")
    )
    return profiles.select(F.inline("metrics"))


def find_violations(
    events: DataFrame, domains: Domains, roster: DataFrame
) -> DataFrame:
    """Return one row per value that is NaN, out of range, or fractional in an integer metric."""

    def classify_violation(metric: str) -> Column:
        value, (low, high) = F.col(metric), domains.bounds[metric]
        return (
            F.when(F.isnan(value), "nan")
            .when(value < low, "below")
            .when(value > high, "above")
            .when(_is_non_integer(metric), "fraction")
        )

    violations = {metric: classify_violation(metric) for metric in domains.metrics}
    stack_args = [
        arg
        for metric in violations
        for arg in (F.lit(metric), F.col(metric), violations[metric])
    ]
    unpivoted = F.stack(F.lit(len(violations)), *stack_args).alias(
        "metric", "metric_value", "violation"
    )
    return (
        events.filter(F.coalesce(*violations.values()).isNotNull())
        .select(*POSITION_KEY, *READING_KEY, unpivoted)
        .filter(F.col("violation").isNotNull())
        .join(roster, "turbine_id", "left")
        .select(
            *POSITION_KEY,
            "metric",
            "turbine_id",
            "site_id",
            "ts",
            "metric_value",
            "violation"
        )
    )


def audit_turbine_ids(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Classify each id in the table or roster as missing, silent, known, unlisted or malformed."""
    id_stats = (
        readings.select(*READING_KEY)
        .unionByName(roster, allowMissingColumns=True)
        .groupBy("turbine_id")
        .agg(
            F.bool_or(F.col("site_id").isNotNull()).alias("listed"),
            F.count_if(F.col("site_id").isNull()).alias("row_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    status = (
        F.when(F.col("turbine_id").isNull(), "missing")
        .when(F.col("row_count") == 0, "silent")
        .when(F.col("listed"), "known")
        .when(full_match(F.col("turbine_id"), TURBINE_ID_PATTERN), "unlisted")
        .otherwise("malformed")
    )
    return id_stats.select(
        "turbine_id", status.alias("status"), "row_count", "first_ts", "last_ts"
    )


def profile_late_arrivals(readings: DataFrame) -> DataFrame:
    """Summarize lateness per turbine, relative to the latest event time it had already reported."""
    ts = F.col("ts")
    arrivals = with_preceding(
        readings.filter(has_reading_key()).select("id", *READING_KEY),
        ["turbine_id"],
        "id",
        ID_BLOCK_BITS,
        maxima={"newest_ts": ts},
        previous={"previous_ts": ts},
    )
    lateness = F.greatest(clock.seconds_between(ts, "newest_ts"), F.lit(0.0))
    return arrivals.groupBy("turbine_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(lateness > 0).alias("late_rows"),
        F.count_if(lateness > clock.TEN_MINUTES).alias("late_over_10min"),
        F.count_if(lateness > clock.DAY).alias("late_over_day"),
        F.max(lateness).alias("max_late_seconds"),
        F.count_if(ts < F.col("previous_ts")).alias("backward_steps"),
    )


def find_conflicting_versions(readings: DataFrame) -> DataFrame:
    """Find reading keys stored with conflicting values, and list the metrics that differ.

    Only three columns are read to find the few duplicate keys. Full rows are then compared for
    those keys alone.
    """
    flagged = mark_latest(readings.filter(has_reading_key()).select("id", *READING_KEY))
    # Joining on the same keys as the groupBy below would stop Spark splitting skewed partitions.
    micros = F.unix_micros("ts").alias("micros")
    duplicate_keys = (
        flagged.filter(~F.col("is_latest")).select("turbine_id", micros).distinct()
    )

    def name_if_conflicting(metric: str) -> Column:
        is_partly_null = F.count(metric).between(1, F.count("*") - 1)
        return F.when(is_partly_null | (F.min(metric) != F.max(metric)), metric)

    return (
        readings.select("*", micros)
        .join(materialize_lookup(duplicate_keys), duplicate_keys.columns, "left_semi")
        .groupBy(*READING_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.concat_ws(",", *map(name_if_conflicting, sorted(METRICS))).alias(
                "differing"
            ),
        )
        .filter(F.col("differing") != "")
    )


def _is_non_integer(metric: str) -> Column:
    if metric not in INTEGER_METRICS:
        return F.lit(False)
    return F.col(metric) != F.rint(metric)
