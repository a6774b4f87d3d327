"""Audits of the publisher's delivery reports. A null ``error_text`` means delivered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorline.functions import clock
from rotorline.operators.log_lines import VALID, has_verdict, validate_lines
from rotorline.operators.quantiles import nearest_rank, get_values_at_ranks
from rotorline.workspace import materialize, materialize_lookup

_LINE_KEYS = ["file_id", "line_no"]


def summarize_reports(reports: DataFrame) -> DataFrame:
    """Summarize deliveries and failures per run and partition, after deduplicating reports."""
    by_outcome = (
        reports.distinct()
        .groupBy("run_id", "partition_no", "error_text")
        .agg(
            F.count("*").alias("reports"),
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
            F.max("report_ts").alias("report_ts"),
        )
    )
    is_delivered = F.col("error_text").isNull()
    count = F.col("reports")
    most_common_error = F.min(F.when(~is_delivered, F.struct(-count, "error_text")))
    return by_outcome.groupBy("run_id", "partition_no").agg(
        F.sum(F.when(is_delivered, count).otherwise(0)).alias("delivered"),
        F.sum(F.when(is_delivered, 0).otherwise(count)).alias("failed"),
        most_common_error["error_text"].alias("top_error"),
        F.min(F.when(is_delivered, F.col("first"))).alias("first_offset"),
        F.max(F.when(is_delivered, F.col("last"))).alias("last_offset"),
        F.max("report_ts").alias("last_report_ts"),
    )


def find_undelivered_lines(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Find valid log lines that no run delivered, with their failed run count and last error.

    Lines are joined to reports using only their key columns. Payloads are then fetched and
    validated only for the few undelivered lines.
    """
    error = F.col("error_text")
    delivered = reports.filter(error.isNull()).select(*_LINE_KEYS).distinct()
    failures = (
        reports.filter(error.isNotNull())
        .groupBy(*_LINE_KEYS)
        .agg(
            F.count_distinct("run_id").alias("failed_runs"),
            F.max_by(error, F.struct("report_ts", "run_id")).alias("last_error"),
        )
    )
    undelivered = (
        lines.select(*_LINE_KEYS)
        .join(delivered, _LINE_KEYS, "anti")
        .join(failures, _LINE_KEYS, "left")
    )
    validated = validate_lines(lines.join(materialize_lookup(undelivered), _LINE_KEYS))
    return validated.filter(has_verdict(VALID)).select(
        *_LINE_KEYS,
        F.col("payload").alias("source_line"),
        F.zeroifnull("failed_runs").alias("failed_runs"),
        "last_error",
    )


def profile_publish_latency(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Summarize the latency from event time to broker time per site and publish day.

    Percentiles are exact. Negative delays indicate clock skew; long ones indicate backlogs.
    Turbines missing from the roster are grouped under a null site.
    """
    delays = materialize(
        events.filter(F.col("ts").isNotNull())
        .join(roster, "turbine_id", "left")
        .select(
            # Wrap the join keys in a struct to make the join on site_id null-safe.
            F.struct("site_id", clock.utc_day("broker_ts").alias("publish_day")).alias(
                "group"
            ),
            clock.seconds_between("ts", "broker_ts").alias("delay"),
        )
    )
    delay = F.col("delay")
    totals = delays.groupBy("group").agg(
        F.count("*").alias("messages"),
        F.count_if(delay < 0).alias("early"),
        F.count_if(delay > clock.HOUR).alias("over_hour"),
        F.max(delay).alias("max_delay"),
    )
    ranks = {
        f"p{percentile}_delay": nearest_rank(percentile) for percentile in (50, 95, 99)
    }
    return totals.join(
        get_values_at_ranks(delays, ["group"], "delay", ranks), "group"
    ).select("group.*", "messages", "early", "over_hour", *ranks, "max_delay")
