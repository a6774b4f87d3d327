"""Reconciliation checks across pipeline stages: log, topic, table and dumps."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorline.functions import clock
from rotorline.operators.copies import count_copies
from rotorline.operators.dump_records import is_malformed_record, is_valid_record
from rotorline.operators.events import is_accepted, has_reading_key, parse_events
from rotorline.operators.log_lines import (
    BLANK,
    INVALID,
    VALID,
    has_verdict,
    validate_lines,
)
from rotorline.operators.positions import count_in_ranges
from rotorline.operators.pruning import filter_to_id_range, filter_to_event_days
from rotorline.schema import FIELDS, METRICS, READING_KEY
from rotorline.workspace import materialize, materialize_lookup


def find_unmatched_events(log_events: DataFrame, readings: DataFrame) -> DataFrame:
    """Return log events with no identical stored row, scanning only the days the logs cover.

    ``status`` is ``differs`` if the event's turbine and timestamp are stored, else ``absent``.
    The log and table are unioned and grouped, so duplicates collapse before the shuffle. Unique
    events keep their line position; only the few duplicated ones are joined back to the log.
    """
    key_cols = list(READING_KEY)
    line_cols = ["file_id", "line_no"]
    metrics = F.struct(*METRICS)
    log_events = materialize(
        log_events.filter(has_reading_key()).select(*line_cols, *FIELDS)
    )
    stored = filter_to_event_days(log_events, readings).select(*FIELDS)
    stored_keys = (
        stored.select(*key_cols).distinct().withColumn("status", F.lit("differs"))
    )
    unmatched = materialize(
        log_events.unionByName(stored, allowMissingColumns=True)
        .groupBy(*FIELDS)
        .agg(
            F.bool_or(F.col("line_no").isNull()).alias("landed"),
            (F.count("line_no") > 1).alias("repeated"),
            *(F.max(name).alias(name) for name in line_cols),
        )
        .filter(~F.col("landed"))
        .select(
            *line_cols,
            *key_cols,
            "repeated",
            F.when(F.col("repeated"), metrics).alias("values"),
        )
        .join(materialize_lookup(stored_keys), key_cols, "left")
        .fillna({"status": "absent"})
    )
    duplicates = materialize_lookup(unmatched.filter("repeated").drop(*line_cols))
    occurrences = log_events.select(*line_cols, *key_cols, metrics.alias("values"))
    return (
        unmatched.filter(~F.col("repeated"))
        .unionByName(occurrences.join(duplicates, [*key_cols, "values"]))
        .select(*line_cols, *key_cols, "status")
    )


def reconcile_log_with_topic(
    log_events: DataFrame, topic_events: DataFrame
) -> DataFrame:
    """Count matched, unpublished, republished and topic-only events per turbine and day."""
    log_count = F.col("upstream")
    topic_count = F.col("downstream")
    matched = F.least(log_count, topic_count)
    return (
        count_copies(log_events, topic_events)
        .filter(has_reading_key())
        .groupBy("turbine_id", clock.utc_day("ts").alias("event_day"))
        .agg(
            F.sum(matched).alias("matched"),
            F.sum(log_count - matched).alias("unpublished"),
            F.sum(F.when(log_count > 0, topic_count - matched).otherwise(0)).alias(
                "republished"
            ),
            F.sum(F.when(log_count == 0, topic_count).otherwise(0)).alias("topic_only"),
        )
    )


def count_records_by_stage(
    lines: DataFrame, messages: DataFrame, readings: DataFrame, zone: str
) -> DataFrame:
    """Count the records at each of the ten stages from the logs to the table."""
    parsed = materialize(parse_events(messages, zone).select(*FIELDS, "reason"))
    events = parsed.filter(is_accepted())
    topic_count = F.col("upstream")
    totals = [
        validate_lines(lines).agg(
            F.count("*").alias("log_lines"),
            F.count_if(has_verdict(BLANK)).alias("log_blank"),
            F.count_if(has_verdict(INVALID)).alias("log_invalid"),
            F.count_if(has_verdict(VALID)).alias("log_valid"),
        ),
        parsed.agg(
            F.count("*").alias("topic_messages"),
            F.count("reason").alias("topic_rejected"),
            F.count_if(is_accepted()).alias("topic_loadable"),
        ),
        count_copies(events, filter_to_event_days(events, readings)).agg(
            F.sum(F.when(F.col("downstream") > 0, topic_count)).alias("topic_landed"),
            F.sum(F.when(F.col("downstream") == 0, topic_count)).alias("topic_pending"),
        ),
        readings.agg(F.count("*").alias("table_rows")),
    ]
    stage_counts = (df.unpivot([], None, "stage", "record_count") for df in totals)
    return reduce(DataFrame.union, stage_counts).fillna(0)


def verify_dumps(records: DataFrame, readings: DataFrame) -> DataFrame:
    """Reconcile each dump with the table and count the unexported rows in its id range."""
    records = materialize(records.select("export_id", "verdict", "id", *FIELDS))
    rejected = records.groupBy("export_id").agg(
        F.count_if(is_malformed_record()).alias("rejected")
    )
    valid_records = records.filter(is_valid_record())
    readings = filter_to_id_range(valid_records, readings)
    first_id = F.col("first_id")
    last_id = F.col("last_id")
    compared = count_in_ranges(
        _compare_dump_records(valid_records, readings),
        first_id,
        last_id,
        readings,
        "id",
        [],
        "spanned",
    )
    return rejected.join(compared, "export_id", "left").select(
        "export_id",
        "rejected",
        F.zeroifnull(F.col("records") - F.col("found")).alias("not_in_table"),
        F.zeroifnull("identical").alias("identical"),
        F.zeroifnull(F.col("found") - F.col("identical")).alias("changed"),
        first_id,
        last_id,
        F.zeroifnull(F.col("spanned") - F.col("ids_found")).alias("not_exported"),
    )


def _compare_dump_records(records: DataFrame, readings: DataFrame) -> DataFrame:
    stored = readings.select(
        F.col("id").alias("stored_id"), F.struct(*FIELDS).alias("stored")
    )
    return (
        records.join(stored, F.col("id") == F.col("stored_id"), "left")
        .groupBy("export_id")
        .agg(
            F.count("*").alias("records"),
            F.count("stored_id").alias("found"),
            F.count_if(F.col("stored") == F.struct(*FIELDS)).alias("identical"),
            F.count_distinct("stored_id").alias("ids_found"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )
