"""Data quality and pipeline health reports, from the logs to the readings table."""

from pyspark.sql import DataFrame, SparkSession

from rotorline.audits import conformance, deliveries, logs, offsets, payloads, reconcile
from rotorline.schema import FLEET_ZONE
from rotorline.sources.dataset import Dataset


def domain_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every stored metric against its declared range, to find faulty sensors.

    Per metric, each row is counted as null, NaN, below, above or in range. The result also has
    the finite min and max, and the number of non-integer hub_speed values.
    """
    data = Dataset(spark, data_dir)
    return conformance.profile_metric_conformance(data.readings(), data.domains())


def turbine_id_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored ids against the roster, and find turbines that never report.

    Returns each id's row count, first and last timestamp and ``status``: known, silent (in the
    roster, no rows), unlisted (well formed, not in the roster), malformed, or missing (null).
    """
    data = Dataset(spark, data_dir)
    return conformance.audit_turbine_ids(data.readings(), data.roster())


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile out-of-order arrivals per turbine, to choose a lateness threshold.

    Lateness is how far a row's event time trails the maximum seen so far for its turbine.
    A backward step is a row whose event time is earlier than the previous row's.
    """
    return conformance.profile_late_arrivals(Dataset(spark, data_dir).readings())


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the (turbine, timestamp) keys that are stored with conflicting values.

    Analyses silently use the latest version. This shows where that matters: after corrections,
    or where two loggers share an id. ``differing`` lists the affected metrics.
    """
    return conformance.find_conflicting_versions(Dataset(spark, data_dir).readings())


def damaged_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log file's invalid lines by corruption type, to identify faulty loggers.

    ``damage`` is not_utf8, nul_bytes, byte_order_mark, plain_text, glued, cut_off, trailing_text
    or bad_syntax. The result includes the first and last affected line numbers.
    """
    return logs.summarize_invalid_lines(Dataset(spark, data_dir).lines_to_parse())


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, undecodable, non-JSON and non-object payloads per partition.

    Also counts objects with missing event keys and objects with unexpected keys. Values are not
    validated. An outlier partition suggests a single faulty producer.
    """
    return payloads.audit_payloads(Dataset(spark, data_dir).messages_to_parse())


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift: payload keys and value types, with first and last seen times.

    The loader ignores unknown keys, so a renamed field would silently load as null. For a key
    that differs from an event key only in case, ``resembles`` holds the expected key.
    """
    return payloads.profile_payload_keys(Dataset(spark, data_dir).messages_to_parse())


def resolve_clock_change_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event times that are ambiguous or nonexistent because of DST transitions.

    Events have no UTC offset, so the loader parses these as standard time (``loaded_ts``). For an
    ambiguous time, ``resolved_ts`` is the instant consistent with the publish time.
    """
    return payloads.find_dst_transition_events(
        Dataset(spark, data_dir).messages_to_parse(), FLEET_ZONE
    )


def delivery_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize successful and failed deliveries per publisher run and partition.

    Reports are deduplicated. ``top_error`` is the most frequent error, and offsets cover only
    delivered messages. Reports without a partition are grouped separately.
    """
    return deliveries.summarize_reports(Dataset(spark, data_dir).delivery_reports())


def publish_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of publish latency per site and day.

    ``early`` counts events published before their event time, which indicates clock skew.
    ``over_hour`` counts events delayed by a backlog.
    """
    data = Dataset(spark, data_dir)
    return deliveries.profile_publish_latency(data.events(), data.roster())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag per consumer group and partition.

    Lag is the actual message count, not the difference between offsets. A committed offset has
    ``expired`` if it precedes the oldest retained message, meaning some were never consumed.
    """
    data = Dataset(spark, data_dir)
    return offsets.compute_consumer_lag(data.messages(), data.commits())


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound a consumer's offset, to explain duplicates in the table.

    ``replayed`` counts the messages between the new offset and the previous one.
    """
    data = Dataset(spark, data_dir)
    return offsets.find_offset_rewinds(data.commits(), data.messages())


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each partition's offsets.

    A gap alone may be harmless. ``acknowledged`` counts the missing offsets that were acknowledged
    to the publisher, which are lost messages.
    """
    data = Dataset(spark, data_dir)
    return offsets.find_offset_gaps(data.messages(), data.delivery_reports())


def topic_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily message skew across the topic's partitions, including idle ones.

    ``load_factor`` is 1 for an even share. The largest partition is the bottleneck for any
    consumer that processes each partition on a single thread.
    """
    return offsets.compute_partition_skew(Dataset(spark, data_dir).messages())


def reconcile_log_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log lines whose event is missing from the table or stored with different values.

    Only loadable events with a turbine id and timestamp are checked. ``status`` is differs if the
    table has that key, and absent otherwise.
    """
    data = Dataset(spark, data_dir)
    return reconcile.find_unmatched_events(data.logged_events(), data.readings())


def reconcile_log_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged events with the topic by content, per turbine and day.

    Occurrences of an event are matched one to one. Unmatched ones are unpublished, republished,
    or found only in the topic, meaning they came from another producer.
    """
    data = Dataset(spark, data_dir)
    return reconcile.reconcile_log_with_topic(data.logged_events(), data.events())


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records at each stage from log to table, to show where they are dropped or pending.

    Lines are blank, invalid or valid. Messages are rejected or loadable. Loadable messages have
    landed if the table has an identical row, and are pending otherwise.
    """
    data = Dataset(spark, data_dir)
    lines = data.lines_to_parse()
    messages = data.messages_to_parse()
    return reconcile.count_records_by_stage(
        lines, messages, data.readings(), FLEET_ZONE
    )
