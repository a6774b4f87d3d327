"""Jobs that publish, ingest and recover events from log files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorline.audits.deliveries import find_undelivered_lines
from rotorline.audits.offsets import get_latest_commits
from rotorline.operators.log_lines import salvage_fragments
from rotorline.schema import FIELDS, FLEET_ZONE, POSITION_KEY
from rotorline.sources.dataset import Dataset
from rotorline.sources.tables import Step
from rotorline.sources.text_files import restore_files, extract_restored_key
from rotorline.sources.topics import open_topic
from rotorline.streaming.flow import Flow
from rotorline.streaming.loader import EventTable, read_load_outcomes
from rotorline.streaming.publisher import Publisher
from rotorline.workspace import materialize, materialize_lookup, new_workspace

log = logging.getLogger(__name__)


def publish_log_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the log files to a new topic, and return its messages.

    Each line that is a single JSON value after trimming whitespace becomes one unkeyed message.
    It is sent verbatim, so ``payload`` equals ``source_line``. Blank lines are dropped, and invalid
    lines are quarantined without blocking the rest.
    """
    work_dir = new_workspace(spark, "publish")
    restore_files(Dataset(spark, data_dir).log_lines(), "file_id", f"{work_dir}/logs")
    publisher = Publisher(
        spark, open_topic(spark, work_dir, "telemetry"), f"{work_dir}/publisher"
    )
    publisher.publish_files(f"{work_dir}/logs")
    log.info("published: %s", publisher.counts())
    payload = F.col("payload").cast("string")
    return publisher.topic.read().select(
        extract_restored_key("file_id"),
        payload.alias("source_line"),
        payload.alias("payload"),
    )


def log_to_table_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log files through a new topic into a new table, and return the table.

    It has the 14 fields of every line accepted by both the publisher and the loader, including
    duplicates. Records rejected by either stage are counted and quarantined with the reason.
    """
    work_dir = new_workspace(spark, "end-to-end")
    restore_files(Dataset(spark, data_dir).log_lines(), "file_id", f"{work_dir}/logs")
    topic = open_topic(spark, work_dir, "telemetry")
    table = EventTable(spark, f"{work_dir}/readings")
    counts = Flow(
        spark, f"{work_dir}/logs", topic, table, f"{work_dir}/state", FLEET_ZONE
    ).run()
    log.info("records per stage: %s", counts)
    return table.read().select(*FIELDS)


def flow_with_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline, recording delivery reports and commits, and trace every published line.

    Each row has the message's partition and offset, the loader's committed offset for that
    partition, and the outcome: loaded (with turbine id and timestamp) or rejected.
    """
    work_dir = new_workspace(spark, "audit-trail")
    restore_files(
        Dataset(spark, data_dir).log_lines(),
        "file_id",
        f"{work_dir}/logs",
        in_parts=False,
    )
    topic = open_topic(spark, work_dir, "telemetry")
    table = EventTable(spark, f"{work_dir}/readings")
    pipeline = Flow(
        spark,
        f"{work_dir}/logs",
        topic,
        table,
        f"{work_dir}/state",
        FLEET_ZONE,
        audited=True,
    )
    log.info("records per stage: %s", pipeline.run())
    committed_offsets = materialize_lookup(
        get_latest_commits(pipeline.loader.commits.read())
    )
    delivery_cols = ["file_id", "line_no", "error_text", *POSITION_KEY]
    return (
        pipeline.publisher.deliveries.read()
        .join(committed_offsets, "partition_no", "left")
        .join(read_load_outcomes(pipeline.loader), list(POSITION_KEY), "left")
        .select(*delivery_cols, "committed_offset", "outcome", "turbine_id", "ts")
    )


def republish_undelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish and return only the valid lines that were not acknowledged in any run.

    Republishing whole files would duplicate all other lines. Each row has the line's number of
    failed runs and its last error, or 0 and null if it has no delivery report.
    """
    data = Dataset(spark, data_dir)
    lines = materialize(
        find_undelivered_lines(data.log_lines(), data.delivery_reports())
    )
    topic = open_topic(spark, new_workspace(spark, "republish"), "telemetry")
    messages = lines.selectExpr(
        "source_line AS payload", "string(file_id) AS source", "line_no"
    )
    topic.publish(messages, Step.one_off("republish"))
    return lines


def salvage_torn_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover intact events from concatenated or corrupted log lines.

    The publisher rejects such lines entirely. Each row is one intact event with a turbine id and
    timestamp, plus its file, line number and position among that line's ``{...}`` fragments.
    """
    return salvage_fragments(Dataset(spark, data_dir).lines_to_parse(), FLEET_ZONE)
