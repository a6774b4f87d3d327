"""Recovery drills: jobs that deliberately interrupt a stream, restart it, and count its output.

Exactly-once writes depend on checkpoints and on atomic renames in the shared directory.
Run these drills to verify both on a new cluster or file system.
"""

import logging
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorline.schema import FLEET_ZONE, POSITION_KEY
from rotorline.sources.dataset import Dataset
from rotorline.sources.folders import Folder
from rotorline.sources.tables import Step
from rotorline.sources.text_files import restore_files, extract_restored_key
from rotorline.sources.topics import FolderTopic, open_topic
from rotorline.streaming.checker import (
    open_checked_messages_table,
    describe_messages,
    start_message_checker,
)
from rotorline.streaming.loader import (
    EventTable,
    read_load_outcomes,
    create_table_loader,
)
from rotorline.streaming.publisher import Publisher
from rotorline.streaming.runner import Run, BatchWriter, finish
from rotorline.workspace import new_workspace

log = logging.getLogger(__name__)

# Marker included in every injected error to distinguish it from a real failure.
_INJECTED_FAULT = "fault-of-a-recovery-drill"


def publish_log_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish log files in two increments, restarting the publisher after each.

    The third run finds no new files. Returns per-file counts across all runs of lines read, blank
    lines, invalid lines and published messages. No file is counted twice.
    """
    work_dir = new_workspace(spark, "publish-incremental")
    lines = Dataset(spark, data_dir).log_lines()
    publisher = Publisher(
        spark, open_topic(spark, work_dir, "telemetry"), f"{work_dir}/publisher"
    )
    log_dir = f"{work_dir}/logs"
    runner = Run(f"{work_dir}/checkpoint")

    in_first_increment = F.hash("file_id") < 0
    for increment_filter in (in_first_increment, ~in_first_increment):
        restore_files(lines.filter(increment_filter), "file_id", log_dir)
        finish(publisher.watch_files(log_dir, runner))
    finish(publisher.watch_files(log_dir, runner))

    file_id = extract_restored_key("file_id")
    sum_exprs = (F.sum(name).alias(name) for name in ("lines_read", "blank", "invalid"))
    line_counts = publisher.reports.read().groupBy(file_id).agg(*sum_exprs)
    published_counts = (
        publisher.topic.read().groupBy(file_id).agg(F.count("*").alias("published"))
    )
    return line_counts.join(published_counts, "file_id", "left").fillna(0)


def load_restart_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic with an injected crash and sink failure, and count the output per partition.

    The first run crashes after writing a batch but before checkpointing it. The second replays
    that batch and then fails to write to its sink. The third completes. Every message must reach
    the table or the quarantine exactly once: ``loaded + rejected = distinct_offsets``.
    """
    work_dir = new_workspace(spark, "restart")
    topic = _build_batched_topic(Dataset(spark, data_dir), work_dir, 3)
    loader = create_table_loader(spark, work_dir, FLEET_ZONE)
    runner = Run(f"{work_dir}/checkpoint")
    # Nest the sink path under a regular file so that writes fail on any file system.
    Folder(spark, work_dir).write_text(_INJECTED_FAULT, "")
    failing_loader = replace(
        loader, target=EventTable(spark, f"{work_dir}/{_INJECTED_FAULT}/readings")
    )

    def write_then_crash(batch: DataFrame, step: Step) -> None:
        loader.store(batch, step)
        raise RuntimeError(_INJECTED_FAULT)

    def replay_then_fail_write(batch: DataFrame, step: Step) -> None:
        (loader if step.number == 0 else failing_loader).store(batch, step)

    _run_until_fault(runner, topic.stream(), write_then_crash)
    _run_until_fault(runner, topic.stream(), replay_then_fail_write)
    finish(loader.start(topic.stream(), runner))
    return (
        read_load_outcomes(loader)
        .groupBy("partition_no")
        .agg(
            F.count_if(F.col("outcome") == "loaded").alias("loaded"),
            F.count_if(F.col("outcome") == "rejected").alias("rejected"),
            F.count_distinct("msg_offset").alias("distinct_offsets"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


def fan_out_loader_and_checker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loader and the checker concurrently, interrupting and restarting the checker.

    Returns the message count, load or decode failures and next offset per consumer and partition.
    Each consumer has its own checkpoint, so both must see every message exactly once.
    """
    work_dir = new_workspace(spark, "fan-out")
    topic = _build_batched_topic(Dataset(spark, data_dir), work_dir, 2)
    loader = create_table_loader(spark, work_dir, FLEET_ZONE)
    checked_table = open_checked_messages_table(spark, f"{work_dir}/checked")
    checker_runner = Run(f"{work_dir}/checker_checkpoint")

    def fail_after_first_batch(batch: DataFrame, step: Step) -> None:
        if step.number > 0:
            raise RuntimeError(_INJECTED_FAULT)
        checked_table.append(batch, step)

    loader_query = loader.start(topic.stream(), Run(f"{work_dir}/loader_checkpoint"))
    try:
        _run_until_fault(
            checker_runner, describe_messages(topic.stream()), fail_after_first_batch
        )
    finally:
        finish(loader_query)
    finish(start_message_checker(topic.stream(), checked_table.append, checker_runner))

    outcomes = (
        read_load_outcomes(loader)
        .selectExpr(
            "'loader' AS reader", *POSITION_KEY, "outcome = 'rejected' AS failed"
        )
        .union(
            checked_table.read().selectExpr(
                "'checker'", *POSITION_KEY, "outcome != 'text'"
            )
        )
    )
    return outcomes.groupBy("reader", "partition_no").agg(
        F.count("*").alias("seen"),
        F.count_if("failed").alias("failed"),
        (F.max("msg_offset") + 1).alias("next_offset"),
    )


def _build_batched_topic(data: Dataset, work_dir: str, num_batches: int) -> FolderTopic:
    """Copy the messages to a file-backed topic that streams in ``num_batches`` micro-batches."""
    files_per_batch = data.spark.sparkContext.defaultParallelism
    topic = FolderTopic(data.spark, work_dir, "telemetry", files_per_batch)
    data.messages().repartition(
        num_batches * files_per_batch, *POSITION_KEY
    ).write.parquet(topic.path)
    return topic


def _run_until_fault(runner: Run, stream: DataFrame, write_batch: BatchWriter) -> None:
    try:
        finish(runner.start(stream, write_batch))
    except StreamingQueryException as error:
        if _INJECTED_FAULT not in str(error):
            raise
        log.info("interrupted as planned, with the position in %s", runner.checkpoint)
