"""Delivery report and offset commit logs, stored as dataset tables for the audits to read."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorline.schema import COMMIT_SCHEMA, REPORT_SCHEMA
from rotorline.sources.tables import AppendTable, Step
from rotorline.sources.text_files import extract_restored_key

_PARTITIONS_PER_COMMIT = 1 << 24


class DeliveryLog(AppendTable):
    """One delivery report per line sent, with its partition and offset or the send error.

    ``run_id`` is the run's start time in microseconds; a failure starts a new run. ``file_id``
    is parsed from ``file_id=<number>`` in the path, falling back to the path's ``xxhash64``.
    """

    def __init__(self, spark: SparkSession, dataset: str):
        super().__init__(spark, f"{dataset}/delivery_reports.parquet", REPORT_SCHEMA)
        self._start_run()

    def delivered(self, receipts: DataFrame, step: Step) -> None:
        """Record (source, line_no, partition_no, msg_offset) rows as delivered."""
        self.append(self._reports(receipts, None), step)

    def failed(self, messages: DataFrame, error: Exception) -> None:
        """Record (source, line_no) rows as failed. Some may still have been delivered."""
        null_position = dict.fromkeys(
            ["partition_no", "msg_offset"], F.lit(None).cast("bigint")
        )
        summary = f"{type(error).__name__}: {error}".splitlines()[0]
        self.append(
            self._reports(messages.withColumns(null_position), summary),
            Step.one_off("failure"),
        )
        self._start_run()

    def _start_run(self) -> None:
        self.run_id = time.time_ns() // 1000

    def _reports(self, messages: DataFrame, error_text: str | None) -> DataFrame:
        return messages.withColumns(
            {
                "run_id": F.lit(self.run_id),
                "file_id": F.coalesce(
                    extract_restored_key("file_id"), F.xxhash64("source")
                ),
                "error_text": F.lit(error_text).cast("string"),
                "report_ts": F.current_timestamp(),
            }
        )


class CommitLog(AppendTable):
    """A consumer's committed offsets. Each batch adds one row per partition seen so far."""

    def __init__(self, spark: SparkSession, dataset: str, group_name: str = "loader"):
        super().__init__(spark, f"{dataset}/group_commits.parquet", COMMIT_SCHEMA)
        self.group_name = group_name

    def commit(self, messages: DataFrame) -> None:
        """Commit the offsets following ``messages``, which must already be persisted.

        A retry commits the same offsets again.
        """
        step = self.next_step("commit")
        previous = self.read(step.earlier()).select("partition_no", "next_offset")
        offsets = messages.selectExpr(
            "partition_no", "msg_offset + 1 AS next_offset"
        ).union(previous)
        commits = offsets.groupBy("partition_no").agg(
            F.max("next_offset").alias("next_offset")
        )
        metadata_cols = {
            "commit_id": step.number * _PARTITIONS_PER_COMMIT + F.col("partition_no"),
            "group_name": F.lit(self.group_name),
            "commit_ts": F.current_timestamp(),
        }
        self.append(commits.withColumns(metadata_cols), step)
