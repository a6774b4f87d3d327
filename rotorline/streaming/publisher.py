"""Publish log files to a topic, dropping blank lines and quarantining invalid ones."""

import uuid
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rotorline.operators.log_lines import (
    BLANK,
    INVALID,
    VALID,
    has_verdict,
    validate_lines,
    classify_corruption,
)
from rotorline.session import cached
from rotorline.sources import growing_files, text_files
from rotorline.sources.folders import batch_bytes
from rotorline.sources.tables import AppendTable, Step
from rotorline.sources.topics import Topic
from rotorline.streaming.audit_trail import DeliveryLog
from rotorline.streaming.runner import Run, finish


@dataclass(frozen=True)
class PublishCounts:
    """Publisher metrics, where ``lines_read = blank + invalid + delivered``.

    ``failed`` counts messages in unacknowledged sends. An unacknowledged send fails the run,
    and the next run reprocesses its lines.
    """

    lines_read: int
    blank: int
    invalid: int
    delivered: int
    failed: int


_COUNTERS = [field.name for field in fields(PublishCounts)]
_INVALID_LINE_SCHEMA = "source string, line_no bigint, line string, reason string"


class Publisher:
    """Publishes logs to ``topic``.

    The ``state`` directory stores ``invalid_lines`` (with source, line number and reason) and
    ``reports`` (``PublishCounts`` per file and step). ``deliveries`` gets one row per line sent.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        state: str,
        deliveries: DeliveryLog | None = None,
    ):
        self.spark = spark
        self.topic = topic
        self.state = state
        self.deliveries = deliveries
        counter_schema = ", ".join(f"{name} bigint" for name in _COUNTERS)
        self.invalid_lines = self._table("invalid_lines", _INVALID_LINE_SCHEMA)
        self.reports = self._table("reports", f"source string, {counter_schema}")
        self._planned = self._table("planned_chunks", growing_files.CHUNKS_SCHEMA)
        self._positions = self._table("positions", growing_files.POSITIONS_SCHEMA)

    def publish_files(self, path: str) -> None:
        """Publish every file at ``path`` from the beginning, ignoring previous progress."""
        finish(
            self.watch_files(path, Run(f"{self.state}/full_runs/{uuid.uuid4().hex}"))
        )

    def watch_files(
        self, path: str, runner: Run, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Watch ``path`` and publish each complete file once, even across restarts."""

        def publish_batch(batch: DataFrame, step: Step) -> None:
            with cached(text_files.split_into_lines(batch)) as raw_lines:
                self.publish_lines(text_files.log_lines(raw_lines), step)

        return runner.start(
            text_files.stream_log_text(self.spark, path, files_per_batch), publish_batch
        )

    def publish_appended(self, path: str, max_bytes: int | None = None) -> None:
        """Publish lines appended to the files at ``path``, in batches of about ``max_bytes``.

        Each file's end offset is recorded in a write-ahead log and committed after publishing.
        If a logged batch was never committed, the same byte ranges are replayed first.
        """
        write_ahead_log = self._planned
        positions = self._positions
        max_bytes = max_bytes or batch_bytes(self.spark)
        caught_up = False
        while not caught_up:
            step = positions.next_step("follow")
            if not write_ahead_log.holds(step):
                committed = positions.read(step.earlier())
                unread_ranges = growing_files.find_unread_ranges(
                    self.spark, path, committed
                )
                unread_bytes = growing_files.count_unread_bytes(unread_ranges)
                if unread_bytes is None:
                    return
                caught_up = unread_bytes <= max_bytes
                fraction = 1 if caught_up else max_bytes / unread_bytes
                resolved_ranges = growing_files.follow_renames(unread_ranges)
                write_ahead_log.append(
                    growing_files.plan_chunks(resolved_ranges, fraction), step
                )
            chunks = write_ahead_log.read([step])
            publish_step = Step(f"follow-{positions.folder.identity()}", step.number)
            self.publish_lines(growing_files.read_chunks(chunks), publish_step)
            positions.append(growing_files.get_end_positions(chunks), step)

    def publish_lines(self, lines: DataFrame, step: Step) -> None:
        """Publish (source, line_no, line) rows, blocking until all valid lines are delivered."""
        line_if_invalid = F.when(has_verdict(INVALID), F.col("line"))
        with cached(
            validate_lines(lines).withColumn("line", line_if_invalid)
        ) as validated:
            invalid = validated.filter(has_verdict(INVALID)).withColumn(
                "reason", classify_corruption()
            )
            self.invalid_lines.append(invalid, step)
            counts = validated.groupBy("source").agg(
                F.count("*").alias("lines_read"),
                F.count_if(has_verdict(BLANK)).alias("blank"),
                F.count_if(has_verdict(INVALID)).alias("invalid"),
                F.count_if(has_verdict(VALID)).alias("delivered"),
            )
            valid = validated.filter(has_verdict(VALID))
            zero = F.lit(0).cast("bigint")
            try:
                self.topic.publish(valid, step)
            except Exception as error:
                failure_counts = {
                    **dict.fromkeys(_COUNTERS, zero),
                    "failed": F.col("delivered"),
                }
                self.reports.append(
                    counts.withColumns(failure_counts), Step.one_off("failure")
                )
                if self.deliveries:
                    self.deliveries.failed(valid, error)
                raise
            if self.deliveries:
                self.deliveries.delivered(self.topic.receipts(valid, step), step)
            self.reports.append(counts.withColumn("failed", zero), step)

    def counts(self) -> PublishCounts:
        """Return cumulative counts from ``reports`` across all runs."""
        totals = self.reports.read().agg(*map(F.sum, _COUNTERS)).first()
        return PublishCounts(*(total or 0 for total in totals))

    def _table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.state}/{name}", schema)
