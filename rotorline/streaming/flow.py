"""End-to-end ingestion from log files through a topic into a table."""

import threading
from dataclasses import asdict

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from rotorline.sources.topics import Topic
from rotorline.streaming.audit_trail import CommitLog, DeliveryLog
from rotorline.streaming.loader import LoadCounters, Loader, Quarantine, EventSink
from rotorline.streaming.publisher import Publisher
from rotorline.streaming.runner import Run, finish


class Flow:
    """A publisher and a loader on one topic, storing checkpoints and bad records under ``state``.

    With ``growing``, logs are tailed line by line; otherwise each file is read once. With
    ``audited``, the ``delivery_reports`` and ``group_commits`` tables are also written to
    ``state``. ``files_per_batch`` limits the batch size for compressed logs, whose file size
    understates the data volume.
    """

    def __init__(
        self,
        spark: SparkSession,
        log_folder: str,
        topic: Topic,
        target: EventSink,
        state: str,
        zone: str,
        growing: bool = False,
        audited: bool = False,
        files_per_batch: int | None = None,
    ):
        self.log_folder = log_folder
        self.topic = topic
        self.state = state
        self.growing = growing
        self.files_per_batch = files_per_batch
        delivery_log = DeliveryLog(spark, state) if audited else None
        commit_log = CommitLog(spark, state) if audited else None
        self.publisher = Publisher(spark, topic, f"{state}/publisher", delivery_log)
        quarantine = Quarantine(spark, f"{state}/loader/quarantine")
        counters = LoadCounters(spark, f"{state}/loader/counters")
        self.loader = Loader(target, quarantine, zone, counters, commit_log)

    def run(
        self, poll_seconds: float | None = None, stop: threading.Event | None = None
    ) -> dict[str, int]:
        """Process all available data, or poll until ``stop`` is set. Return cumulative counts."""
        ingest = self._follow_lines if self.growing else self._follow_files
        ingest(poll_seconds, stop or threading.Event())
        return self.counts()

    def counts(self) -> dict[str, int]:
        """Return record counts per stage.

        Once all input is processed, ``lines_read = blank + invalid + rejected + loaded``.
        """
        totals = self.loader.counters.totals()
        load_counts = {name: totals[name] for name in ("rejected", "loaded")}
        return asdict(self.publisher.counts()) | load_counts

    def _follow_files(self, poll_seconds: float | None, stop: threading.Event) -> None:
        runner = Run(f"{self.state}/publisher/checkpoint", poll_seconds)
        publish_query = self.publisher.watch_files(
            self.log_folder, runner, self.files_per_batch
        )
        try:
            if poll_seconds is None:
                finish(publish_query, stop=stop)
            finish(publish_query, self._start_loading(poll_seconds), stop=stop)
        finally:
            publish_query.stop()

    def _follow_lines(self, poll_seconds: float | None, stop: threading.Event) -> None:
        self.publisher.publish_appended(self.log_folder)
        load_query = self._start_loading(poll_seconds)
        try:
            while (
                poll_seconds is not None
                and load_query.isActive
                and not stop.wait(poll_seconds)
            ):
                self.publisher.publish_appended(self.log_folder)
            finish(load_query, stop=stop)
        finally:
            load_query.stop()

    def _start_loading(self, poll_seconds: float | None) -> StreamingQuery:
        runner = Run(f"{self.state}/loader/checkpoint", poll_seconds)
        return self.loader.start(self.topic.stream(), runner)
