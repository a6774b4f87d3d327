"""Start and gracefully stop ``foreachBatch`` streaming queries."""

import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rotorline.sources.folders import Folder
from rotorline.sources.tables import Step

BatchWriter = Callable[[DataFrame, Step], None]

_MONITOR_INTERVAL_SECONDS = 0.5
_GRACE_SECONDS = 20


@dataclass(frozen=True)
class Run:
    """Runs a streaming query with the given checkpoint location and trigger.

    The query stops after processing all available data, unless ``poll_seconds`` sets a
    processing-time trigger.
    """

    checkpoint: str
    poll_seconds: float | None = None

    def start(self, stream: DataFrame, write_batch: BatchWriter) -> StreamingQuery:
        """Pass each micro-batch to ``write_batch``, committing offsets only after it returns.

        After a crash between the write and the commit, the batch is replayed with the same step.
        """
        # Batch IDs restart with each new checkpoint, so the writer ID is unique per checkpoint.
        writer_id = f"stream-{Folder(stream.sparkSession, self.checkpoint).identity()}"
        if self.poll_seconds is None:
            trigger = {"availableNow": True}
        else:
            trigger = {
                "processingTime": f"{round(self.poll_seconds * 1000)} milliseconds"
            }

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Skip compression, as batches are only cached for seconds. This setting only affects
            # the query's cloned session.
            batch.sparkSession.conf.set(
                "spark.sql.inMemoryColumnarStorage.compressed", False
            )
            write_batch(batch, Step(writer_id, batch_id))

        sink = stream.writeStream.foreachBatch(process_batch)
        return (
            sink.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def finish(*queries: StreamingQuery, stop: threading.Event | None = None) -> None:
    """Wait until all queries terminate, one fails or ``stop`` is set, then stop them all.

    Once ``stop`` is set, in-flight batches get a grace period to complete. An interrupted batch
    is replayed on the next run.
    """
    try:
        while not (stop and stop.is_set()):
            if all(
                [query.awaitTermination(_MONITOR_INTERVAL_SECONDS) for query in queries]
            ):
                return
        deadline = time.monotonic() + _GRACE_SECONDS
        for query in queries:
            _stop_after_batch(query, deadline)
    finally:
        for query in queries:
            query.stop()


def _stop_after_batch(query: StreamingQuery, deadline: float) -> None:
    def get_last_progress_ts() -> str | None:
        progress = query.lastProgress
        return None if progress is None else progress.timestamp

    initial_progress_ts = get_last_progress_ts()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        if get_last_progress_ts() != initial_progress_ts:
            break
        time.sleep(_MONITOR_INTERVAL_SECONDS / 10)
    query.stop()
