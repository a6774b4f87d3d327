"""Load each topic message exactly once into either the target table or the quarantine.

Invalid messages are quarantined. A target write failure fails the run without rejecting any
messages, and the next run retries the same batch.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rotorline.functions import clock
from rotorline.operators.admission import LOADABLE, ValidationPolicy
from rotorline.operators.events import is_accepted, parse_events, payload_size
from rotorline.schema import (
    ARRIVAL_ORDER,
    FIELDS,
    LOADED_SCHEMA,
    POSITION_KEY,
    QUARANTINE_SCHEMA,
)
from rotorline.session import cached, repartition_small_scan
from rotorline.sources.tables import AppendTable, Step
from rotorline.streaming.audit_trail import CommitLog
from rotorline.streaming.runner import Run

_COUNTERS = ("messages", "loaded", "rejected", "payload_bytes")


class EventSink(Protocol):
    """An idempotent sink for event batches that skips steps it has already committed."""

    admission: ValidationPolicy

    def append(self, df: DataFrame, step: Step) -> None:
        """Write valid rows containing the 14 event fields, ``broker_ts``, partition and offset."""

    def read(self) -> DataFrame:
        """Read the sink's current contents."""


class EventTable(AppendTable):
    """An append-only sink for loadable events, including duplicates, with partition and offset."""

    admission = LOADABLE

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, LOADED_SCHEMA)


class Quarantine(AppendTable):
    """A dead-letter table storing raw payload, rejection reason, topic, partition and offset."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, QUARANTINE_SCHEMA)


class LoadCounters:
    """Per-batch load metrics, grouped by the minute in which messages were published."""

    def __init__(self, spark: SparkSession, path: str):
        counter_schema = ", ".join(f"{name} bigint" for name in _COUNTERS)
        self.table = AppendTable(
            spark, path, f"minute_start timestamp, {counter_schema}"
        )

    def add(self, validated: DataFrame, step: Step) -> None:
        """Record metrics for a batch of parsed messages. Retries are not double-counted."""
        minute = clock.period_start("broker_ts", clock.MINUTE).alias("minute_start")
        counts = validated.groupBy(minute).agg(
            F.count("*").alias("messages"),
            F.count_if(is_accepted()).alias("loaded"),
            F.count("reason").alias("rejected"),
            F.sum(F.zeroifnull("payload_bytes")).alias("payload_bytes"),
        )
        self.table.append(counts, step)

    def by_minute(self) -> DataFrame:
        """Return throughput and reject rate per minute across all batches."""
        sum_exprs = (F.sum(name).alias(name) for name in _COUNTERS)
        minute_totals = self.table.read().groupBy("minute_start").agg(*sum_exprs)
        return minute_totals.withColumn(
            "reject_rate", F.col("rejected") / F.col("messages")
        )

    def totals(self) -> dict[str, int]:
        """Return the sum of each counter across all batches and minutes."""
        sum_exprs = (F.zeroifnull(F.sum(name)).alias(name) for name in _COUNTERS)
        return self.table.read().agg(*sum_exprs).first().asDict()


@dataclass(frozen=True)
class Loader:
    """Loads messages, interpreting their timestamps as local time in ``zone``.

    Optionally records metrics in ``counters`` and queryable offsets in ``commits``.
    """

    target: EventSink
    quarantine: Quarantine
    zone: str
    counters: LoadCounters | None = None
    commits: CommitLog | None = None

    def start(self, messages: DataFrame, runner: Run) -> StreamingQuery:
        """Start loading a message stream, resuming from its checkpoint."""
        return runner.start(
            messages.select(*ARRIVAL_ORDER, "topic", "payload"), self.store
        )

    def store(self, messages: DataFrame, step: Step) -> None:
        """Parse a batch of messages once and write it, skipping outputs already committed."""
        with cached(
            self._judge(repartition_small_scan(messages, *POSITION_KEY))
        ) as validated:
            self.target.append(validated.filter(is_accepted()), step)
            self.quarantine.append(validated.filter(~is_accepted()), step)
            if self.counters:
                self.counters.add(validated, step)
            if self.commits:
                self.commits.commit(validated)

    def _judge(self, messages: DataFrame) -> DataFrame:
        """Parse and validate messages, retaining the raw payload only for rejected ones."""
        return self.target.admission.apply(parse_events(messages, self.zone)).select(
            *ARRIVAL_ORDER,
            *FIELDS,
            "topic",
            "reason",
            "bad_keys",
            payload_size().alias("payload_bytes"),
            F.when(~is_accepted(), F.col("payload")).alias("payload"),
        )


def create_table_loader(spark: SparkSession, folder: str, zone: str) -> Loader:
    """Create a loader with an ``EventTable`` at ``folder/readings`` and a sibling quarantine."""
    target = EventTable(spark, f"{folder}/readings")
    return Loader(target, Quarantine(spark, f"{folder}/quarantine"), zone)


def read_load_outcomes(loader: Loader) -> DataFrame:
    """Return each message's outcome: loaded (with turbine ID and timestamp) or rejected.

    Expects a loader built by ``create_table_loader``.
    """
    loaded = loader.target.read().selectExpr(
        *POSITION_KEY, "'loaded' AS outcome", "turbine_id", "ts"
    )
    rejected = loader.quarantine.read().selectExpr(
        *POSITION_KEY, "'rejected' AS outcome"
    )
    return loaded.unionByName(rejected, allowMissingColumns=True)
