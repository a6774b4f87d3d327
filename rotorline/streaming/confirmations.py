"""Reconcile delivery acknowledgements with topic messages, regardless of arrival order.

A stream-stream outer join would delay unmatched reports until the watermark passes and miss any
later match. Instead, each report is written immediately, as unconfirmed if necessary, and written
again when its message arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rotorline.functions import clock
from rotorline.operators.pruning import collect_periods
from rotorline.schema import ARRIVAL_ORDER, POSITION_KEY, POSITION_SCHEMA
from rotorline.session import cached
from rotorline.sources.tables import Step
from rotorline.sources.tiered import TieredTable
from rotorline.streaming.runner import Run
from rotorline.streaming.slices import DAILY, TimePartitioning

_SEND_KEY = ("run_id", "file_id", "line_no")
_REPORT_COLUMNS = (*_SEND_KEY, *POSITION_KEY, "report_ts")


class DeliveryConfirmations:
    """Matches reports to messages by partition and offset, within ``tolerance`` seconds."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: TimePartitioning = DAILY,
        tolerance: int = 300,
    ):
        arrival_schema = partitioning.extend(f"{POSITION_SCHEMA}, broker_ts timestamp")
        outcome_schema = f"run_id bigint, file_id bigint, line_no bigint, report_ts timestamp, {arrival_schema}"
        self.arrivals = TieredTable(
            spark,
            f"{path}/arrivals",
            arrival_schema,
            partitioning.column,
            ["broker_ts"],
        )
        self.outcomes = TieredTable(
            spark,
            f"{path}/outcomes",
            outcome_schema,
            partitioning.column,
            ["report_ts"],
            self._best_outcomes,
        )
        self.slices = partitioning
        self.tolerance = tolerance

    def start(
        self, reports: DataFrame, messages: DataFrame, runner: Run
    ) -> StreamingQuery:
        """Start a query that consumes both streams with a single checkpoint."""
        acknowledged = reports.filter(F.col("error_text").isNull()).select(
            *_REPORT_COLUMNS
        )
        combined = acknowledged.unionByName(
            messages.select(*ARRIVAL_ORDER), allowMissingColumns=True
        )
        return runner.start(combined, self._store)

    def read(self) -> DataFrame:
        """Return one row per acknowledged send, with ``broker_ts`` set if ``confirmed``."""
        confirmed = F.col("broker_ts").isNotNull().alias("confirmed")
        return self.outcomes.read().select(
            *_SEND_KEY, *POSITION_KEY, confirmed, "broker_ts"
        )

    def _store(self, batch: DataFrame, step: Step) -> None:
        """Append new reports and any existing reports confirmed by this batch's messages."""
        with cached(batch):
            messages = batch.filter("broker_ts IS NOT NULL").select(*ARRIVAL_ORDER)
            reports = batch.filter("broker_ts IS NULL").select(*_REPORT_COLUMNS)
            self.arrivals.append(self.slices.assign(messages, "broker_ts"), step)

            stored_messages = self._near(
                self.arrivals, "broker_ts", reports, "report_ts"
            )
            stored_reports = self._near(
                self.outcomes, "report_ts", messages, "broker_ts"
            )
            late_matches = self._match(stored_reports, messages).filter(
                "broker_ts IS NOT NULL"
            )
            outcomes = self._match(reports, stored_messages).union(late_matches)
            self.outcomes.append(self.slices.assign(outcomes, "report_ts"), step)

    def _near(
        self, table: TieredTable, table_ts_col: str, df: DataFrame, ts_col: str
    ) -> DataFrame:
        """Read ``table``, pruned to the time periods that can contain matches for ``df``."""
        margin = -(-self.tolerance // clock.TEN_MINUTES)
        periods = collect_periods(df, clock.TEN_MINUTES, ts_col)
        candidates = {
            period + delta for period in periods for delta in range(-margin, margin + 1)
        }
        return self.slices.read_periods(table, candidates, table_ts_col)

    def _match(self, reports: DataFrame, messages: DataFrame) -> DataFrame:
        within_tolerance = (
            F.abs(clock.seconds_between("report_ts", "broker_ts")) <= self.tolerance
        )
        joined = reports.select(*_REPORT_COLUMNS).join(
            messages.select(*ARRIVAL_ORDER), list(POSITION_KEY), "left"
        )
        return joined.withColumn(
            "broker_ts", F.when(within_tolerance, F.col("broker_ts"))
        )

    def _best_outcomes(self, outcomes: DataFrame) -> DataFrame:
        """Deduplicate outcomes per report, preferring confirmed over unconfirmed."""
        by_report = outcomes.groupBy(self.slices.column, *_REPORT_COLUMNS)
        return by_report.agg(F.max("broker_ts").alias("broker_ts"))
