"""Loader targets that maintain event-time window aggregates over on-time events.

Each batch is reduced to partial aggregates, which are appended and then merged on read. As a
result, the latest windows are visible immediately, batch cost does not grow during the day, and no
events are lost when one topic partition is read hours ahead of another, as happens in a backfill.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorline.functions import clock
from rotorline.operators.admission import TIMELY
from rotorline.operators.domains import Domains
from rotorline.operators.spans import merge_spans, merge_spans_within_groups
from rotorline.operators.summaries import Summary
from rotorline.sources.tables import Step
from rotorline.sources.tiered import TieredTable
from rotorline.streaming.slices import DAILY, TimePartitioning

_WINDOW_KEY = ("turbine_id", "window_start")
_WINDOW_SCHEMA = "turbine_id string, window_start timestamp"


class TenMinuteRollup:
    """Aggregates in-range power and wind speed values per turbine and ten-minute window."""

    admission = TIMELY

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        domains: Domains,
        partitioning: TimePartitioning = DAILY,
    ):
        self.summary = Summary(
            (partitioning.column, *_WINDOW_KEY), ("power", "wind_speed")
        )
        schema = partitioning.extend(f"{_WINDOW_SCHEMA}, {self.summary.schema}")
        self.table = TieredTable(
            spark, path, schema, partitioning.column, _WINDOW_KEY, self.summary.combine
        )
        self.domains = domains
        self.slices = partitioning

    def append(self, df: DataFrame, step: Step) -> None:
        """Add the events to their tumbling windows."""
        windowed = df.withColumn("window_start", F.window("ts", "10 minutes")["start"])
        partial_aggs = self.summary.of_each(
            self.slices.assign(windowed, "window_start"), self.domains
        )
        self.table.append(partial_aggs, step)

    def read(self) -> DataFrame:
        """Return one row per turbine and non-empty window."""
        return self.table.read().select(
            *_WINDOW_KEY,
            F.col("row_count").alias("events"),
            Summary.mean("power"),
            "power_min",
            "power_max",
            Summary.mean("wind_speed"),
        )


class OverheatAlerts:
    """Detects repeated generator overheating in five-minute windows that slide by one minute.

    Every window with an overheat reading stores its distinct overheat timestamps (at most 300)
    and becomes an alert once it has ``min_readings``, so replays never raise or change an alert.
    """

    admission = TIMELY

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        domains: Domains,
        partitioning: TimePartitioning = DAILY,
        temp_threshold: float = 120.0,
        min_readings: int = 3,
    ):
        agg_schema = "hot_times array<timestamp>, peak_temp double"
        schema = partitioning.extend(f"{_WINDOW_SCHEMA}, {agg_schema}")
        self.table = TieredTable(
            spark, path, schema, partitioning.column, _WINDOW_KEY, self._unite
        )
        self.slices = partitioning
        self.is_hot = domains.in_range("generator_temp") & (
            F.col("generator_temp") > temp_threshold
        )
        self.min_readings = min_readings

    def append(self, df: DataFrame, step: Step) -> None:
        """Add each overheat event to the five sliding windows that contain it."""
        overheat_df = df.filter(self.is_hot).select(
            "turbine_id",
            F.window("ts", "5 minutes", "1 minute")["start"].alias("window_start"),
            F.array("ts").alias("hot_times"),
            F.col("generator_temp").alias("peak_temp"),
        )
        self.table.append(self.slices.assign(overheat_df, "window_start"), step)

    def read(self) -> DataFrame:
        """Return one row per alert."""
        alerts = self.table.read().filter(
            F.array_size("hot_times") >= self.min_readings
        )
        return alerts.select(
            *_WINDOW_KEY,
            F.array_size("hot_times").cast("bigint").alias("hot_readings"),
            F.array_min("hot_times").alias("first_hot_ts"),
            "peak_temp",
        )

    def _unite(self, windows: DataFrame) -> DataFrame:
        return (
            windows.withColumn("ts", F.explode("hot_times"))
            .groupBy(self.slices.column, *_WINDOW_KEY)
            .agg(
                F.collect_set("ts").alias("hot_times"),
                F.max("peak_temp").alias("peak_temp"),
            )
        )


class ReportingSessions:
    """Sessionizes each turbine's events, splitting on gaps longer than ``max_pause`` seconds.

    Each batch stores its own sessions, split at partition boundaries. Adjacent ones merge on read.
    """

    admission = TIMELY

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: TimePartitioning = DAILY,
        max_pause: int = 60,
    ):
        span_schema = (
            "turbine_id string, span_start timestamp, span_end timestamp, weight bigint"
        )
        schema = partitioning.extend(span_schema)
        sort_cols = ["turbine_id", "span_start"]
        self.table = TieredTable(
            spark, path, schema, partitioning.column, sort_cols, self._join_in_slices
        )
        self.slices = partitioning
        self.max_pause = max_pause

    def append(self, df: DataFrame, step: Step) -> None:
        """Add events that start, extend or merge sessions."""
        self.table.append(self.slices.assign(self._bursts(df), "span_end"), step)

    def read(self) -> DataFrame:
        """Return one row per session, including open sessions."""
        sessions = merge_spans(self.table.read(), ["turbine_id"], self.max_pause)
        return sessions.toDF("turbine_id", "session_start", "session_end", "events")

    def _join_in_slices(self, spans: DataFrame) -> DataFrame:
        return merge_spans_within_groups(
            spans, [self.slices.column, "turbine_id"], self.max_pause
        )

    def _bursts(self, events: DataFrame) -> DataFrame:
        """Build one span per turbine and ``max_pause`` period, as its events share a session."""
        period = clock.period_index("ts", self.max_pause).alias("period")
        spans = events.groupBy("turbine_id", period).agg(
            F.min("ts").alias("span_start"),
            F.max("ts").alias("span_end"),
            F.count("*").alias("weight"),
        )
        return spans.drop("period")
