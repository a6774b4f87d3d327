"""Streaming jobs that maintain derived tables. Each drains the topic and returns its table.

Results are independent of micro-batch boundaries, message order and restarts.
An event is *timely* if it was published within an hour after its event time. Messages that a sink
rejects are quarantined next to its table, with the rejection reason.
"""

from pyspark.sql import DataFrame, SparkSession

from rotorline.schema import FLEET_ZONE
from rotorline.sources.dataset import Dataset
from rotorline.streaming import targets, windows
from rotorline.streaming.confirmations import DeliveryConfirmations
from rotorline.streaming.loader import Loader, Quarantine, EventSink
from rotorline.streaming.runner import Run, finish
from rotorline.workspace import new_workspace


def upsert_topic_into_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into the table by turbine and timestamp, so that replays never add rows.

    The sink is seeded with the latest version of each stored reading. The last message to arrive
    for a key overwrites all its metrics. ``origin`` is table, updated or inserted.
    """
    data = Dataset(spark, data_dir)
    work_dir = new_workspace(spark, "upsert")
    sink = targets.MergedReadings(spark, f"{work_dir}/readings")
    sink.seed(data.readings())
    return _run_to_completion(data, work_dir, sink)


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream so that the table stores each event once.

    Events are duplicates if all 14 typed fields match, regardless of JSON formatting. A correction
    with different values is a new event.
    """
    work_dir = new_workspace(spark, "dedupe")
    return _run_to_completion(
        Dataset(spark, data_dir),
        work_dir,
        targets.DistinctEvents(spark, f"{work_dir}/events"),
    )


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each turbine's latest reading and event count, for a live overview.

    A late or replayed event never overwrites a newer one. Events timestamped after their publish
    time are ignored, since one skewed clock would otherwise block updates to a turbine's state.
    """
    work_dir = new_workspace(spark, "latest-state")
    return _run_to_completion(
        Dataset(spark, data_dir),
        work_dir,
        targets.LatestState(spark, f"{work_dir}/state"),
    )


def stream_ten_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain ten-minute power and wind aggregates per turbine from timely events.

    ``events`` includes duplicates. Aggregates use only in-range values, and a window is visible
    as soon as it has an event.
    """
    data = Dataset(spark, data_dir)
    work_dir = new_workspace(spark, "ten-minute-rollup")
    return _run_to_completion(
        data,
        work_dir,
        windows.TenMinuteRollup(spark, f"{work_dir}/windows", data.domains()),
    )


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events to track when each turbine started and stopped reporting.

    A session is a sequence of timely events at most 60 seconds apart. An out-of-order event can
    extend a session or merge two.
    """
    data = Dataset(spark, data_dir)
    work_dir = new_workspace(spark, "sessions")
    return _run_to_completion(
        data, work_dir, windows.ReportingSessions(spark, f"{work_dir}/sessions")
    )


def stream_overheat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a generator exceeds 120 °C at three timestamps within five minutes.

    Windows slide by one minute. Only timely events and in-range values count, and each second
    counts once, so neither a faulty sensor nor a replay triggers an alert.
    """
    data = Dataset(spark, data_dir)
    work_dir = new_workspace(spark, "overheat-alerts")
    return _run_to_completion(
        data,
        work_dir,
        windows.OverheatAlerts(spark, f"{work_dir}/alerts", data.domains()),
    )


def stream_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag domain violations as they arrive, one row per message and metric, with the site.

    ``violation`` is nan, below, above, or fraction for a non-integer hub speed.
    """
    data = Dataset(spark, data_dir)
    work_dir = new_workspace(spark, "violations")
    sink = targets.DomainViolations(
        spark, f"{work_dir}/violations", data.domains(), data.roster()
    )
    return _run_to_completion(data, work_dir, sink)


def stream_confirm_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag delivery acknowledgements that have no matching message in the topic.

    There is one row per acknowledged send. It is ``confirmed`` if the topic has a message at the
    reported partition and offset, published within five minutes of the report. Otherwise, data
    may have been lost.
    """
    data = Dataset(spark, data_dir)
    work_dir = new_workspace(spark, "confirm")
    confirmations = DeliveryConfirmations(spark, work_dir)
    reports = data.delivery_report_stream()
    messages = data.topic().stream()
    finish(confirmations.start(reports, messages, Run(f"{work_dir}/checkpoint")))
    return confirmations.read()


def _run_to_completion(data: Dataset, work_dir: str, sink: EventSink) -> DataFrame:
    loader = Loader(sink, Quarantine(data.spark, f"{work_dir}/set_aside"), FLEET_ZONE)
    finish(loader.start(data.topic().stream(), Run(f"{work_dir}/checkpoint")))
    return sink.read()
