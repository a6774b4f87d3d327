"""End-to-end tests for ingesting growing log files and for the resulting audit trail."""

import threading
import time

import pytest

from rotorline.plans import audits, publishing
from rotorline.plans.statements import with_shared_views
from rotorline.schema import FLEET_ZONE, POSITION_KEY
from rotorline.sources.topics import FolderTopic, open_topic
from rotorline.streaming.flow import Flow
from rotorline.streaming.loader import EventTable
from tests.comparing import assert_same_rows, collect_records, collect_rows, run_sql
from tests.samples import make_event, event_text

TRACED_LINES_SQL = """
    SELECT file_id, place AS line_no, NULL::VARCHAR AS error_text,
           if(log_events.line_no IS NULL, 'rejected', 'loaded') AS outcome, turbine_id, ts
    FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place
          FROM judged_lines)
    LEFT JOIN log_events USING (file_id, line_no)
    WHERE verdict = 'valid'
"""


@pytest.fixture
def log(tmp_path):
    (tmp_path / "logs").mkdir()
    return tmp_path / "logs" / "site.log"


def create_pipeline(spark, tmp_path, **options) -> Flow:
    state_dir = f"{tmp_path}/state"
    table = EventTable(spark, f"{tmp_path}/table")
    topic = open_topic(spark, state_dir, "topic_messages.parquet")
    return Flow(
        spark, f"{tmp_path}/logs", topic, table, state_dir, FLEET_ZONE, **options
    )


def make_log_text(*powers: float) -> str:
    return "".join(f"{event_text(make_event(power=power))}\n" for power in powers)


def test_appended_lines_are_loaded_exactly_once_and_audited(
    spark, tmp_path, log, monkeypatch
):
    def failing_publish(*args):
        raise ConnectionError("made up for the test")

    def run() -> Flow:
        pipeline = create_pipeline(spark, tmp_path, growing=True, audited=True)
        assert pipeline.run()["invalid"] == 0
        return pipeline

    content = make_log_text(100.0, 200.0, 300.0)
    log.write_text(content[: len(content) // 2])
    assert collect_rows(run().loader.target.read().select("power")) == [(100.0,)]
    log.write_text(content)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(FolderTopic, "publish", failing_publish)
        run()
    pipeline = run()
    assert collect_rows(pipeline.loader.target.read().select("power")) == [
        (100.0,),
        (200.0,),
        (300.0,),
    ]
    assert pipeline.run() == pipeline.counts() | {
        "lines_read": 3,
        "loaded": 3,
        "failed": 2,
    }

    delivered_df = pipeline.publisher.deliveries.read().filter("error_text IS NULL")
    joined_df = delivered_df.join(pipeline.topic.read(), list(POSITION_KEY)).select(
        "line_no", "payload"
    )
    assert collect_rows(joined_df) == list(enumerate(content.encode().splitlines(), 1))
    summary_df = audits.delivery_report_summary(spark, pipeline.state)
    assert collect_rows(summary_df.select("delivered", "failed")) == [
        (0, 2),
        (1, 0),
        (2, 0),
    ]
    lag = collect_records(audits.consumer_lag(spark, pipeline.state))
    assert lag and all(row["committed_offset"] == row["end_offset"] for row in lag)


def test_continuous_pipeline_tails_growing_log(spark, tmp_path, log):
    pipeline = create_pipeline(spark, tmp_path, growing=True)
    stop_event = threading.Event()
    log.write_text(make_log_text(100.0)[:50])

    def complete_partial_line() -> None:
        deadline = time.monotonic() + 120
        while not spark.streams.active and time.monotonic() < deadline:
            time.sleep(0.05)
        with log.open("a") as file:
            file.write(make_log_text(100.0)[50:])
        while not pipeline.loader.target.steps() and time.monotonic() < deadline:
            time.sleep(0.05)
        stop_event.set()

    writer_thread = threading.Thread(target=complete_partial_line)
    writer_thread.start()
    counts = pipeline.run(0.2, stop_event)
    writer_thread.join()
    assert (counts["lines_read"], counts["loaded"]) == (1, 1)
    assert not spark.streams.active


@pytest.mark.parametrize("dataset", ["recorded_dir", "awkward_dir", "empty_dir"])
def test_audit_trail_traces_every_valid_line(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    audit_trail = publishing.flow_with_audit_trail(spark, data_dir).toArrow()
    expected = run_sql(with_shared_views(TRACED_LINES_SQL), data_dir)
    assert_same_rows(audit_trail.select(expected.column_names), expected)
    assert (
        len(set(collect_rows(audit_trail.select(POSITION_KEY)))) == audit_trail.num_rows
    )
    max_offsets = audit_trail.group_by(["partition_no", "committed_offset"]).aggregate(
        [("msg_offset", "max")]
    )
    assert all(
        committed == last + 1 for _, committed, last in collect_rows(max_offsets)
    )
    assert max_offsets.num_rows > 1 or dataset == "empty_dir"
