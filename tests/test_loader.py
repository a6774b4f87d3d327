"""Loader guarantees: offsets committed after writes, exactly-once loading and graceful shutdown."""

import logging
import threading
import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rotorline.plans import drills
from rotorline.schema import FLEET_ZONE
from rotorline.sources.tables import Step
from rotorline.sources.topics import FolderTopic, open_topic
from rotorline.streaming.flow import Flow
from rotorline.streaming.loader import (
    EventTable,
    LoadCounters,
    read_load_outcomes,
    create_table_loader,
)
from rotorline.streaming.runner import Run, finish
from rotorline.streaming.takeover import ConsumerGroupTakeover
from tests import samples
from tests.comparing import collect_rows
from tests.samples import make_event, event_text, make_message


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return open_topic(spark, str(tmp_path), "telemetry")


@pytest.fixture
def loader(spark, tmp_path):
    counters = LoadCounters(spark, f"{tmp_path}/counters")
    return replace(
        create_table_loader(spark, str(tmp_path), FLEET_ZONE), counters=counters
    )


def send_valid_and_invalid_pair(topic: FolderTopic, offset: int) -> None:
    """Publish a valid message followed by one that is deliberately not JSON."""
    rows = [make_message(offset, make_event()), make_message(offset + 1, "hello")]
    pq.write_table(
        samples.create_arrow_table("topic_messages", rows),
        f"{topic.path}/{offset}.parquet",
    )


def assert_pairs_stored(loader, count: int) -> None:
    outcomes = collect_rows(read_load_outcomes(loader).select("msg_offset", "outcome"))
    assert outcomes == list(enumerate(["loaded", "rejected"] * count))
    totals = loader.counters.totals()
    assert (totals["messages"], totals["loaded"], totals["rejected"]) == (
        2 * count,
        count,
        count,
    )


def test_rerun_loads_only_new_messages(loader, topic, tmp_path):
    runner = Run(f"{tmp_path}/checkpoint")
    for offset in (0, 2):
        send_valid_and_invalid_pair(topic, offset)
        finish(loader.start(topic.stream(), runner))
    finish(loader.start(topic.stream(), runner))
    assert_pairs_stored(loader, 2)


def test_crash_before_quarantine_write_creates_no_duplicates(
    loader, topic, tmp_path, monkeypatch
):
    def crash(*args):
        raise RuntimeError("made up for the test")

    send_valid_and_invalid_pair(topic, 0)
    runner = Run(f"{tmp_path}/checkpoint")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(loader.quarantine, "append", crash)
        finish(loader.start(topic.stream(), runner))
    assert loader.target.read().count() == 1
    finish(loader.start(topic.stream(), runner))
    assert_pairs_stored(loader, 1)


def test_unavailable_target_fails_run_without_rejecting_messages(
    spark, loader, topic, tmp_path
):
    send_valid_and_invalid_pair(topic, 0)
    (tmp_path / "file").touch()
    failing_loader = replace(
        loader, target=EventTable(spark, f"{tmp_path}/file/readings")
    )
    runner = Run(f"{tmp_path}/checkpoint")
    with pytest.raises(StreamingQueryException):
        finish(failing_loader.start(topic.stream(), runner))
    assert_pairs_stored(loader, 0)
    finish(loader.start(topic.stream(), runner))
    assert_pairs_stored(loader, 1)


def test_batches_from_new_checkpoint_are_not_treated_as_retries(
    loader, topic, tmp_path
):
    send_valid_and_invalid_pair(topic, 0)
    for name in ("first", "second"):
        finish(loader.start(topic.stream(), Run(f"{tmp_path}/{name}")))
    assert loader.target.read().count() == 2


def test_out_of_range_committed_offset_stays_ignored_when_topic_catches_up(
    spark, loader, topic, tmp_path
):
    commit = {"commit_id": 1, "group_name": "old", "partition_no": 0, "next_offset": 4}
    commits = samples.create_df(spark, "group_commits", [commit])
    for offset in (0, 2):
        send_valid_and_invalid_pair(topic, offset)
        messages = ConsumerGroupTakeover(spark, f"{tmp_path}/takeover").stream(
            topic, commits, "old"
        )
        finish(loader.start(messages, Run(f"{tmp_path}/checkpoint")))
    assert_pairs_stored(loader, 2)


def test_quarantine_preserves_raw_bytes(spark, loader):
    # The payload is deliberately invalid UTF-8.
    loader.store(samples.messages(spark, [b"\xff\x00"]), Step("test", 0))
    rejects = loader.quarantine.read().select(
        "topic", "msg_offset", "payload", "reason"
    )
    assert collect_rows(rejects) == [("telemetry", 0, b"\xff\x00", "not_utf8")]


@pytest.mark.parametrize(
    ("drill", "faults"),
    [(drills.load_restart_after_crash, 2), (drills.fan_out_loader_and_checker, 1)],
)
def test_drill_injects_expected_number_of_faults(
    spark, awkward_dir, caplog, drill, faults
):
    with caplog.at_level(logging.INFO, drills.__name__):
        drill(spark, awkward_dir)
    assert caplog.text.count("interrupted as planned") == faults


def test_continuous_pipeline_waits_while_idle_and_stops_on_request(
    spark, topic, tmp_path
):
    log_dir = tmp_path / "logs"
    table = EventTable(spark, f"{tmp_path}/t")
    stop_event = threading.Event()
    log_dir.mkdir()

    def write_delayed_log_then_stop() -> None:
        time.sleep(3)
        Path(tmp_path, "a.log").write_text(f"{event_text(make_event())}\n[]\n")
        Path(tmp_path, "a.log").rename(log_dir / "a.log")
        deadline = time.monotonic() + 120
        while not table.steps() and time.monotonic() < deadline:
            time.sleep(0.01)
        stop_event.set()

    writer_thread = threading.Thread(target=write_delayed_log_then_stop)
    writer_thread.start()
    counts = Flow(
        spark, str(log_dir), topic, table, f"{tmp_path}/state", FLEET_ZONE
    ).run(0.2, stop_event)
    writer_thread.join()
    assert (counts["loaded"], counts["rejected"]) == (1, 1)
    assert (tmp_path / "state/loader/checkpoint/commits/0").exists()
    assert not spark.streams.active
