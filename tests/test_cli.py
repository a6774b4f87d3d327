"""End-to-end tests for CLI commands, chained into typical operator workflows."""

import json
import uuid

import pytest

from rotorline import cli
from rotorline.schema import FLEET_ZONE
from tests import samples
from tests.samples import NOON, add_seconds, make_event, event_text

EVENTS = [make_event(), make_event("Turbine_2", add_seconds(NOON, 86_400))]
# Synthetic log: the valid events, a blank line and three deliberately malformed lines.
LINES = [*map(event_text, EVENTS), "", "{", "[]", '{"Power": "1,5"}']


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the captured stdout."""
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.log").write_text("".join(f"{line}\n" for line in LINES))

    def run_command(command: str) -> str:
        cli.main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("send", ["new-files", "new-lines", "everything"])
def test_publish_and_check(run, send):
    counts = run(
        f"publish @/logs --send {send} --broker @ --topic t --state @/publisher"
    )
    expected = {"lines_read": 6, "blank": 1, "invalid": 1, "delivered": 4, "failed": 0}
    assert json.loads(counts) == expected
    output = run("check --broker @ --topic t --state @/checker").splitlines()
    assert sorted(line.split(" ", 1)[1] for line in output) == sorted(
        set(LINES) - {"", "{"}
    )


@pytest.mark.parametrize("send", ["new-files", "new-lines", "everything"])
def test_byte_order_mark_invalidates_line_in_every_send_mode(run, tmp_path, send):
    (tmp_path / "marked.log").write_text("\ufeff{}\n{}\n", encoding="utf-8")
    counts = json.loads(
        run(f"publish @/marked.log --send {send} --broker @ --topic t --state @/s")
    )
    assert (counts["invalid"], counts["delivered"]) == (1, 1)


def test_check_prints_every_message_in_large_batch(run, tmp_path):
    messages = [samples.make_message(offset, "hello") for offset in range(5000)]
    samples.write_dataset(tmp_path / "data", topic_messages=messages)
    output = run(
        "check --broker @/data --topic topic_messages.parquet --state @/checker"
    )
    assert output.splitlines() == [f"0:{offset} hello" for offset in range(5000)]


def test_load_repair_compact_and_archive(spark, run, tmp_path, empty_dir):
    run("publish @/logs --broker @ --topic t --state @/publisher --audit-trail")
    table_args = f"--table @/events --state @/loader --zone {FLEET_ZONE}"
    counts = json.loads(run(f"load --broker @ --topic t {table_args} --audit-trail"))
    assert (counts["loaded"], counts["rejected"]) == (2, 2)
    assert (
        spark.read.parquet(f"{tmp_path}/publisher/delivery_reports.parquet").count()
        == 4
    )
    assert (
        spark.read.parquet(f"{tmp_path}/loader/group_commits.parquet")
        .first()
        .next_offset
        == 4
    )
    assert json.loads(run(f"repair {table_args}")) == {"still_rejected": 1}
    assert spark.read.parquet(f"{tmp_path}/events").count() == 3

    assert json.loads(run("compact @/events @/daily")) == {"superseded": []}
    output = run(
        f"archive @/daily @/archive --before 2025-03-05T00:00Z --data {empty_dir}"
    )
    [superseded] = json.loads(output)["superseded"]
    assert superseded.endswith("event_day=2025-03-04")


def test_exports_loaded_table_as_log_and_csv(run, tmp_path):
    table_args = f"--table @/events --zone {FLEET_ZONE}"
    run(f"flow @/logs --broker @ --topic t --state @/state {table_args}")

    def export_lines(output_format: str) -> list[str]:
        run(f"export {output_format} @/{output_format} {table_args}")
        files = (tmp_path / output_format).rglob("part-*")
        return sorted(line for file in files for line in file.read_text().splitlines())

    assert list(map(json.loads, export_lines("log"))) == list(
        map(json.loads, LINES[:2])
    )
    assert {line.split(",")[0] for line in export_lines("csv")} == {'"id"', "1", "2"}


@pytest.mark.parametrize("kind", cli.TARGET_KINDS)
def test_every_target_kind_resumes_from_consumer_group_offsets(run, tmp_path, kind):
    messages = [
        samples.make_message(offset, fields) for offset, fields in enumerate(EVENTS)
    ]
    commit = {"commit_id": 1, "group_name": "old", "partition_no": 0, "next_offset": 1}
    samples.write_dataset(
        tmp_path / "data", topic_messages=messages, group_commits=[commit]
    )
    source_args = (
        "--broker @/data --topic topic_messages.parquet --data @/data --take-over old"
    )
    counts = run(
        f"load {source_args} --keep {kind} --table @/t --state @/s --zone {FLEET_ZONE}"
    )
    assert json.loads(counts)["messages"] == json.loads(counts)["loaded"] == 1
