"""Tests for publishing whole files, newly arrived files and appended lines."""

import gzip
import os
from pathlib import Path

import pytest

from rotorline.sources import growing_files
from rotorline.sources.folders import Folder
from rotorline.sources.tables import AppendTable
from rotorline.sources.topics import FolderTopic, open_topic
from rotorline.streaming.publisher import PublishCounts, Publisher
from rotorline.streaming.runner import Run, finish
from tests.comparing import collect_records, collect_rows

# Synthetic log with a blank, a padded, a duplicate and a deliberately truncated line.
LOG = '{"n": 1}\n\t\n\u00a0[2] \r\n{"n": 1}\n{"n":\n'


@pytest.fixture
def logs(tmp_path) -> Path:
    log_dir = tmp_path / "site logs"
    log_dir.mkdir()
    return log_dir


def open_publisher(spark, tmp_path) -> Publisher:
    return Publisher(
        spark, open_topic(spark, str(tmp_path), "telemetry"), f"{tmp_path}/state"
    )


def read_published_payloads(publisher: Publisher) -> list[str]:
    return sorted(
        row["payload"].decode() for row in collect_records(publisher.topic.read())
    )


def append(path: Path, content: bytes) -> None:
    with path.open("ab") as file:
        file.write(content)


def refuse(*arguments):
    raise ConnectionError("made up for the test")


def test_quarantines_invalid_lines_and_publishes_valid_lines(spark, tmp_path, logs):
    append(logs / "a.log", LOG.encode())
    publisher = open_publisher(spark, tmp_path)
    publisher.publish_files(str(logs / "a.log"))
    assert publisher.counts() == PublishCounts(5, 1, 1, 3, 0)
    assert read_published_payloads(publisher) == ["[2]", '{"n": 1}', '{"n": 1}']
    [(source, *details)] = collect_rows(publisher.invalid_lines.read())
    assert source.endswith("a.log") and details == [5, '{"n":', "cut_off"]


@pytest.mark.parametrize(
    "publish", [Publisher.publish_files, Publisher.publish_appended]
)
def test_readers_agree_on_boms_line_endings_and_line_numbers(
    spark, tmp_path, logs, publish
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16")
    # Synthetic logs: one starts with a byte order mark, the other has mixed line endings.
    append(logs / "marked.log", "\ufeff1\n2\n\ufeff3\n".encode() + b"4\n" * 10)
    append(
        logs / "mixed.log", b'\x1c5\x1f\r\n6\r7\r\r\n"\xff"\r\n' + b"8\n" * 10 + b"?\n"
    )
    publisher = open_publisher(session, tmp_path)
    publish(publisher, str(logs))
    assert publisher.counts() == PublishCounts(29, 1, 4, 24, 0)
    assert set(read_published_payloads(publisher)) == set("245678")
    assert set(
        collect_rows(publisher.invalid_lines.read().select("line_no", "reason"))
    ) == {
        (1, "byte_order_mark"),
        (3, "byte_order_mark"),
        (5, "not_utf8"),
        (16, "plain_text"),
    }


def test_bom_is_not_inferred_from_compressed_file_size(spark, tmp_path, logs):
    candidates = (b"1\n" * line_count for line_count in range(1, 40))
    content = next(
        text for text in candidates if len(gzip.compress(text)) - len(text) in (2, 3)
    )
    append(logs / "a.log.gz", gzip.compress(content))
    publisher = open_publisher(spark, tmp_path)
    publisher.publish_files(str(logs))
    assert read_published_payloads(publisher) == content.decode().split()


def test_republishing_files_duplicates_every_line(spark, tmp_path, logs):
    append(logs / "a.log", b"1\n")
    publisher = open_publisher(spark, tmp_path)
    for _ in range(2):
        publisher.publish_files(str(logs))
    assert read_published_payloads(publisher) == ["1", "1"]


def test_failed_publish_is_counted_and_retried_on_next_run(
    spark, tmp_path, logs, monkeypatch
):
    append(logs / "a.log", LOG.encode())
    publisher = open_publisher(spark, tmp_path)
    runner = Run(f"{tmp_path}/checkpoint")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made up"):
        patch.setattr(FolderTopic, "publish", refuse)
        finish(publisher.watch_files(str(logs), runner))
    assert publisher.counts() == PublishCounts(0, 0, 0, 0, 3)

    append(logs / "b.log", b"7")
    finish(publisher.watch_files(str(logs), runner))
    assert publisher.counts() == PublishCounts(6, 1, 1, 4, 3)
    assert read_published_payloads(publisher) == ["7", "[2]", '{"n": 1}', '{"n": 1}']
    assert publisher.invalid_lines.read().count() == 1


def test_publishes_late_arriving_file_with_old_mtime(spark, tmp_path, logs):
    publisher = open_publisher(spark, tmp_path)
    runner = Run(f"{tmp_path}/checkpoint")
    append(logs / "new.log", b"1")
    finish(publisher.watch_files(str(logs), runner))
    append(logs / "old.log", b"2")
    os.utime(logs / "old.log", (1e9, 1e9))
    finish(publisher.watch_files(str(logs), runner))
    assert read_published_payloads(publisher) == ["1", "2"]


def test_partial_line_is_not_published_until_terminated(spark, tmp_path, logs):
    content = '"first"\n"zweiß"\n'.encode()
    mid_char_offset = content.index("ß".encode()) + 1
    append(logs / "a.log", content[:mid_char_offset])
    publisher = open_publisher(spark, tmp_path)
    publisher.publish_appended(str(logs))
    assert read_published_payloads(publisher) == ['"first"']

    append(logs / "a.log", content[mid_char_offset:])
    for _ in range(2):
        open_publisher(spark, tmp_path).publish_appended(str(logs))
    assert read_published_payloads(publisher) == ['"first"', '"zweiß"']
    assert publisher.counts() == PublishCounts(2, 0, 0, 2, 0)
    assert len(publisher.reports.steps()) == 2


def test_crash_before_saving_positions_causes_no_duplicates(
    spark, tmp_path, logs, monkeypatch
):
    append(logs / "a.log", b"1\n")
    publisher = open_publisher(spark, tmp_path)
    original_append = AppendTable.append

    def fail_on_positions_write(table, *arguments):
        (refuse if table.folder.path.endswith("/positions") else original_append)(
            table, *arguments
        )

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(AppendTable, "append", fail_on_positions_write)
        publisher.publish_appended(str(logs))
    append(logs / "a.log", b"2\n")
    publisher.publish_appended(str(logs))
    assert read_published_payloads(publisher) == ["1", "2"]


def test_backlog_of_appended_lines_is_published_in_batches(spark, tmp_path, logs):
    numbers = [str(number) for number in range(100, 150)]
    append(logs / "a.log", "".join(f"{number}\n" for number in numbers).encode())
    publisher = open_publisher(spark, tmp_path)
    publisher.publish_appended(str(logs), max_bytes=70)
    assert read_published_payloads(publisher) == numbers
    assert len(publisher.reports.steps()) == 3


def test_truncated_file_is_read_from_start(spark, tmp_path, logs):
    publisher = open_publisher(spark, tmp_path)
    for content in (b"1000\n", b"2\n"):
        (logs / "a.log").write_bytes(content)
        publisher.publish_appended(str(logs))
    assert read_published_payloads(publisher) == ["1000", "2"]


@pytest.mark.parametrize(
    "contents",
    [("123", "45678"), ("123", "", "12345"), ("123", "456")],
    ids=["longer", "alike after a poll", "equally long"],
)
def test_publishes_each_line_once_after_truncate_and_rewrite(
    spark, tmp_path, logs, contents
):
    publisher = open_publisher(spark, tmp_path)
    for digits in contents:
        (logs / "a.log").write_text("".join(f"{digit}\n" for digit in digits))
        publisher.publish_appended(str(logs))
    assert read_published_payloads(publisher) == sorted("".join(contents))


def test_rotated_log_resumes_from_saved_position(spark, tmp_path, logs):
    publisher = open_publisher(spark, tmp_path)
    log_path = logs / "a.log"
    append(log_path, b"1\n2\n3")
    publisher.publish_appended(str(logs))

    append(log_path, b"3\n?\n")
    log_path.rename(logs / "a.log.1")
    append(log_path, b"1\n4\n")
    publisher.publish_appended(str(logs))
    [(source, line_no)] = collect_rows(
        publisher.invalid_lines.read().select("source", "line_no")
    )
    assert source.endswith("a.log.1") and line_no == 4

    # The second rotation renames the older file, then copies and truncates the active log.
    (logs / "a.log.1").rename(logs / "a.log.2")
    append(logs / "a.log.1", log_path.read_bytes())
    log_path.write_bytes(b"5\n")
    publisher.publish_appended(str(logs))
    assert read_published_payloads(publisher) == ["1", "1", "2", "33", "4", "5"]


def test_copy_or_file_with_shared_prefix_is_treated_as_new(spark, tmp_path, logs):
    publisher = open_publisher(spark, tmp_path)
    append(logs / "stays.log", b"7\n")
    append(logs / "goes.log", b"1\n2\n3\n")
    publisher.publish_appended(str(logs))
    (logs / "goes.log").write_bytes(b"")
    append(logs / "alike.log", b"1\n2\n4\n")
    append(logs / "copy.log", b"7\n")
    publisher.publish_appended(str(logs))
    assert read_published_payloads(publisher) == list("11223477")


def test_rotation_between_planning_and_reading_loses_no_lines(
    spark, tmp_path, logs, monkeypatch
):
    append(logs / "a.log", b"1\n2\n")
    publisher = open_publisher(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Publisher, "publish_lines", refuse)
        publisher.publish_appended(str(logs))
    (logs / "a.log").rename(logs / "a.log.1")
    publisher.publish_appended(str(logs))
    assert read_published_payloads(publisher) == ["1", "2"]


def test_only_first_poll_lists_previous_steps(spark, tmp_path, logs, monkeypatch):
    publisher = open_publisher(spark, tmp_path)
    original_names = Folder.names
    listed_dirs = []

    def record_listing(folder, inside=".", prefix=""):
        listed_dirs.append(inside)
        return original_names(folder, inside, prefix)

    for line in (b"1\n", b"2\n"):
        append(logs / "a.log", line)
        publisher.publish_appended(str(logs))
        monkeypatch.setattr(Folder, "names", record_listing)
    assert set(listed_dirs) == {"_identity"} and read_published_payloads(publisher) == [
        "1",
        "2",
    ]


@pytest.mark.parametrize("chunk_bytes", [7, 5000])
def test_chunked_read_returns_each_line_once(spark, logs, chunk_bytes):
    lines = ["", "a" * 9000, *(str(n) * n for n in range(30))]
    append(
        logs / "a.log", "".join(f"{line}\n" for line in lines).encode() + b"unfinished"
    )
    empty_positions_df = spark.createDataFrame([], growing_files.POSITIONS_SCHEMA)
    ranges_df = growing_files.find_unread_ranges(spark, str(logs), empty_positions_df)
    df = growing_files.read_chunks(
        growing_files.plan_chunks(ranges_df, chunk_bytes=chunk_bytes)
    )
    assert sorted(collect_rows(df.drop("source"))) == list(enumerate(lines, 1))
