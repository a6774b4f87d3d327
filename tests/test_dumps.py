"""Tests for byte-exact CSV dump output and for importing dumps back into a table."""

import random
from datetime import UTC, datetime

import pytest

from rotorline.operators.dump_records import is_valid_record, parse_records
from rotorline.plans.exports import export_readings_csv
from rotorline.schema import FIELDS, FLEET_ZONE
from rotorline.sources import csv_dumps
from rotorline.sources.dataset import Dataset
from tests import plain_rules, samples
from tests.comparing import assert_same_rows, collect_records
from tests.samples import make_event


def expected_lines(data: Dataset) -> list[tuple]:
    return [
        (row["id"], plain_rules.format_dump_line(row))
        for row in collect_records(data.readings())
    ]


@pytest.mark.parametrize("dataset", ["recorded_dir", "awkward_dir", "empty_dir"])
def test_csv_export_matches_python_reference(spark, request, dataset):
    data = Dataset(spark, request.getfixturevalue(dataset))
    assert_same_rows(export_readings_csv(spark, data.path), expected_lines(data))


def test_multiline_records_round_trip(spark, tmp_path):
    ids = ["a\r\nb", "plain", '"\r\n\r\n"', "a\nb\r", "\r\n"]
    readings = samples.assign_ids(make_event(turbine_id) for turbine_id in ids * 5)
    data = Dataset(spark, samples.write_dataset(tmp_path, turbine_readings=readings))
    assert_same_rows(export_readings_csv(spark, data.path), expected_lines(data))


def test_corrupt_record_parsing_matches_python_reference(spark):
    # Fuzz a synthetic record by inserting, replacing or deleting a few characters.
    rng, lines = random.Random(12), []
    valid_line = plain_rules.format_dump_line(
        {"id": 7, **make_event('a,"b"', power=float("-inf"), gear_temp=None)}
    )
    for _ in range(8000):
        pos, fragment = rng.randrange(len(valid_line)), rng.choice(
            [*'",\\ \n#-+.0e9\0é', "", '""', "NaN"]
        )
        lines.append(
            valid_line[:pos] + fragment + valid_line[pos + rng.choice([0, 1, 3]) :]
        )
    records = enumerate(map(plain_rules.dump_record, lines))
    expected = [(i, *record) for i, record in records if record]
    assert 500 < len(expected) < 4000

    rows = [
        {"export_id": 1, "line_no": i, "line": line} for i, line in enumerate(lines)
    ]
    parsed_df = parse_records(samples.create_df(spark, "export_lines", rows))
    assert_same_rows(
        parsed_df.filter(is_valid_record()).select("line_no", "id", *FIELDS), expected
    )


def test_write_dump_produces_exact_bytes(spark, tmp_path):
    summer_ts = datetime(2025, 7, 1, 14, 30, 5, tzinfo=UTC)
    rows = [
        dict.fromkeys(FIELDS)
        | {"turbine_id": "", "nacelle_position": 73.0, "ts": summer_ts}
    ]
    csv_dumps.write_dump(samples.readings(spark, rows), f"{tmp_path}/dump", FLEET_ZONE)
    contents = [file.read_bytes().decode() for file in sorted(tmp_path.rglob("part-*"))]
    header = f"{plain_rules.DUMP_HEADER}\r\n"
    assert contents == [
        header,
        header + '1,"","73",,,,,,,,,,,,"2025-07-01 09:30:05-05"\r\n',
    ]


@pytest.mark.parametrize("tasks", [1, 3])
def test_dump_files_are_sorted_by_id_and_round_trip(
    spark, recorded_dir, tmp_path, tasks
):
    readings_df = Dataset(spark, recorded_dir).readings()
    csv_dumps.write_dump(readings_df.repartition(tasks), f"{tmp_path}/dump", FLEET_ZONE)

    files = list(tmp_path.rglob("part-*"))
    assert len(files) == tasks + 1
    for file in files:
        header, *lines, end = file.read_bytes().decode().split("\r\n")
        ids = [int(line.split(",")[0]) for line in lines]
        assert (header, end) == (plain_rules.DUMP_HEADER, "") and ids == sorted(ids)

    records_df = csv_dumps.read_dump(spark, f"{tmp_path}/dump").filter(
        "verdict != 'skipped'"
    )
    assert_same_rows(records_df.select("id", *FIELDS), readings_df)
