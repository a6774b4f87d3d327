"""Maintenance jobs are restartable and idempotent, and modify only the affected data."""

from datetime import UTC, datetime
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rotorline.maintenance import compaction, retention
from rotorline.maintenance.cleaning import CleanTable
from rotorline.maintenance.hourly_rollup import HourlyRollup
from rotorline.maintenance.recovery import recover_skipped
from rotorline.maintenance.repair import get_unresolved_rejects, reload_rejects
from rotorline.maintenance.restore import restore_missing
from rotorline.maintenance.widening import NewColumn, backfill_columns
from rotorline.plans.statements import load_job_sql, with_shared_views
from rotorline.plans.upkeep import NEW_COLUMNS, recover_skipped_messages
from rotorline.schema import FLEET_ZONE, READING_SCHEMA
from rotorline.sources.dataset import EXPORT_LINE_SCHEMA, Dataset
from rotorline.sources.tables import AppendTable, Step
from rotorline.streaming.loader import Quarantine, create_table_loader
from tests import samples
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.samples import MIDNIGHT, NOON, add_seconds, make_event, event_text

SKIPPED_EVENTS_SQL = """
    SELECT first[1] AS partition_no, first[2] AS msg_offset, * EXCLUDE (first)
    FROM (
        SELECT * EXCLUDE (partition_no, msg_offset, broker_ts, reached),
               min([partition_no, msg_offset]) AS first
        FROM identified_events
        JOIN (SELECT partition_no, arg_max(next_offset, commit_id) AS reached
              FROM group_commits WHERE group_name = 'loader' GROUP BY ALL) USING (partition_no)
        ANTI JOIN turbine_readings USING (turbine_id, ts)
        WHERE msg_offset < reached
        GROUP BY ALL
    )
"""


def crash(*arguments):
    raise RuntimeError("made up for the test")


def test_compaction_adds_late_rows_once_and_keeps_files_sorted(
    spark, tmp_path, monkeypatch
):
    landing = AppendTable(spark, f"{tmp_path}/landing", READING_SCHEMA)
    table = compaction.daily_table(spark, f"{tmp_path}/daily")
    initial_events = [
        make_event("b"),
        make_event("a", add_seconds(NOON, 8)),
        make_event(ts=MIDNIGHT),
        make_event(ts=None),
    ]
    landing.append(samples.readings(spark, initial_events), Step("load", 0))
    compaction.compact(landing, table)
    initial_files = set(table.read().inputFiles())

    landing.append(
        samples.readings(spark, [make_event("c"), make_event("a")], 10), Step("load", 1)
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(table.folder, "rename", crash)
        compaction.compact(landing, table)
    for _ in range(2):
        compaction.compact(landing, table)

    assert table.current().number == 2
    assert_same_rows(table.read().drop("event_day"), landing.read())
    [rewritten_file] = set(table.read().inputFiles()) - initial_files
    assert pq.ParquetFile(urlparse(rewritten_file).path).read()["id"].to_pylist() == [
        11,
        2,
        1,
        10,
    ]


def test_retention_recovers_from_crash_and_archives_late_rows(
    spark, tmp_path, domains, monkeypatch
):
    raw = compaction.daily_table(spark, f"{tmp_path}/raw")
    archive = retention.archive_table(spark, f"{tmp_path}/archive")
    cutoff = add_seconds(NOON, 3600)

    def add_events(*events):
        raw.merge(compaction.with_event_day(samples.readings(spark, events)))

    def read_hourly_power():
        hourly_df = retention.compute_hourly_power(raw, archive, domains)
        return hourly_df.select("hour_start", "tier", "row_count", "power_mean")

    add_events(
        make_event(power=100.0),
        make_event(power=9999.0),
        make_event(ts=cutoff, power=60.0),
        make_event(ts=None),
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(raw, "replace", crash)
        retention.apply_retention(raw, archive, cutoff, domains)
    assert raw.read().count() == 4

    expected_raw = [(cutoff, "raw", 1, 60.0), (None, "raw", 1, 775.0)]
    for _ in range(2):
        retention.apply_retention(raw, archive, cutoff, domains)
        assert_same_rows(
            read_hourly_power(), [(NOON, "archive", 2, 100.0), *expected_raw]
        )

    add_events(make_event(power=300.0))
    retention.apply_retention(raw, archive, cutoff, domains)
    assert_same_rows(read_hourly_power(), [(NOON, "archive", 3, 200.0), *expected_raw])


def test_retention_requires_hour_aligned_cutoff(spark, tmp_path, domains):
    raw = compaction.daily_table(spark, f"{tmp_path}/raw")
    archive = retention.archive_table(spark, f"{tmp_path}/archive")
    with pytest.raises(ValueError, match="whole UTC hour"):
        retention.apply_retention(
            raw, archive, datetime(2025, 7, 1, 0, 30, tzinfo=UTC), domains
        )


def test_rollup_refresh_is_idempotent(spark, awkward_dir, tmp_path, domains):
    data = Dataset(spark, awkward_dir)
    rollup = HourlyRollup(spark, str(tmp_path), domains)
    rollup.build(data.readings())
    for _ in range(2):
        rollup.refresh(data.readings(), data.events())
    assert_same_rows(
        rollup.read(), run_sql(load_job_sql("refresh_hourly_rollup"), awkward_dir)
    )


def test_incremental_refreshes_of_same_hour_match_full_rebuild(
    spark, tmp_path, domains
):
    initial_df, *updates = (
        samples.readings(spark, [make_event(power=kw)]) for kw in (100.0, 600.0, 200.0)
    )
    HourlyRollup(spark, str(tmp_path), domains).build(initial_df)
    for events in updates:
        HourlyRollup(spark, str(tmp_path), domains).refresh(initial_df, events)
    rollup = HourlyRollup(spark, str(tmp_path), domains)
    assert collect_rows(rollup.read()) == [
        ("Turbine_1", NOON, 3, 300.0, 600.0, 13.5, "changed")
    ]
    rollup.build(initial_df)
    rollup.refresh(initial_df, updates[1])
    assert collect_rows(rollup.read().select("readings", "power_max")) == [(2, 200.0)]


@pytest.mark.parametrize("dataset", ["recorded_dir", "awkward_dir", "empty_dir"])
def test_recovery_finds_skipped_messages(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    recovered_df = recover_skipped_messages(spark, data_dir)
    assert_same_rows(
        recovered_df.drop("id"),
        run_sql(with_shared_views(SKIPPED_EVENTS_SQL), data_dir),
    )


def test_recovery_preserves_corrections_and_is_idempotent(spark, tmp_path):
    skipped = make_event("Turbine_2")
    corrected = make_event(power=70.0)
    unconsumed = make_event("Turbine_3")
    messages = samples.messages(
        spark, [skipped, "hello", make_event(None), make_event(), skipped, unconsumed]
    )
    commit = {
        "commit_id": 1,
        "group_name": "loader",
        "partition_no": 0,
        "next_offset": 5,
    }
    commits = samples.create_df(spark, "group_commits", [commit])
    table = AppendTable(spark, f"{tmp_path}/table", READING_SCHEMA)
    table.append(samples.readings(spark, [corrected]))
    quarantine = Quarantine(spark, f"{tmp_path}/set_aside")
    first_run_df, second_run_df = (
        recover_skipped(messages, commits, "loader", table, quarantine, FLEET_ZONE)
        for _ in range(2)
    )
    assert (
        collect_rows(first_run_df.select("id", "msg_offset")) == [(2, 0)]
        and second_run_df.isEmpty()
    )
    assert_same_rows(table.read(), samples.readings(spark, [corrected, skipped]))
    reasons = quarantine.read().select("msg_offset", "reason")
    assert collect_rows(reasons) == [(1, "not_json"), (2, "unidentified")]


def test_backfill_uses_latest_valid_value_per_column(spark):
    def make_payload(fields: dict, extra_json: str) -> str:
        return f"{event_text(fields)[:-1]}, {extra_json}}}"

    nan_event = make_event("Turbine_2", power=float("nan"), gear_temp=None)
    unidentified_event = make_event(None)
    payloads = [
        make_payload(
            make_event(), '"Firmware": "old", "Heater_On": true, "Hum`": "1e1"'
        ),
        make_payload(make_event(), '"Firm\\u0077are": 2.10, "Heater_On": "false"'),
        make_payload(make_event(power=70.0), '"Firmware": "of another row"'),
        make_payload(nan_event, '"Firmware": [1], "Heater_On": false'),
        make_payload(unidentified_event, '"Firmware": "of no turbine"'),
    ]
    columns = [*NEW_COLUMNS, NewColumn("Hum`", "humidity", "double")]
    readings = samples.readings(
        spark,
        [
            make_event(),
            make_event(),
            nan_event,
            unidentified_event,
            make_event(ts=None),
        ],
    )
    backfilled_df = backfill_columns(
        readings, samples.messages(spark, payloads), columns, FLEET_ZONE
    )
    assert_same_rows(backfilled_df.select(*readings.columns), readings)
    assert collect_rows(
        backfilled_df.select("id", "firmware", "heater_on", "humidity")
    ) == [
        *((row_id, "2.10", True, 10.0) for row_id in (1, 2)),
        (3, None, False, None),
        *((row_id, None, None, None) for row_id in (4, 5)),
    ]
    retained_messages = samples.messages(spark, payloads[1:])
    assert_same_rows(
        backfill_columns(backfilled_df, retained_messages, columns, FLEET_ZONE),
        backfilled_df,
    )


def test_restore_is_idempotent_for_table_and_quarantine(spark, awkward_dir, tmp_path):
    data = Dataset(spark, awkward_dir)
    table = AppendTable(spark, f"{tmp_path}/t", READING_SCHEMA)
    quarantine = AppendTable(spark, f"{tmp_path}/quarantine", EXPORT_LINE_SCHEMA)
    table.append(data.readings())
    records = data.dump_records()
    assert not restore_missing(records, table, quarantine).isEmpty()
    assert restore_missing(records, table, quarantine).isEmpty()
    assert table.read().count() == table.read().select("id").distinct().count()
    assert data.readings().exceptAll(table.read()).isEmpty()
    assert quarantine.read().count() == records.filter("verdict = 'bad'").count()


def test_repair_is_idempotent_and_keeps_unresolved_rejects_quarantined(spark, tmp_path):
    # Deliberately malformed payloads: the first is fully repairable, the second only partially.
    payloads = [
        '\ufeff{"Turbine_ID": "1,5", "Power": "-1,5"}',
        '{"Power": "", "GearTemp": "hot"}',
    ]
    loader = create_table_loader(spark, str(tmp_path), FLEET_ZONE)
    loader.store(samples.messages(spark, payloads), Step("test", 0))
    for _ in range(2):
        reload_rejects(loader.quarantine, loader.target, FLEET_ZONE)
    assert collect_rows(loader.target.read().select("turbine_id", "power")) == [
        ("1,5", -1.5)
    ]
    unresolved_df = get_unresolved_rejects(loader.quarantine, loader.target)
    assert collect_rows(unresolved_df.select("payload")) == [(payloads[1].encode(),)]


def test_cleaning_accounts_for_every_row_and_is_idempotent(
    spark, awkward_dir, tmp_path, domains
):
    data = Dataset(spark, awkward_dir)
    first_pass = CleanTable(spark, f"{tmp_path}/once")
    second_pass = CleanTable(spark, f"{tmp_path}/twice")
    first_pass.write(data.readings(), data.roster(), domains)
    excluded_df = data.readings().join(first_pass.read(), "id", "anti")
    assert_same_rows(first_pass.set_aside().drop("reason"), excluded_df)
    reasons = first_pass.set_aside().select("reason").distinct()
    assert collect_rows(reasons) == [("no_time",), ("not_in_roster",), ("superseded",)]

    second_pass.write(
        first_pass.read().select(*data.readings().columns), data.roster(), domains
    )
    assert_same_rows(
        second_pass.read(), first_pass.read().withColumn("masked_count", F.lit(0))
    )
