"""Streaming tables converge regardless of batch boundaries, ordering, retries and restarts."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rotorline.plans.statements import load_job_sql
from rotorline.schema import FIELDS, FLEET_ZONE, POSITION_KEY
from rotorline.sources import tiered
from rotorline.sources.dataset import Dataset
from rotorline.sources.tables import Step
from rotorline.streaming import targets, windows
from rotorline.streaming.confirmations import DeliveryConfirmations
from rotorline.streaming.loader import Loader, Quarantine
from rotorline.streaming.runner import Run, finish
from rotorline.streaming.slices import DAILY, HOURLY
from rotorline.workspace import materialize
from tests import samples
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.samples import MIDNIGHT, add_seconds, make_event

TARGETS = {
    "stream_dedupe_events": lambda data, path, *slices: targets.DistinctEvents(
        data.spark, path, *slices
    ),
    "upsert_topic_into_readings": lambda data, path, *slices: targets.MergedReadings(
        data.spark, path, *slices
    ),
    "stream_latest_state": lambda data, path, *slices: targets.LatestState(
        data.spark, path
    ),
    "stream_domain_violations": lambda data, path, *slices: targets.DomainViolations(
        data.spark, path, data.domains(), data.roster()
    ),
    "stream_ten_minute_rollup": lambda data, path, *slices: windows.TenMinuteRollup(
        data.spark, path, data.domains(), *slices
    ),
    "stream_overheat_alerts": lambda data, path, *slices: windows.OverheatAlerts(
        data.spark, path, data.domains(), *slices
    ),
    "stream_reporting_sessions": lambda data, path, *slices: windows.ReportingSessions(
        data.spark, path, *slices
    ),
}


@pytest.fixture
def early_compaction(monkeypatch):
    monkeypatch.setattr(tiered, "FAN_IN", 2)


def write_incremental_batches(source_dir: str, output_dir: Path, *tables: str):
    """Write the tables in three batches, yielding the dataset directory after each."""
    for batch_id in range(3):
        for name in tables:
            (output_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            rows = pq.read_table(f"{source_dir}/{name}.parquet")
            pq.write_table(
                rows[batch_id::3],
                output_dir / f"{name}.parquet" / f"{batch_id}.parquet",
            )
        yield str(output_dir)


def load(target, tmp_path, batches) -> None:
    for batch_id, batch_df in enumerate(batches):
        quarantine = Quarantine(batch_df.sparkSession, f"{tmp_path}/set_aside")
        Loader(target, quarantine, FLEET_ZONE).store(batch_df, Step("test", batch_id))


@pytest.mark.parametrize("job", TARGETS)
def test_out_of_order_batches_with_retry_match_reference_sql(
    spark, awkward_dir, tmp_path, job
):
    data = Dataset(spark, awkward_dir)
    quarantine = Quarantine(spark, f"{tmp_path}/set_aside")
    for batch_id in (0, 1, 1, 2):
        target = TARGETS[job](data, f"{tmp_path}/table")
        batch_df = data.messages().filter(
            F.pmod(F.hash(*POSITION_KEY), F.lit(3)) == batch_id
        )
        Loader(target, quarantine, FLEET_ZONE).store(batch_df, Step("test", batch_id))
    if job == "upsert_topic_into_readings":
        target.seed(data.readings())
    assert_same_rows(target.read(), run_sql(load_job_sql(job), awkward_dir))


def test_tables_match_reference_sql_after_restarts_and_compactions(
    spark, awkward_dir, tmp_path, early_compaction
):
    def check_incremental_load(job: str) -> None:
        data = Dataset(spark, awkward_dir)
        work_dir = tmp_path / job
        for input_dir in write_incremental_batches(
            awkward_dir, work_dir / "arriving", "topic_messages"
        ):
            target = TARGETS[job](data, f"{work_dir}/table")
            if job == "upsert_topic_into_readings":
                target.seed(data.readings())
            loader = Loader(
                target, Quarantine(spark, f"{work_dir}/set_aside"), FLEET_ZONE
            )
            messages = Dataset(spark, input_dir).topic().stream()
            finish(loader.start(messages, Run(f"{work_dir}/checkpoint")))
        assert (work_dir / "checkpoint/commits/2").exists()
        assert_same_rows(target.read(), run_sql(load_job_sql(job), awkward_dir))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check_incremental_load, TARGETS))


def test_write_amplification_stays_below_2x_for_thirty_same_day_batches(
    spark, tmp_path
):
    rows = [make_event(ts=add_seconds(MIDNIGHT, second)) for second in range(3000)]
    events = materialize(samples.readings(spark, rows, first_id=0)).selectExpr(
        "*", "0L AS partition_no", "id AS msg_offset", "ts AS broker_ts"
    )
    target = targets.MergedReadings(spark, str(tmp_path))
    for batch_id in range(30):
        target.append(events.filter(f"id div 100 = {batch_id}"), Step("test", batch_id))
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert (target.read().count(), rows_written) == (3000, 5000)
    assert len(target.read().inputFiles()) == 12


def test_late_event_merges_two_sessions_across_midnight(spark, tmp_path):
    sessions = windows.ReportingSessions(spark, f"{tmp_path}/sessions")
    batches = [[-60, 60, 121], [0]]
    payloads = (
        [make_event(ts=add_seconds(MIDNIGHT, second)) for second in batch]
        for batch in batches
    )
    load(sessions, tmp_path, (samples.messages(spark, batch) for batch in payloads))
    assert collect_rows(sessions.read()) == [
        ("Turbine_1", add_seconds(MIDNIGHT, -60), add_seconds(MIDNIGHT, 60), 3),
        ("Turbine_1", add_seconds(MIDNIGHT, 121), add_seconds(MIDNIGHT, 121), 1),
    ]


def test_deduplication_drops_reformatted_events_and_keeps_corrections(spark, tmp_path):
    target = targets.DistinctEvents(spark, f"{tmp_path}/events")
    original = make_event(power=float("nan"))
    corrected = make_event(power=70.0)
    reformatted = samples.event_text(original, sort_keys=True, indent=1)
    batches = [[original], [], [reformatted, corrected]]
    load(target, tmp_path, (samples.messages(spark, batch) for batch in batches))
    expected = samples.readings(spark, [original, corrected]).select(*FIELDS)
    assert_same_rows(target.read(), expected)


def test_single_day_batch_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    rows = [
        samples.make_message(offset, make_event(ts=add_seconds(MIDNIGHT, offset)))
        for offset in range(5000)
    ]
    data = Dataset(
        session, samples.write_dataset(tmp_path / "data", topic_messages=rows)
    )
    target = targets.DistinctEvents(session, f"{tmp_path}/events")
    loader = Loader(target, Quarantine(session, f"{tmp_path}/set_aside"), FLEET_ZONE)
    finish(loader.start(data.topic().stream(), Run(f"{tmp_path}/checkpoint")))
    assert len(target.read().inputFiles()) > 3
    assert target.read().count() == len(rows)


@pytest.mark.parametrize("slices", [DAILY, HOURLY], ids=["daily", "hourly"])
def test_delivery_reports_are_confirmed_regardless_of_arrival_order(
    spark, awkward_dir, tmp_path, early_compaction, slices
):
    for input_dir in write_incremental_batches(
        awkward_dir, tmp_path / "arriving", "delivery_reports", "topic_messages"
    ):
        data = Dataset(spark, input_dir)
        confirmations = DeliveryConfirmations(
            spark, f"{tmp_path}/confirmations", slices
        )
        reports = data.delivery_report_stream()
        messages = data.topic().stream()
        finish(confirmations.start(reports, messages, Run(f"{tmp_path}/checkpoint")))
    expected = run_sql(load_job_sql("stream_confirm_deliveries"), awkward_dir)
    assert_same_rows(confirmations.read(), expected)
