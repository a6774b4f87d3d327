"""Tests for the files written when a table is replayed through a topic."""

import gzip
import json

import pyarrow.parquet as pq

from rotorline.plans import exports
from rotorline.sources import text_files
from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import make_event


def test_replay_compresses_log_and_topic_and_round_trips_all_rows(
    spark, tmp_path, monkeypatch
):
    work_dir = tmp_path / "replay"
    row_count = 50 * spark.sparkContext.defaultParallelism
    readings_df = samples.readings(
        spark, [make_event(power=float(i)) for i in range(row_count)]
    )
    readings_df.write.parquet(f"{tmp_path}/turbine_readings.parquet")
    monkeypatch.setattr(exports, "new_workspace", lambda spark, purpose: str(work_dir))
    monkeypatch.setattr(text_files, "_LINES_PER_ARCHIVE", 12)

    result_df = exports.replay_table_through_topic(spark, str(tmp_path))
    actual_df = result_df.select("power", "sent", "returned", "changed")
    assert_same_rows(actual_df, [(float(i), 1, 1, False) for i in range(row_count)])

    logs = [
        gzip.decompress(p.read_bytes()).splitlines()
        for p in work_dir.glob("logs/part-*")
    ]
    assert max(map(len, logs)) == 12
    assert [len(json.loads(line)) for lines in logs for line in lines] == [
        14
    ] * row_count
    assert len(list(work_dir.glob("telemetry/step=*"))) > 1
    metadata = [
        pq.read_metadata(p) for p in work_dir.glob("telemetry/step=*/*.parquet")
    ]
    assert {m.row_group(0).column(0).compression for m in metadata if m.num_rows} == {
        "ZSTD"
    }
