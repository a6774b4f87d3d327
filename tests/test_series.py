"""Tests for time series deduplication, shuffle counts and data skew caused by a stuck clock."""

import pytest
from pyspark.sql import functions as F

from rotorline.analytics import coverage, energy, periods, sensors
from rotorline.operators import series
from rotorline.sources.dataset import Dataset
from tests.comparing import assert_same_rows, get_physical_plan

ROW_COUNT = 3 * (series.MAX_BLOCK_ROWS + 1)


@pytest.fixture(scope="module")
def stuck_clock(spark):
    """Return synthetic readings for one turbine where every third row has the same timestamp."""
    return spark.range(ROW_COUNT, numPartitions=4).selectExpr(
        "id",
        "'Turbine_1' AS turbine_id",
        "timestamp_seconds(if(id % 3 = 0, 0, id * 8)) AS ts",
        "double(id) AS power",
    )


def test_skewed_block_is_deduplicated_before_sorting(stuck_clock):
    deduped_df = series.deduplicate_skewed_blocks(stuck_clock)
    max_rows = (
        deduped_df.groupBy(series.block_index("ts"))
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_rows <= series.BLOCK_SECONDS
    assert "partial_max_by" in get_physical_plan(deduped_df)


def test_duplicate_with_highest_id_is_latest_version(stuck_clock):
    latest_df = series.get_latest_versions(stuck_clock, "power")
    assert latest_df.count() == ROW_COUNT * 2 // 3 + 1
    assert_same_rows(
        latest_df.filter("id % 3 = 0").select("id", "power"),
        [(ROW_COUNT - 3, ROW_COUNT - 3.0)],
    )


def test_mark_latest_preserves_all_rows_in_skewed_block(stuck_clock):
    counts_df = series.mark_latest(stuck_clock).groupBy("is_latest").count()
    assert_same_rows(
        counts_df, [(True, ROW_COUNT * 2 // 3 + 1), (False, ROW_COUNT // 3 - 1)]
    )


@pytest.mark.parametrize(
    "analysis",
    [
        periods.period_statistics,
        periods.chart_points,
        periods.consecutive_minutes,
        energy.regular_grid,
        sensors.spikes,
    ],
)
def test_per_block_analysis_uses_single_shuffle(spark, recorded_dir, domains, analysis):
    plan = get_physical_plan(analysis(Dataset(spark, recorded_dir).readings(), domains))
    assert plan.count("Exchange") == 1


def test_scans_prune_unused_columns(spark, recorded_dir, domains):
    df = Dataset(spark, recorded_dir).readings()
    schema = "struct<id:bigint,turbine_id:string,power:double,ts:timestamp>"
    assert f"ReadSchema: {schema}" in get_physical_plan(
        energy.compute_daily_energy(df, domains)
    )
    schema = "struct<turbine_id:string,ts:timestamp>"
    assert f"ReadSchema: {schema}" in get_physical_plan(
        coverage.build_daily_event_sketches(df)
    )
