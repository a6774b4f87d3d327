"""Tests that AQE skew join optimization applies when a lookup table is too large to broadcast."""

import pytest

from rotorline import workspace
from rotorline.audits.conformance import find_conflicting_versions
from rotorline.operators.quantiles import compute_medians
from rotorline.schema import METRICS
from tests.comparing import get_physical_plan


@pytest.fixture
def readings(spark, monkeypatch):
    """Return synthetic readings skewed on timestamp and power, with broadcast joins disabled."""
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session.range(20_000, numPartitions=8).selectExpr(
        "id",
        "concat('Turbine_', id div 19990) AS turbine_id",
        "timestamp_seconds(id div 19995) AS ts",
        *(f"double(id > 0) AS {metric}" for metric in METRICS),
    )


def test_compute_medians_uses_skew_join_for_hot_value(readings):
    result_df = compute_medians(readings, ["turbine_id"], "power", "median")
    assert sorted(result_df.collect()) == [("Turbine_0", 1.0), ("Turbine_1", 1.0)]
    assert "skew=true" in get_physical_plan(result_df)


def test_find_conflicting_versions_uses_skew_join_for_hot_timestamp(readings):
    result_df = find_conflicting_versions(readings)
    assert [(row.turbine_id, row.versions) for row in result_df.collect()] == [
        ("Turbine_0", 19_990)
    ]
    assert "skew=true" in get_physical_plan(result_df)
