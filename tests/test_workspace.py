"""Tests for intermediate result storage, broadcast thresholds and shuffle partition tuning."""

from types import SimpleNamespace

import pytest

from rotorline import workspace
from rotorline.session import tune_shuffle_partitions
from tests.comparing import get_physical_plan


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    files = workspace.materialize(spark.range(5)).inputFiles()
    assert files and all(shared_dir in file for file in files)


def test_cluster_requires_checkpoint_dir():
    # Stub a cluster session with no checkpoint directory configured.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("limit", "join"), [(1 << 20, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = session.range(100).join(
        workspace.materialize_lookup(session.range(5)), "id"
    )
    assert join in get_physical_plan(joined_df)
    assert joined_df.count() == 5


@pytest.mark.parametrize(
    "holder", ["{}", "array(struct({} AS text))", "map(1, binary({}))"]
)
def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark, holder):
    def build_lookup(count: int):
        expr = holder.format("repeat('x', 10000)")
        return workspace.materialize_lookup(
            spark.range(count).selectExpr("id", f"{expr} AS value")
        )

    large_df = spark.range(1 << 40)
    assert "BroadcastHashJoin" in get_physical_plan(
        large_df.join(build_lookup(10), "id")
    )
    assert "SortMergeJoin" in get_physical_plan(
        large_df.join(build_lookup(10_000), "id")
    )


def test_shuffle_partitions_scale_with_input_unless_explicitly_set(spark):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    tune_shuffle_partitions(session, 1 << 40)
    assert session.conf.get(conf_key) == "8"
    session.conf.unset(conf_key)
    tune_shuffle_partitions(session, 1 << 40)
    assert session.conf.get(conf_key) == "16384"
