"""Tests for table storage under retries, crashes and concurrent writers."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rotorline.sources import tiered
from rotorline.sources.tables import AppendTable, Step, VersionedTable
from rotorline.sources.tiered import TieredTable
from tests.comparing import assert_same_rows

SCHEMA = "id bigint, part bigint"


def create_range_df(spark, start, end):
    return spark.range(start, end).selectExpr("id", "nullif(id div 2, 3) AS part")


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    tables = [
        AppendTable(spark, f"{tmp_path}/a", SCHEMA),
        TieredTable(spark, f"{tmp_path}/b", SCHEMA, "part"),
        VersionedTable(spark, f"{tmp_path}/c", SCHEMA, "part"),
    ]
    for table in tables:
        assert table.read().dtypes == [("id", "bigint"), ("part", "bigint")]
        assert table.read().isEmpty()


def test_append_is_idempotent_per_step(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for step in (Step("a-b", 0), Step("a-b", 0), Step("a-b", 10)):
        table.append(create_range_df(spark, 0, 3), step)
    assert table.steps() == [Step("a-b", 0), Step("a-b", 10)]
    assert table.next_step("a-b") == Step("a-b", 11)
    assert table.read().count() == spark.read.parquet(str(tmp_path)).count() == 6


def test_failed_write_commits_no_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    step = Step("writer", 0)
    df = create_range_df(spark, 0, 8)
    with pytest.raises(PySparkException):
        table.append(df.filter(F.assert_true(F.col("id") < 7).isNull()), step)
    assert table.read().isEmpty()
    table.append(df, step)
    assert_same_rows(table.read(), df)


def test_retry_completes_partially_written_step(spark, tmp_path):
    table = TieredTable(spark, str(tmp_path), SCHEMA, "part")
    step = Step("writer", 0)
    table.append(create_range_df(spark, 0, 2), step)
    table.append(create_range_df(spark, 0, 8), step)
    assert_same_rows(table.read(), create_range_df(spark, 0, 8))
    assert_same_rows(table.read(["1", "99"]), create_range_df(spark, 2, 4))


def test_batches_apply_exactly_once_across_compactions_and_crashes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tiered, "FAN_IN", 2)
    original_publish = TieredTable._publish

    def crash_after_compaction(table, staging_dir, partition, tier, *args):
        original_publish(table, staging_dir, partition, tier, *args)
        if tier:
            raise ConnectionError("made up for the test")

    def open_table() -> TieredTable:
        def sum_by_partition(df):
            return df.groupBy("part").agg(F.sum("id").alias("id"))

        return TieredTable(
            spark, str(tmp_path), SCHEMA, "part", combine=sum_by_partition
        )

    for batch_id in range(7):
        batch_df = spark.range(2).selectExpr(f"{10**batch_id}L AS id", "id AS part")
        if batch_id == 4:
            with monkeypatch.context() as patch, pytest.raises(ConnectionError):
                patch.setattr(TieredTable, "_publish", crash_after_compaction)
                open_table().append(batch_df, Step("writer", batch_id))
            assert_same_rows(open_table().read(), [(1111, 0), (1111, 1)])
        for _ in range(2):
            open_table().append(batch_df, Step("writer", batch_id))
    table = open_table()
    assert_same_rows(table.read(), [(1_111_111, 0), (1_111_111, 1)])
    files = table.read().inputFiles()
    assert len(files) == 6 and len(table.superseded_folders()) == 8
    assert not [
        file
        for file in files
        for old in table.superseded_folders()
        if f"{old}/" in file
    ]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "part")
    table.merge(create_range_df(spark, 0, 7), Step("writer", 0))
    before_df = table.read()
    for _ in range(2):
        table.merge(create_range_df(spark, 7, 10), Step("writer", 1))

    reopened = VersionedTable(spark, str(tmp_path), SCHEMA, "part")
    assert_same_rows(reopened.read(), create_range_df(spark, 0, 10))
    assert_same_rows(before_df, create_range_df(spark, 0, 7))
    assert len(set(before_df.inputFiles()) & set(reopened.read().inputFiles())) == 3
    [superseded_dir] = reopened.superseded_folders()
    assert Path(superseded_dir).parent.name == "version=1"


def test_write_from_stale_base_version_fails(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "part")
    base_version = table.current()
    table.replace(base_version, [], create_range_df(spark, 0, 1))
    with pytest.raises(FileExistsError):
        table.replace(base_version, [], create_range_df(spark, 4, 5))
    assert_same_rows(table.read(), create_range_df(spark, 0, 1))


def test_reopening_with_different_partition_column_fails(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), SCHEMA, "part")
    with pytest.raises(ValueError, match="not partitioned by id"):
        VersionedTable(spark, str(tmp_path), SCHEMA, "id")
