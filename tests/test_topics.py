"""Tests for folder topics and Kafka connector options and records. No broker is contacted."""

import json
from itertools import groupby

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader
from rotorline.sources.tables import Step
from rotorline.sources.topics import TOPIC_SCHEMA, KafkaTopic, open_topic
from tests.comparing import collect_records, collect_rows

SEQUENCES_SQL = """
    SELECT partition_no, msg_offset, turbine_id, ts, row_number() OVER (
        PARTITION BY turbine_id ORDER BY ts, broker_ts, partition_no, msg_offset) AS sequence_no
    FROM identified_events
"""


def create_lines_df(spark, count):
    df = spark.range(count)
    return df.selectExpr("string(id) AS payload", "'a.log' AS source", "id AS line_no")


def test_folder_topic_assigns_unique_offsets_per_partition(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path), "telemetry")
    for batch_id in (0, 0, 1):
        topic.publish(create_lines_df(spark, 20), Step("publisher", batch_id))
    messages = collect_records(topic.read())
    partition_offsets = {(row["partition_no"], row["msg_offset"]) for row in messages}
    assert len(partition_offsets) == len(messages) == 40
    assert {(row["topic"], row["msg_key"]) for row in messages} == {("telemetry", None)}


def test_publish_in_order_requires_empty_topic(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path), "telemetry")
    df = spark.sql(
        "SELECT 3 AS partition_no, 0L AS msg_offset, 'k' AS msg_key, 'p' AS payload"
    )
    topic.publish_in_order(df, Step("rekey", 0))
    assert collect_rows(topic.read().select(*df.columns)) == [(3, 0, b"k", b"p")]
    with pytest.raises(ValueError, match="not empty"):
        topic.publish_in_order(df, Step("rekey", 1))


def test_kafka_url_opens_kafka_topic(spark):
    # The broker address and secret are dummy values.
    topic = open_topic(
        spark, "kafka://broker:9092", "telemetry", {"kafka.sasl.jaas.config": "s3"}
    )
    read_options = topic.read_options()
    write_options = topic.write_options()
    assert (read_options["subscribe"], read_options["startingOffsets"]) == (
        "telemetry",
        "earliest",
    )
    assert (write_options["topic"], write_options["kafka.acks"]) == ("telemetry", "all")
    assert read_options["failOnDataLoss"] == "false"
    for options in (read_options, write_options):
        assert options["kafka.bootstrap.servers"] == "broker:9092"
        assert options["kafka.sasl.jaas.config"] == "s3"
    assert "s3" not in repr(topic)


def test_kafka_starts_from_committed_offsets_and_defaults_to_earliest(spark):
    topic = KafkaTopic(spark, "broker:9092", "telemetry", partition_count=2)
    committed_df = spark.sql(
        "VALUES (1L, 70L), (9L, 5L) AS starts(partition_no, start_offset)"
    )
    offsets = json.loads(topic.read_options(committed_df)["startingOffsets"])
    assert offsets == {"telemetry": {"0": -2, "1": 70}}


def test_messages_round_trip_through_kafka_records(spark, tmp_path, monkeypatch):
    # Stub the Kafka connector with a Parquet directory of synthetic records.
    def fake_save(writer, **options):
        assert (options["format"], options["topic"]) == ("kafka", "telemetry")
        writer.parquet(f"{tmp_path}/records")

    def fake_load(reader, **options):
        assert (options["format"], options["subscribe"]) == ("kafka", "telemetry")
        reader = reader.schema(
            "value binary, headers array<struct<key: string, value: binary>>"
        )
        return reader.parquet(f"{tmp_path}/records").selectExpr(
            "*",
            "binary(NULL) AS key",
            "'telemetry' AS topic",
            "2 AS partition",
            "7L AS offset",
            "current_timestamp() AS timestamp",
        )

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    topic = KafkaTopic(spark, "broker:9092", "telemetry")
    topic.publish(create_lines_df(spark, 1), Step("publisher", 0))
    assert collect_rows(topic.read().drop("broker_ts")) == [
        (2, 7, "telemetry", None, b"0", "a.log")
    ]
    receipts_df = topic.receipts(create_lines_df(spark, 1), Step("publisher", 0))
    assert collect_rows(receipts_df) == [("a.log", 0, None, None)]
    assert topic.stream().isStreaming
    assert ", ".join(map(" ".join, topic.stream().dtypes)) == TOPIC_SCHEMA


def test_keyed_kafka_records_are_ordered_by_offset(spark):
    messages_df = spark.range(50).selectExpr(
        "id % 2 AS partition_no", "-id AS msg_offset", "'k' AS msg_key", "id AS payload"
    )
    records = KafkaTopic.ordered_records(messages_df).collect()
    assert [row.value for row in records if row.partition == 0] == list(
        range(48, -1, -2)
    )


def test_kafka_partitions_map_one_to_one_to_spark_partitions(spark):
    df = spark.range(160).selectExpr(
        "id % 16 AS partition_no", "id AS msg_offset", "'k' AS msg_key", "id AS payload"
    )
    partitions_df = KafkaTopic.ordered_records(df).selectExpr(
        "partition", "spark_partition_id()"
    )
    assert set(collect_rows(partitions_df)) == {(i, i) for i in range(16)}
