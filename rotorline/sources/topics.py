"""A common topic interface, backed by Kafka or by files when no cluster is available."""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorline.schema import MESSAGE_SCHEMA, POSITION_KEY
from rotorline.sources.folders import Folder, stream_files
from rotorline.sources.tables import AppendTable, Step

# ``source`` is a message header that names the log file a message came from.
TOPIC_SCHEMA = f"{MESSAGE_SCHEMA}, source string"

_KAFKA_SCHEME = "kafka://"
_KAFKA_EARLIEST = -2
_OFFSETS_PER_STEP = 1 << 33


class Topic(ABC):
    """A partitioned sequence of messages with the columns of ``TOPIC_SCHEMA``."""

    def stream(self, start_offsets: DataFrame | None = None) -> DataFrame:
        """Stream messages from the earliest offset of each partition.

        ``start_offsets`` overrides this per partition with (partition_no, start_offset) rows.
        """
        messages = self._open_stream(start_offsets)
        if start_offsets is None:
            return messages
        in_range = F.col("start_offset").isNull() | (
            F.col("msg_offset") >= F.col("start_offset")
        )
        return (
            messages.join(start_offsets, "partition_no", "left")
            .filter(in_range)
            .drop("start_offset")
        )

    @abstractmethod
    def _open_stream(self, start_offsets: DataFrame | None) -> DataFrame:
        """Open a stream that starts at or before ``start_offsets``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the topic's current messages as a batch."""

    @abstractmethod
    def publish(self, messages: DataFrame, step: Step) -> None:
        """Publish (payload, source, line_no) rows without keys. Block until all are delivered."""

    @abstractmethod
    def receipts(self, messages: DataFrame, step: Step) -> DataFrame:
        """Return (source, line_no) for published messages, with partition and offset if known."""

    @abstractmethod
    def publish_in_order(self, messages: DataFrame, step: Step) -> None:
        """Populate an empty topic from (partition_no, msg_offset, msg_key, payload) rows."""


class _MessageTable(AppendTable):
    """Message storage using Zstandard, which needs about half the space of Snappy for JSON."""

    compression = "zstd"


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A single-writer topic stored as Parquet files at ``root/name``.

    Offsets are increasing but not contiguous. Publishing is idempotent per step.
    """

    spark: SparkSession
    root: str
    name: str
    files_per_batch: int | None = None

    @property
    def path(self) -> str:
        """The directory that stores the topic's messages."""
        return f"{self.root}/{self.name}"

    @property
    def _table(self) -> AppendTable:
        return _MessageTable(self.spark, self.path, f"{TOPIC_SCHEMA}, line_no bigint")

    def _open_stream(self, start_offsets: DataFrame | None) -> DataFrame:
        return stream_files(
            self.spark,
            self.path,
            "parquet",
            TOPIC_SCHEMA,
            self.files_per_batch,
            packing=2,
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(TOPIC_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def publish(self, messages: DataFrame, step: Step) -> None:
        base_offset = self._table.folder.draw_number() * _OFFSETS_PER_STEP
        with_offsets = messages.withColumns(
            {
                "partition_no": F.spark_partition_id(),
                "msg_offset": F.monotonically_increasing_id() % _OFFSETS_PER_STEP
                + base_offset,
                "msg_key": F.lit(None),
            }
        )
        self._store(with_offsets, step)

    def receipts(self, messages: DataFrame, step: Step) -> DataFrame:
        return self._table.read([step]).select("source", "line_no", *POSITION_KEY)

    def publish_in_order(self, messages: DataFrame, step: Step) -> None:
        if set(self._table.steps()) - {step}:
            raise ValueError(f"the topic at {self.path} is not empty")
        self._store(
            messages.withColumns({"source": F.lit(None), "line_no": F.lit(None)}), step
        )

    def _store(self, messages: DataFrame, step: Step) -> None:
        records = messages.select(
            F.col("partition_no").cast("bigint"),
            "msg_offset",
            F.lit(self.name).alias("topic"),
            F.col("msg_key").cast("binary"),
            F.col("payload").cast("binary"),
            F.current_timestamp().alias("broker_ts"),
            F.col("source").cast("string"),
            F.col("line_no").cast("bigint"),
        )
        self._table.append(records, step)


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic accessed through the ``spark-sql-kafka-0-10`` connector.

    Delivery is at-least-once. ``options`` are passed to the connector, e.g. ``kafka.sasl.*``
    settings. If ``partition_count`` is set, a stream seeks to its start offsets; otherwise it
    reads and discards earlier messages. If a checkpointed offset has expired, the stream logs a
    warning and resumes from the earliest retained message.
    """

    spark: SparkSession
    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_messages_per_core: int = 750_000
    partition_count: int | None = None

    def read_options(self, start_offsets: DataFrame | None = None) -> dict[str, str]:
        """Build the Kafka source options. Large partitions are split across multiple tasks."""
        offset_spec = "earliest"
        if start_offsets is not None and self.partition_count:
            overrides = start_offsets.filter(
                F.col("partition_no").between(0, self.partition_count - 1)
            )
            offsets = dict.fromkeys(range(self.partition_count), _KAFKA_EARLIEST)
            offsets |= {
                row.partition_no: row.start_offset for row in overrides.collect()
            }
            offset_spec = json.dumps({self.name: offsets})
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": offset_spec,
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            "minPartitions": str(2 * self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Build the Kafka sink options. Writes require acks from all in-sync replicas."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Convert Kafka source records to ``TOPIC_SCHEMA``."""
        source_headers = F.filter("headers", lambda header: header["key"] == "source")
        return records.select(
            F.col("partition").cast("bigint").alias("partition_no"),
            F.col("offset").alias("msg_offset"),
            "topic",
            F.col("key").alias("msg_key"),
            F.col("value").alias("payload"),
            F.col("timestamp").alias("broker_ts"),
            F.get(source_headers, 0)["value"].cast("string").alias("source"),
        )

    @staticmethod
    def unkeyed_records(messages: DataFrame) -> DataFrame:
        """Convert (payload, source) rows to unkeyed Kafka sink records."""
        header = F.struct(
            F.lit("source").alias("key"), F.col("source").cast("binary").alias("value")
        )
        return messages.select(
            F.col("payload").cast("binary").alias("value"),
            F.array(header).alias("headers"),
        )

    @staticmethod
    def ordered_records(messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka sink records in offset order, with one task per partition.

        Kafka only preserves write order for a single producer.
        """
        num_partitions = 1 + (messages.agg(F.max("partition_no")).first()[0] or 0)
        return (
            messages.repartitionById(num_partitions, F.col("partition_no").cast("int"))
            .sortWithinPartitions("partition_no", "msg_offset")
            .select(
                F.col("partition_no").cast("int").alias("partition"),
                F.col("msg_key").cast("binary").alias("key"),
                F.col("payload").alias("value"),
            )
        )

    def _open_stream(self, start_offsets: DataFrame | None) -> DataFrame:
        batch_size = (
            self.batch_messages_per_core * self.spark.sparkContext.defaultParallelism
        )
        reader = self.spark.readStream.option("maxOffsetsPerTrigger", batch_size)
        return self.from_records(
            reader.load(format="kafka", **self.read_options(start_offsets))
        )

    def read(self) -> DataFrame:
        return self.from_records(
            self.spark.read.load(format="kafka", **self.read_options())
        )

    def publish(self, messages: DataFrame, step: Step) -> None:
        self._send(self.unkeyed_records(messages))

    def receipts(self, messages: DataFrame, step: Step) -> DataFrame:
        null_position_cols = (
            F.lit(None).cast("bigint").alias(name) for name in POSITION_KEY
        )
        return messages.select("source", "line_no", *null_position_cols)

    def publish_in_order(self, messages: DataFrame, step: Step) -> None:
        self._send(self.ordered_records(messages))

    def _send(self, records: DataFrame) -> None:
        records.write.save(format="kafka", mode="append", **self.write_options())


def open_topic(
    spark: SparkSession,
    broker: str,
    name: str,
    kafka_options: Mapping[str, str] | None = None,
    partition_count: int | None = None,
) -> Topic:
    """Open the topic ``name``. ``broker`` is either ``kafka://host:port,...`` or a directory."""
    if broker.startswith(_KAFKA_SCHEME):
        brokers = broker.removeprefix(_KAFKA_SCHEME)
        options = kafka_options or {}
        return KafkaTopic(
            spark, brokers, name, options, partition_count=partition_count
        )
    topic = FolderTopic(spark, broker.rstrip("/"), name)
    Folder(spark, topic.path).create()
    return topic
