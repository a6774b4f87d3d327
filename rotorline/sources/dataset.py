"""A dataset directory with one Parquet table for each stage of the telemetry pipeline."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rotorline.operators.domains import Domains
from rotorline.operators.dump_records import parse_records
from rotorline.operators.events import get_accepted_events
from rotorline.operators.log_lines import logged_events
from rotorline.schema import (
    COMMIT_SCHEMA,
    FLEET_ZONE,
    MESSAGE_SCHEMA,
    POSITION_KEY,
    READING_SCHEMA,
    REPORT_SCHEMA,
)
from rotorline.session import repartition_small_scan
from rotorline.sources.folders import stream_files
from rotorline.sources.topics import FolderTopic
from rotorline.workspace import read_lookup

EXPORT_LINE_SCHEMA = "export_id bigint, line_no bigint, line string"


@dataclass(frozen=True)
class Dataset:
    """Reads the ``<name>.parquet`` files or directories under ``path`` with explicit schemas."""

    spark: SparkSession
    path: str

    def _path(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def log_lines(self) -> DataFrame:
        """Read the raw lines of the sites' JSON Lines logs."""
        return self._table("log_lines", "file_id bigint, line_no bigint, line string")

    def lines_to_parse(self) -> DataFrame:
        """Return the log lines, repartitioned if needed to use all cores."""
        return repartition_small_scan(self.log_lines(), "file_id", "line_no")

    def logged_events(self) -> DataFrame:
        """Return the lines accepted by both the publisher and the loader, with typed fields."""
        return logged_events(self.lines_to_parse(), FLEET_ZONE)

    def messages(self) -> DataFrame:
        """Read the messages retained in the topic."""
        return self._table("topic_messages", MESSAGE_SCHEMA)

    def messages_to_parse(self) -> DataFrame:
        """Return the topic messages, repartitioned if needed to use all cores."""
        return repartition_small_scan(self.messages(), *POSITION_KEY)

    def events(self) -> DataFrame:
        """Return the messages accepted by the loader, with typed fields."""
        return get_accepted_events(self.messages_to_parse(), FLEET_ZONE)

    def topic(self) -> FolderTopic:
        """Return the messages as a topic that streaming queries can consume."""
        return FolderTopic(self.spark, str(self.path), "topic_messages.parquet")

    def delivery_reports(self) -> DataFrame:
        """Read the delivery report for each line the publisher sent."""
        return self._table("delivery_reports", REPORT_SCHEMA)

    def delivery_report_stream(self) -> DataFrame:
        """Read the delivery reports as a stream."""
        return stream_files(
            self.spark, self._path("delivery_reports"), "parquet", REPORT_SCHEMA
        )

    def commits(self) -> DataFrame:
        """Read the consumer groups' offset commit history."""
        return self._table("group_commits", COMMIT_SCHEMA)

    def readings(self) -> DataFrame:
        """Read the time-series table as written by previous loads."""
        return self._table("turbine_readings", READING_SCHEMA)

    def export_lines(self) -> DataFrame:
        """Read the raw lines of historical CSV dumps of the table."""
        return self._table("export_lines", EXPORT_LINE_SCHEMA)

    def dump_records(self) -> DataFrame:
        """Return the CSV dump lines, each with its validation result and typed values."""
        return parse_records(
            repartition_small_scan(self.export_lines(), "export_id", "line_no")
        )

    def roster(self) -> DataFrame:
        """Read the turbines expected to report and their sites. Broadcast in joins if small."""
        schema = "turbine_id string, site_id bigint"
        return read_lookup(self.spark, self._path("turbine_roster"), schema)

    def domains(self) -> Domains:
        """Read the declared valid range of each metric."""
        return Domains.from_table(
            self._table(
                "metric_domains", "metric string, min_value double, max_value double"
            )
        )
