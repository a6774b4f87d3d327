"""Export, import and restore jobs for the readings table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorline.audits.reconcile import verify_dumps
from rotorline.maintenance.restore import restore_missing
from rotorline.operators.copies import count_copies
from rotorline.schema import FIELDS, FLEET_ZONE, READING_SCHEMA
from rotorline.session import sized_for_grouping, repartition_small_scan
from rotorline.sources import csv_dumps, text_files
from rotorline.sources.dataset import EXPORT_LINE_SCHEMA, Dataset
from rotorline.sources.tables import AppendTable, Step
from rotorline.sources.topics import open_topic
from rotorline.streaming.flow import Flow
from rotorline.streaming.loader import EventTable
from rotorline.workspace import materialize, new_workspace

log = logging.getLogger(__name__)

# This many compressed logs per core decompress to roughly one batch of plain-text logs.
_ARCHIVES_PER_CORE = 3


def export_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the table to CSV files, and return the id and line of each written record.

    Files have a header, CRLF line endings and ascending ids. Every field but the id is quoted, null
    is an empty field, numbers have no exponent, and timestamps are local with a UTC offset.
    """
    readings = Dataset(spark, data_dir).readings()
    dump_dir = new_workspace(spark, "dump")
    csv_dumps.write_dump(repartition_small_scan(readings, "id"), dump_dir, FLEET_ZONE)
    multiline = (
        readings.filter(F.col("turbine_id").contains(csv_dumps.CRLF)).count() > 0
    )
    return csv_dumps.read_written_records(spark, dump_dir, multiline)


def import_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV dumps into a typed table, and return its rows with their ``export_id``.

    Headers and empty lines are skipped anywhere in a file. A record with any malformed field is
    quarantined in full, with its raw line. Duplicate ids and records are preserved.
    """
    work_dir = new_workspace(spark, "import")
    lines = Dataset(spark, data_dir).export_lines()
    text_files.restore_files(lines, "export_id", f"{work_dir}/dumps", csv_dumps.CRLF)
    records = csv_dumps.read_dump(spark, f"{work_dir}/dumps")
    records = records.withColumn(
        "export_id", text_files.extract_restored_key("export_id")
    )
    table = AppendTable(
        spark, f"{work_dir}/readings", f"export_id bigint, {READING_SCHEMA}"
    )
    quarantine = AppendTable(spark, f"{work_dir}/quarantine", text_files.LINE_SCHEMA)
    csv_dumps.import_records(records, table, quarantine, Step("import", 0))
    return table.read()


def restore_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the table from the dumps, and return the inserted rows.

    A valid record is inserted if its id is not in the table. Where dumps overlap, the newest dump's
    last record wins. Existing rows are never updated, even if a dump has different values.
    """
    data = Dataset(spark, data_dir)
    work_dir = new_workspace(spark, "restore")
    table = AppendTable(spark, f"{work_dir}/readings", READING_SCHEMA)
    table.append(data.readings())
    quarantine = AppendTable(spark, f"{work_dir}/quarantine", EXPORT_LINE_SCHEMA)
    return restore_missing(data.dump_records(), table, quarantine)


def verify_exports_against_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dump with the table row by row to validate it as a backup.

    Per dump, records are counted as rejected, not_in_table, identical or changed. ``not_exported``
    counts table rows within the dump's id range that are missing from the dump.
    """
    data = Dataset(spark, data_dir)
    return verify_dumps(data.dump_records(), data.readings())


def write_readings_as_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table as a JSON-lines log, so that history can be replayed through the publisher.

    Every line has all 14 keys and uses local wall-clock time. The result is read back from the
    files: each line's key count and values, with the timestamp as a string.
    """
    readings = Dataset(spark, data_dir).readings()
    log_dir = new_workspace(spark, "log")
    text_files.append_to_log(
        repartition_small_scan(readings, "id"), log_dir, FLEET_ZONE
    )
    return text_files.read_written_log(spark, log_dir)


def replay_table_through_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the table through a log, the publisher and the loader, and flag changed rows.

    Returns ``sent`` and ``returned`` counts per distinct event. Logs store wall-clock time in whole
    seconds, so fractional seconds are lost and the first occurrence of an ambiguous DST hour shifts
    an hour later. A changed row appears with both its old and new values, and is also written next
    to the new table. The log is compressed, as plain text would be over ten times the table's size.
    """
    readings = Dataset(spark, data_dir).readings()
    work_dir = new_workspace(spark, "replay")
    text_files.append_to_log(
        repartition_small_scan(readings, "id"),
        f"{work_dir}/logs",
        FLEET_ZONE,
        compressed=True,
    )
    topic = open_topic(spark, work_dir, "telemetry")
    table = EventTable(spark, f"{work_dir}/readings")
    files_per_batch = _ARCHIVES_PER_CORE * spark.sparkContext.defaultParallelism
    counts = Flow(
        spark,
        f"{work_dir}/logs",
        topic,
        table,
        f"{work_dir}/state",
        FLEET_ZONE,
        files_per_batch=files_per_batch,
    ).run()
    log.info("records per stage: %s", counts)
    event_counts = count_copies(readings, table.read()).toDF(
        *FIELDS, "sent", "returned"
    )
    with sized_for_grouping(spark, counts["lines_read"] + counts["loaded"]):
        comparison = materialize(
            event_counts.withColumn("changed", F.col("sent") != F.col("returned"))
        )
    comparison.filter("changed").write.parquet(f"{work_dir}/changed")
    return comparison
