"""Read and write CSV dump files of the readings table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotorline.functions.text import full_match
from rotorline.operators.dump_records import (
    HEADER,
    is_malformed_record,
    is_valid_record,
    parse_records,
    render_records,
    clear_valid_raw_lines,
)
from rotorline.session import cached
from rotorline.sources.tables import AppendTable, Step
from rotorline.sources.text_files import read_lines

CRLF = "\r\n"

_ROWS_PER_TASK = 1 << 33


def write_dump(readings: DataFrame, path: str, time_zone: str) -> None:
    """Write a new directory of dump files, one per task, each with a header and sorted by ID."""
    lines = render_records(readings.sortWithinPartitions("id"), time_zone)
    is_first_row = F.monotonically_increasing_id() % _ROWS_PER_TASK == 0
    header = F.when(is_first_row, HEADER + CRLF).otherwise("")
    # Spark writes a file for the first task even if it is empty, so give that task just a header.
    header_df = readings.sparkSession.sql("SELECT :header", {"header": HEADER})
    output_df = header_df.union(lines.select(F.concat(header, "line")))
    output_df.write.option("maxRecordsPerFile", 0).text(path, lineSep=CRLF)


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read every dump line at ``path`` with its source, validation result and typed values."""
    return parse_records(read_lines(spark, path, CRLF))


def read_written_records(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Return the (id, line) of each record written by ``write_dump``.

    Set ``multiline`` if any turbine_id contains CRLF, which makes its record span several lines.
    """
    lines = spark.read.text(path, lineSep=CRLF, recursiveFileLookup=True)
    lines = lines.filter(F.col("value") != HEADER)
    return (_merge_multiline_records(lines) if multiline else lines).select(
        F.substring_index("value", ",", 1).cast("bigint").alias("id"),
        F.col("value").alias("line"),
    )


def import_records(
    records: DataFrame, table: AppendTable, quarantine: AppendTable, step: Step
) -> None:
    """Append valid ``read_dump`` records to ``table`` and malformed lines to ``quarantine``."""
    with cached(clear_valid_raw_lines(records)) as records:
        quarantine.append(records.filter(is_malformed_record()), step)
        table.append(records.filter(is_valid_record()), step)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record, up to the one that closes the open quote."""
    value = F.col("value")
    is_complete = full_match(
        value, r'-?\d++,(?:"(?:[^"]++|"")*+")?+(?:,(?:"[^"]++")?+){13}'
    )
    quote_count = F.length(value) - F.length(F.replace(value, F.lit('"')))
    line_order = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    running_unpaired = F.sum(quote_count % 2).over(
        Window.partitionBy("file_path").orderBy("place")
    )
    merged_records = (
        lines.filter(~is_complete)
        .select(value, "_metadata.file_path", line_order.alias("place"))
        .withColumn("record_no", F.ceil(running_unpaired / 2))
        .groupBy("file_path", "record_no")
        .agg(F.sort_array(F.collect_list(F.struct("place", value))).alias("pieces"))
        .select(F.array_join("pieces.value", CRLF))
    )
    return lines.filter(is_complete).union(merged_records)
