"""Read and write complete text files: JSON Lines logs and CSV dumps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotorline.functions.text import BYTE_ORDER_MARK
from rotorline.operators.events import JSON_FIELDS, event_json
from rotorline.schema import METRICS
from rotorline.sources.folders import stream_files
from rotorline.workspace import MAX_BROADCAST_KEYS

LINE_SCHEMA = "source string, line string"

# Restored files roll over to a new part every 2 ** 16 line numbers (about 25 MB).
_PART_BITS = 16

# Compressed logs are not splittable, so limit each file to about 80 MB of uncompressed lines.
_LINES_PER_ARCHIVE = 1 << 18

# Extensions of the files that Spark decompresses on read.
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read (source, line) rows from a file, or recursively from a directory.

    A leading byte order mark (BOM) is treated as an encoding signature and stripped.
    """
    text = spark.read.text(path, lineSep=line_end, recursiveFileLookup=True)
    return text.selectExpr("_metadata.file_path AS source", "value AS line")


def stream_log_text(
    spark: SparkSession, path: str, per_batch: int | None = None
) -> DataFrame:
    """Stream each new file once, with the file metadata that ``log_lines`` needs."""
    text = stream_files(spark, path, "text", "value string", per_batch, lineSep="\n")
    aliases = {
        "file_path": "source",
        "file_size": "file_bytes",
        "file_block_start": "split",
    }
    return text.selectExpr(
        "value", *(f"_metadata.{key} AS {name}" for key, name in aliases.items())
    )


def split_into_lines(text: DataFrame) -> DataFrame:
    """Split a batch into lines, adding input size (``bytes``) and read order (``place``)."""
    # LF, CR and CRLF each count as one line terminator. Split at the byte level so that
    # invalid UTF-8 sequences are preserved.
    value = F.col("value")
    size = F.octet_length(value) - value.endswith("\r").cast("int")
    content = F.substr(value.cast("binary"), F.lit(1), size)
    segments = F.transform(
        F.split(F.decode(content, "ISO-8859-1"), "\r"),
        lambda x: F.encode(x, "ISO-8859-1"),
    )
    has_cr = content.cast("string").contains("\r")
    lines = F.posexplode(F.when(has_cr, segments).otherwise(F.array(content)))
    return text.select("*", lines.alias("piece", "line")).select(
        *("source", "file_bytes", "split"),
        F.col("line").cast("string"),
        F.when(F.col("piece") == 0, F.octet_length(value) + 1).alias("bytes"),
        F.monotonically_increasing_id().alias("place"),
    )


def log_lines(raw_lines: DataFrame) -> DataFrame:
    """Return verbatim (source, line_no, line) rows from the cached output of ``split_into_lines``.

    Spark's reader strips a leading BOM. It is restored when a file's lines total three bytes
    less than the file size, or two if there is no trailing line feed. This size check does not
    work for compressed files, so their BOM is never restored.
    """
    by_file = Window.partitionBy("source")
    line_count = F.col("lines")
    splits = raw_lines.groupBy("source", "file_bytes", "split").agg(
        F.min("place").alias("first"),
        F.count("*").alias("lines"),
        F.sum("bytes").alias("bytes"),
    )
    missing_bytes = F.col("file_bytes") - F.sum("bytes").over(by_file)
    corrections = splits.select(
        "source",
        "split",
        (
            F.sum(line_count).over(by_file.orderBy("split"))
            - line_count
            + 1
            - F.col("first")
        ).alias("shift"),
        (
            missing_bytes.isin(2, 3) & ~F.col("source").rlike(_COMPRESSED_FILE_PATTERN)
        ).alias("lost_mark"),
    )
    if splits.count() <= MAX_BROADCAST_KEYS:
        corrections = F.broadcast(corrections)
    line_no = F.col("place") + F.col("shift")
    line = F.col("line")
    with_bom = F.when(
        F.col("lost_mark") & (line_no == 1), F.concat(F.lit(BYTE_ORDER_MARK), line)
    )
    return raw_lines.join(corrections, ["source", "split"]).select(
        "source", line_no.alias("line_no"), with_bom.otherwise(line).alias("line")
    )


def append_to_log(
    readings: DataFrame, folder: str, zone: str, compressed: bool = False
) -> None:
    """Append readings to a log directory as loader-compatible JSON Lines, optionally gzipped."""
    writer = readings.select(event_json(zone)).write.mode("append")
    if compressed:
        writer = writer.options(
            compression="gzip", maxRecordsPerFile=_LINES_PER_ARCHIVE
        )
    writer.text(folder)


def read_written_log(spark: SparkSession, folder: str) -> DataFrame:
    """Parse ``append_to_log`` output and count each line's JSON keys. Timestamps stay strings."""
    return (
        read_lines(spark, folder)
        .withColumn("event", F.from_json("line", ", ".join(JSON_FIELDS)))
        .select(F.array_size(F.json_object_keys("line")), "event.*")
        .toDF("key_count", "turbine_id", *METRICS, "timestamp_text")
    )


def part_no() -> Column:
    """Return the number of the restored file part that a row's ``line_no`` maps to."""
    return F.shiftright("line_no", _PART_BITS)


def restore_files(
    lines: DataFrame,
    file_key: str,
    folder: str,
    line_end: str = "\n",
    in_parts: bool = True,
) -> None:
    """Write (file_key, line_no, line) rows back to text files, one per key.

    ``in_parts`` splits large files so that no single task writes a whole one. Line numbering
    then restarts in each part.
    """
    partition_cols = [file_key, "part"]
    (
        lines.withColumn("part", part_no() if in_parts else F.lit(0))
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line")
        .write.mode("append")
        .partitionBy(*partition_cols)
        .text(folder, lineSep=line_end)
    )


def extract_restored_key(file_key: str) -> Column:
    """Extract the file key from a ``restore_files`` path in ``source``; null for other paths."""
    path_suffix = F.substring_index("source", f"/{file_key}=", -1)
    return F.substring_index(path_suffix, "/", 1).try_cast("bigint").alias(file_key)
