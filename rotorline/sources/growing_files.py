"""Tail log files that are still being appended to, which Spark's file sources read only once.

A line belongs to the byte range that contains its line feed, so a partial line at the end of a
range belongs to the next one. Each read position is saved with a checksum of the file's first
bytes and the bytes just before that position. If those change, the file was truncated or replaced
and is reread from the start, regardless of its current size. If they appear under another name,
the log was rotated, and the position is transferred to the renamed file.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotorline.sources.folders import resolve_arrow_path

# ``lines`` counts the lines that end before ``position``, and ``modified`` is the file's mtime.
# ``head`` is a digest of the file's prefix, used to identify the file after a rename.
POSITIONS_SCHEMA = "source string, position bigint, lines bigint, checksum string, head string, modified timestamp"
CHUNKS_SCHEMA = f"{POSITIONS_SCHEMA}, start bigint"

_CHUNK_BYTES = 16 << 20
_CHECKSUM_WINDOW_BYTES = 4 << 10


def find_unread_ranges(
    spark: SparkSession, path: str, positions: DataFrame
) -> DataFrame:
    """Return each file's unread byte range, from ``start`` to ``end``, and a ``changed`` flag.

    Only files whose size or mtime changed are opened. Empty or missing files have a null ``end``.
    ``vacated`` holds the saved position if it no longer matches the file at that path.
    """
    files = spark.read.load(
        path, format="binaryFile", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS source",
        "length AS end",
        "modificationTime AS now_modified",
    )
    joined = files.join(positions, "source", "full").withColumn(
        "changed", F.expr("NOT (end <=> position AND now_modified <=> modified)")
    )
    path_to_verify = F.when(
        F.col("changed") & (F.col("position") <= F.col("end")), F.col("source")
    )
    current_checksum = F.arrow_udf(_compute_checksums, "string")(
        path_to_verify, "position"
    )
    can_resume = ~F.col("changed") | (current_checksum == F.col("checksum"))
    checkpoint = F.when(
        F.col("head").isNotNull(), F.struct("position", "lines", "checksum", "head")
    )
    return joined.select(
        "source",
        F.when(can_resume, F.col("position")).otherwise(0).alias("start"),
        "end",
        F.when(can_resume, F.col("lines")).otherwise(0).alias("lines"),
        "checksum",
        "head",
        F.col("now_modified").alias("modified"),
        "changed",
        F.when(~can_resume.eqNullSafe(True), checkpoint).alias("vacated"),
    )


def follow_renames(ranges: DataFrame) -> DataFrame:
    """Transfer each ``vacated`` position to the unread file with a matching checksum, if any.

    If several files match, only one resumes from that position. A copy of a file that is still in
    place is treated as a new file.
    """
    orphaned = ranges.filter("vacated IS NOT NULL").selectExpr(
        "source AS old_source", "vacated"
    )
    if orphaned.isEmpty():
        return ranges
    digests = F.explode(
        F.arrow_udf(_compute_prefix_digests, "array<string>")("source")
    ).alias("head")
    unread_files = ranges.filter("start = 0 AND end > 0").select(
        "source", "end", digests
    )
    checksum = F.arrow_udf(_compute_checksums, "string")("source", "vacated.position")
    renamed_files = (
        unread_files.join(
            orphaned, F.expr("head = vacated.head AND vacated.position <= end")
        )
        .groupBy("old_source", "vacated")
        .agg(
            F.min(F.when(checksum == F.col("vacated.checksum"), F.col("source"))).alias(
                "source"
            )
        )
        .groupBy("source")
        .agg(F.max("vacated").alias("inherited"))
    )
    fields = {
        "start": "position",
        "lines": "lines",
        "checksum": "checksum",
        "head": "head",
    }
    resume_cols = {
        name: F.coalesce(f"inherited.{field}", name) for name, field in fields.items()
    }
    return (
        ranges.join(renamed_files, "source", "left")
        .withColumns(resume_cols)
        .drop("inherited")
    )


def count_unread_bytes(ranges: DataFrame) -> int | None:
    """Return the total bytes in the unread ranges, or None if no file has changed."""
    return (
        ranges.filter("changed")
        .agg(F.sum(F.zeroifnull("end") - F.col("start")))
        .first()[0]
    )


def plan_chunks(
    ranges: DataFrame, fraction: float = 1, chunk_bytes: int = _CHUNK_BYTES
) -> DataFrame:
    """Split the leading ``fraction`` of each byte range into chunks, each with its end position.

    This distributes a large file across many tasks. A file with no new bytes gets an empty chunk.
    """
    start, end = F.col("start"), F.col("end")
    starts = F.sequence(start, F.greatest(start, end - 1), F.lit(chunk_bytes))
    chunks = (
        ranges.filter(end.isNotNull())
        .withColumn("end", start + F.ceil((end - start) * fraction))
        .withColumn("start", F.explode(starts))
        .withColumn("position", F.least(start + chunk_bytes, end))
    )
    measure_udf = F.arrow_udf(
        _measure_chunks, "lines bigint, checksum string, head string"
    )
    running_window = Window.partitionBy("source").orderBy("start")
    return (
        _repartition_chunks(chunks)
        .withColumn("found", measure_udf("source", "start", "position"))
        .withColumn("lines", F.col("lines") + F.sum("found.lines").over(running_window))
        .withColumn("checksum", F.coalesce("found.checksum", "checksum"))
        .withColumn("head", F.coalesce("found.head", "head"))
    )


def get_end_positions(chunks: DataFrame) -> DataFrame:
    """Return each file's position after the chunks have been read.

    A file renamed since planning may not have been read. Its position gets a null ``head`` so that
    it cannot be transferred, and the file is read from the start under its new name.
    """
    last_chunk = F.max(
        F.struct("position", "start", "lines", "checksum", "head", "modified")
    )
    positions = (
        chunks.groupBy("source")
        .agg(last_chunk.alias("last"))
        .select("source", "last.*")
    )
    advanced = F.col("start") < F.col("position")
    checksum = F.arrow_udf(_compute_checksums, "string")(
        F.when(advanced, F.col("source")), "position"
    )
    is_valid = ~advanced | (checksum == F.col("checksum"))
    return positions.withColumn("head", F.when(is_valid, F.col("head"))).drop("start")


def read_chunks(chunks: DataFrame) -> DataFrame:
    """Return the (source, line_no, line) of every line that ends within the chunks.

    A chunk whose file was truncated after planning yields no lines; the next plan rereads the file.
    """
    non_empty = _repartition_chunks(chunks.filter("start < position").drop("modified"))
    lines = non_empty.mapInArrow(
        _read_chunks, "source string, line_no bigint, line binary"
    )
    return lines.withColumn("line", F.col("line").cast("string"))


def _repartition_chunks(chunks: DataFrame) -> DataFrame:
    return chunks.repartition(chunks.sparkSession.sparkContext.defaultParallelism)


def _compute_checksums(sources: pa.Array, positions: pa.Array) -> pa.Array:
    def checksum_file(source: str, position: int) -> str:
        with _open_or_empty(source) as file:
            return _compute_checksum(file, position)

    pairs = zip(sources.to_pylist(), positions.to_pylist())
    return pa.array(
        [source and checksum_file(source, pos) for source, pos in pairs], pa.string()
    )


def _compute_prefix_digests(sources: pa.Array) -> pa.Array:
    def hash_prefixes(source: str) -> list[str]:
        with _open_or_empty(source) as file:
            prefix = _read(file, 0, _CHECKSUM_WINDOW_BYTES)
        return [
            _compute_prefix_digest(prefix[: 1 << power])
            for power in range(len(prefix).bit_length())
        ]

    return pa.array(map(hash_prefixes, sources.to_pylist()), pa.list_(pa.string()))


def _measure_chunks(sources: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    def measure_chunk(
        source: str, start: int, end: int
    ) -> tuple[int, str | None, str | None]:
        if start == end:
            return 0, None, None
        with _open_or_empty(source) as file:
            digest = _compute_prefix_digest(
                _read(file, 0, min(end, _CHECKSUM_WINDOW_BYTES))
            )
            return (
                len(_read_complete_lines(file, start, end)),
                _compute_checksum(file, end),
                digest,
            )

    chunk_stats = map(
        measure_chunk, sources.to_pylist(), starts.to_pylist(), ends.to_pylist()
    )
    fields = {"lines": pa.int64(), "checksum": pa.string(), "head": pa.string()}
    return pa.array(chunk_stats, pa.struct(fields))


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
        with _open_or_empty(chunk["source"]) as file:
            lines = _read_complete_lines(file, chunk["start"], chunk["position"])
            if _compute_checksum(file, chunk["position"]) != chunk["checksum"]:
                continue
        line_numbers = range(chunk["lines"] - len(lines) + 1, chunk["lines"] + 1)
        yield pa.record_batch(
            {
                "source": pa.repeat(chunk["source"], len(lines)),
                "line_no": pa.array(line_numbers, pa.int64()),
                "line": pa.array(lines, pa.binary()),
            }
        )


def _open_or_empty(source: str) -> pa.NativeFile:
    """Open the file, or return an empty reader if it was deleted after being listed."""
    filesystem, path = resolve_arrow_path(source)
    try:
        return filesystem.open_input_file(path)
    except FileNotFoundError:
        return pa.BufferReader(b"")


def _read(file: pa.NativeFile, start: int, end: int) -> bytes:
    start, end = max(start, 0), min(end, file.size())
    return file.read_at(end - start, start) if start < end else b""


def _compute_checksum(file: pa.NativeFile, position: int) -> str:
    prefix = _read(file, 0, min(position, _CHECKSUM_WINDOW_BYTES))
    return hashlib.sha256(
        prefix + _read(file, position - _CHECKSUM_WINDOW_BYTES, position)
    ).hexdigest()


def _compute_prefix_digest(data: bytes) -> str:
    """Hash the longest power-of-two prefix, so a file that has grown has few digests to compare."""
    return hashlib.sha256(data[: (1 << len(data).bit_length()) // 2]).hexdigest()


def _read_complete_lines(file: pa.NativeFile, start: int, end: int) -> list[bytes]:
    """Read the lines from the last line feed before ``start`` to the last one before ``end``."""
    while start > 0:
        preceding_bytes = _read(file, start - _CHECKSUM_WINDOW_BYTES, start)
        start = (
            max(start - _CHECKSUM_WINDOW_BYTES, 0) + preceding_bytes.rfind(b"\n") + 1
        )
        if b"\n" in preceding_bytes:
            break
    content = _read(file, start, end)
    return content[: content.rfind(b"\n") + 1].splitlines()
