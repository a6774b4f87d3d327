"""Stores a tokenized corpus in binary shards, sorted by document id.

Executors write the shards, and Spark commits a Parquet manifest that lists them. Each task attempt
uses unique file names, so orphaned files from a lost executor are never listed or read.
The manifest is committed last and atomically, so an interrupted write is safe to retry.
"""

import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorline.llm.arrays import to_list_array, run_offsets
from rotorline.llm.broadcasts import broadcast_with_code
from rotorline.llm.documents import sanitized_text
from rotorline.llm.shard_format import ShardReader, ShardWriter
from rotorline.llm.tokenizing import BatchTokenizer
from rotorline.llm.words import slices
from rotorline.operators.ordered import with_preceding
from rotorline.sources.folders import Folder, resolve_arrow_path
from rotorline.workspace import materialize, write_table_atomically

_MANIFEST_SCHEMA = "shard_no long, file string, n_docs long, n_tokens long"
_SHARDS_PER_TASK_BITS = 24
_TEXT_BYTES_PER_BATCH = 2 << 20
_TOKENS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class TokenStore:
    """A directory with ``shards/*.s8b`` and ``manifest``, on a file system accessible to PyArrow."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether a write has been committed."""
        return Folder(self.spark, self.path).holds("manifest")

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        shard_tokens: int = 1 << 27,
    ) -> None:
        """Tokenize and write each row's text, followed by ``end_id``. The store must not exist yet.

        Rows are sorted by ascending id, nulls last, with ties broken by text hash. Duplicate rows
        are preserved. Null or empty text produces only ``end_id``. Other columns are not stored.
        A shard is closed after the batch that brings it to ``shard_tokens``, so a document never
        spans shards, however long it is. Empty input produces a store with no shards.
        """
        if self.exists():
            raise FileExistsError(f"{self.path} holds token ids already")
        self._shards().create()
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        tokenizer = broadcast_with_code(self.spark, BatchTokenizer(tokenizer_json))
        sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
        texts_df = docs.select(F.col("doc_id").cast("long"), sanitized_text()).toDF(
            "doc_id", "text"
        )
        # Duplicate rows are interchangeable, so salt with the source partition id to reduce skew.
        sorted_df = (
            texts_df.withColumns(
                {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
            )
            .repartitionByRange(*sort_keys, "origin")
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "text")
        )
        write_partition = partial(
            _write_shards, self._shards().uri(), tokenizer, end_id, shard_tokens
        )
        shards_df = materialize(sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA))
        manifest_df = with_preceding(
            shards_df,
            [],
            "shard_no",
            _SHARDS_PER_TASK_BITS + 10,
            sums={"start": F.col("n_tokens")},
        )
        write_table_atomically(manifest_df, Folder(self.spark, self.path), "manifest")

    def manifest(self) -> DataFrame:
        """Read the manifest. ``shard_no`` defines shard order; ``start`` is the global token offset."""
        return self.spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
            f"{self.path}/manifest"
        )

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document."""
        return self._scan("ids", "array<bigint>", _to_token_lists)

    def checksums(self) -> DataFrame:
        """Like ``read``, but return ``ids_crc32``, the CRC-32 of the ids as little-endian uint32."""
        return self._scan("ids_crc32", "long", _to_checksums)

    def _shards(self) -> Folder:
        return Folder(self.spark, f"{self.path}/shards")

    def _scan(self, name: str, data_type: str, present: Callable) -> DataFrame:
        shards_df = self.manifest().select("file", "start")
        return shards_df.repartitionByRange(
            max(shards_df.count(), 1), "start"
        ).mapInArrow(
            partial(_read_shards, self._shards().uri(), name, present),
            f"doc_id long, start long, n_tokens long, {name} {data_type}",
        )


def _write_shards(
    uri: str,
    tokenizer: Broadcast,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, shard_dir = resolve_arrow_path(uri)
    chunks = (
        batch[rows]
        for batch in batches
        for rows in slices(batch["text"], _TEXT_BYTES_PER_BATCH)
    )
    partition_id = TaskContext.get().partitionId()
    for shard_index, first_chunk in enumerate(chunks):
        file_name = f"{partition_id:08d}-{shard_index:05d}-{uuid.uuid4().hex}.s8b"
        with filesystem.open_output_stream(
            f"{shard_dir}/{file_name}", compression=None
        ) as stream:
            writer = ShardWriter(stream)
            for chunk in chain([first_chunk], chunks):
                ids, offsets = tokenizer.value.encode(chunk["text"])
                writer.add(
                    chunk["doc_id"],
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                )
                if writer.n_tokens >= shard_tokens:
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "shard_no": [partition_id << _SHARDS_PER_TASK_BITS | shard_index],
                "file": [file_name],
                "n_docs": [writer.n_docs],
                "n_tokens": [writer.n_tokens],
            }
        )


def _read_shards(
    uri: str, name: str, present: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, shard_dir = resolve_arrow_path(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{shard_dir}/{entry['file']}") as file:
            reader = ShardReader(file)
            batch_offsets = run_offsets(reader.offsets[:-1] // _TOKENS_PER_BATCH)
            for start, stop in zip(batch_offsets, batch_offsets[1:]):
                offsets = reader.offsets[start : stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:stop],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        name: present(
                            reader.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )


def _to_token_lists(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_list_array(tokens.astype(np.int64), offsets)


def _to_checksums(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(map(zlib.crc32, np.split(tokens, offsets[1:-1])), pa.int64())
