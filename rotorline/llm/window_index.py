"""An index of all word windows in a corpus that links each duplicate to an earlier document.

An *entry* is (window hash, doc_id, block_no). A *candidate*, stored in the ``leads`` column, is
(doc_id, source_id, block_no): the document shares a window with that block of an earlier document.
There is one entry per word, so both are serialized into binary shuffle blocks, keyed by buckets of
bounded size.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorline.llm.arrays import (
    offsets_to_row_indices,
    run_offsets,
    scramble,
    window_starts,
)
from rotorline.llm.relative_lz import window_hashes
from rotorline.llm.words import Words, slices

_TEXT_BYTES_PER_BUCKET = 2 << 20
_TEXT_BYTES_PER_FOLD = 4 << 20
_PARCEL_BYTES_PER_FOLD = 16 << 20
_BUCKETS_PER_GROUP = 64

# Above this bucket count, each map-side chunk would yield fewer than 20 entries per shuffle block.
_MAX_DIRECT_BUCKETS = 1 << 15

_SHUFFLE_BLOCK_SCHEMA = "bucket long, entries binary, leads binary"

Batches = Iterator[pa.RecordBatch]


def find_candidate_matches(
    texts: DataFrame, window_words: int, block_words: int
) -> DataFrame:
    """Return distinct candidates covering every window that also occurs in a lower ``doc_id``.

    Entries are reduced to the earliest per hash both before and after the shuffle, so even a
    passage found in a third of all documents needs no extra memory. Every window of a copied
    block produces the same candidate, whichever bucket it hashes to, so candidates are then
    bucketed by document and deduplicated.

    Very large corpora use a two-stage shuffle through intermediate buckets. This avoids tiny
    shuffle blocks and leaves the entries unchanged.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_buckets = 8 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(min_buckets, text_bytes // _TEXT_BYTES_PER_BUCKET)
    first_stage_buckets = (
        buckets if buckets <= _MAX_DIRECT_BUCKETS else math.isqrt(buckets)
    )
    candidate_buckets = max(min_buckets // 4, buckets // _BUCKETS_PER_GROUP)

    # Sort so that a retried task combines the same documents regardless of input order.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    shuffle_blocks = sorted_texts.mapInArrow(
        partial(_index_windows, window_words, block_words, first_stage_buckets),
        _SHUFFLE_BLOCK_SCHEMA,
    )
    if first_stage_buckets < buckets:
        salted = shuffle_blocks.withColumn(
            "lane", F.spark_partition_id() % first_stage_buckets
        )
        shuffle_blocks = _shuffle_and_map(
            salted, partial(_rebucket, buckets), _SHUFFLE_BLOCK_SCHEMA, "lane"
        )
    candidates = _shuffle_and_map(
        shuffle_blocks,
        partial(_merge_entries, buckets, candidate_buckets),
        _SHUFFLE_BLOCK_SCHEMA,
    )
    return _shuffle_and_map(
        candidates,
        partial(_deduplicate_candidates, candidate_buckets),
        "doc_id long, source_id long, block_no long",
    )


def _shuffle_and_map(
    shuffle_blocks: DataFrame, map_func: Callable, schema: str, *extra_keys: str
) -> DataFrame:
    shuffled = shuffle_blocks.repartition("bucket", *extra_keys).sortWithinPartitions(
        "bucket"
    )
    return shuffled.mapInArrow(map_func, schema)


def _index_windows(
    window_words: int, block_words: int, buckets: int, batches: Batches
) -> Batches:
    for batch in batches:
        for chunk in slices(batch["text"], _TEXT_BYTES_PER_FOLD):
            words = Words.split(batch["text"][chunk])
            starts = window_starts(words.rows, window_words)
            rows = offsets_to_row_indices(words.rows)[starts]
            hashes = (window_hashes(words.hashes(), window_words)[starts] >> 1).view(
                np.int64
            )
            doc_ids = batch["doc_id"][chunk].to_numpy()[rows]
            block_nos = (starts - words.rows[rows]) // block_words
            yield _build_shuffle_blocks(
                buckets, *_reduce_by_hash(np.stack([hashes, doc_ids, block_nos]))
            )


def _rebucket(buckets: int, batches: Batches) -> Batches:
    for entries, candidates, _ in _read_shuffle_blocks(batches):
        yield _build_shuffle_blocks(buckets, entries, candidates)


def _merge_entries(buckets: int, trays: int, batches: Batches) -> Batches:
    """Reduce entries to candidates, partitioned by document into ``trays`` buckets.

    Only the earliest entry per hash in the current input bucket is buffered.
    """
    buffered = _unpack(b"")
    for entries, candidates, current_bucket in _read_shuffle_blocks(batches):
        buffered, new_candidates = _reduce_by_hash(np.hstack([buffered, entries]))
        buffered = buffered[:, _assign_buckets(buffered[0], buckets) == current_bucket]
        yield _build_shuffle_blocks(
            trays, buffered[:, :0], np.hstack([candidates, new_candidates])
        )


def _deduplicate_candidates(trays: int, batches: Batches) -> Batches:
    """Deduplicate candidates in each of ``trays`` buckets, buffering only the current bucket."""
    buffered = _unpack(b"")
    names = ["doc_id", "source_id", "block_no"]
    for _, candidates, current_bucket in _read_shuffle_blocks(batches):
        candidates = _deduplicate_triples(np.hstack([buffered, candidates]))
        in_current_bucket = (
            _assign_buckets(_hash_candidates(candidates), trays) == current_bucket
        )
        buffered = candidates[:, in_current_bucket]
        yield pa.record_batch(list(candidates[:, ~in_current_bucket]), names=names)
    yield pa.record_batch(list(buffered), names=names)


def _reduce_by_hash(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest entry per hash and the candidates linking later documents to it."""
    hashes, doc_ids, block_nos = entries.take(np.argsort(entries[0]), axis=1)
    offsets = run_offsets(hashes)
    run_ids = offsets_to_row_indices(offsets)
    starts = offsets[:-1]
    first_ids = np.minimum.reduceat(doc_ids, starts)
    is_later_doc = doc_ids != first_ids[run_ids]
    first_blocks = np.minimum.reduceat(
        np.where(is_later_doc, block_nos.max(initial=0), block_nos), starts
    )
    candidates = np.stack(
        [
            doc_ids[is_later_doc],
            first_ids[run_ids[is_later_doc]],
            first_blocks[run_ids[is_later_doc]],
        ]
    )
    return np.stack([hashes[starts], first_ids, first_blocks]), _deduplicate_triples(
        candidates
    )


def _deduplicate_triples(triples: np.ndarray) -> np.ndarray:
    return pd.DataFrame(triples.T).drop_duplicates().to_numpy().T


def _hash_candidates(candidates: np.ndarray) -> np.ndarray:
    return (scramble(candidates[0].astype(np.uint64)) >> 1).view(np.int64)


def _assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return hashes // (2**63 // buckets + 1)


def _build_shuffle_blocks(
    buckets: int, entries: np.ndarray, candidates: np.ndarray
) -> pa.RecordBatch:
    """Bucket entries by window hash and candidates by document, and serialize each bucket."""
    hashes = entries[0], _hash_candidates(candidates)
    bucket_ids = np.unique(_assign_buckets(np.concatenate(hashes), buckets))

    def pack_by_bucket(triples: np.ndarray, key_hashes: np.ndarray) -> pa.Array:
        order = np.argsort(key_hashes, kind="stable")
        bounds = np.searchsorted(
            _assign_buckets(key_hashes[order], buckets), bucket_ids
        )
        return pa.array(
            map(_pack, np.hsplit(triples.take(order, axis=1), bounds)[1:]), pa.binary()
        )

    payloads = map(pack_by_bucket, (entries, candidates), hashes)
    return pa.record_batch(
        [bucket_ids, *payloads], names=["bucket", "entries", "leads"]
    )


def _read_shuffle_blocks(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Deserialize shuffle blocks in bounded chunks, yielding (entries, candidates, last bucket)."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).to_numpy() for name in ("entries", "leads")
        )
        bounds = run_offsets(np.cumsum(sizes) // _PARCEL_BYTES_PER_FOLD)
        for start, stop in zip(bounds, bounds[1:]):
            bucket_ids, *payloads = batch[start:stop].to_pydict().values()
            entries, candidates = (
                np.hstack(list(map(_unpack, column))) for column in payloads[:2]
            )
            yield entries, candidates, bucket_ids[-1]


def _pack(triples: np.ndarray) -> bytes:
    """Serialize triples with byte stream split encoding, which compresses well in the shuffle."""
    return np.ascontiguousarray(triples).reshape(-1, 1).view(np.uint8).T.tobytes()


def _unpack(parcel: bytes) -> np.ndarray:
    return (
        np.frombuffer(parcel, np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.int64)
        .reshape(3, -1)
    )
