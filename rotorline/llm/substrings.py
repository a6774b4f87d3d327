"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

Documents are split into reference blocks, and every word window is indexed by its hash. For each
window that also occurs in an earlier document, the index returns one block that contains it. The
document is then factorized against those blocks at word level. No other block could contribute
more duplicate words, so the result is the same as factorizing against all of them.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorline.llm.arrays import to_struct_array
from rotorline.llm.documents import sanitized_text, join_lookup, with_struct_fields
from rotorline.llm.relative_lz import duplicate_spans
from rotorline.llm.window_index import find_candidate_matches
from rotorline.llm.words import Words, text_udf
from rotorline.workspace import materialize, materialize_lookup

_RESULT_SCHEMA = "text string, n_words long, n_removed long, duplicate_spans array<struct<start int, end int>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 13, block_words: int = 256
) -> DataFrame:
    """Deduplicate passages in ``text`` and add ``n_words``, ``n_removed`` and ``duplicate_spans``.

    A word is removed if it is part of a ``min_words``-word sequence that also occurs in an input
    document with a smaller id. Spans are zero-based, end-exclusive word ranges. Each span is
    removed along with its trailing whitespace, and the rest of the text is unchanged.

    Rows with the same id are not deduplicated against each other, and rows with a null id are
    neither deduplicated nor used as references. Null text is returned as an empty string. Hash
    collisions never remove a word, because factorization compares the actual words.
    Empty input returns an empty result. Existing columns with output names are overwritten.
    """
    texts_df = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), sanitized_text()
    )
    texts_df = texts_df.toDF("doc_id", "text")
    candidates_df = materialize(
        find_candidate_matches(texts_df, min_words, block_words)
    )

    required_blocks_df = candidates_df.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_set("block_no").alias("block_nos")
    )
    extract_blocks_udf = text_udf(
        partial(_extract_reference_blocks, min_words, block_words),
        "array<struct<block_no long, block string>>",
    )
    blocks_df = materialize(
        texts_df.join(materialize_lookup(required_blocks_df), "doc_id")
        .select(
            F.col("doc_id").alias("source_id"),
            F.inline(extract_blocks_udf("text", "block_nos")),
        )
        .distinct()
    )
    references_df = (
        candidates_df.join(blocks_df, ["source_id", "block_no"])
        .groupBy(F.col("doc_id").alias("key"))
        .agg(F.collect_list("block").alias("blocks"))
    )
    joined_df, lookup = join_lookup(
        docs, F.col("doc_id"), materialize_lookup(references_df)
    )
    dedup_udf = text_udf(partial(_remove_duplicate_spans, min_words), _RESULT_SCHEMA)
    return with_struct_fields(
        docs,
        dedup_udf(sanitized_text(), F.coalesce(lookup.blocks, F.array())),
        joined_df,
    )


def _extract_reference_blocks(
    min_words: int, block_words: int, texts: pa.Array, block_nos: pa.Array
) -> pa.Array:
    """Extract the requested blocks, extending each to cover the last window that starts in it."""
    words = Words.split(texts)

    def extract_block(row: int, block_no: int) -> dict:
        start = words.rows[row] + block_no * block_words
        bounds = np.minimum(
            [start, start + block_words + min_words - 1], words.rows[row + 1]
        )
        return {"block_no": block_no, "block": words.phrase(*bounds).decode()}

    requested = enumerate(block_nos.to_pylist())
    return pa.array(
        [[extract_block(row, i) for i in indices] for row, indices in requested]
    )


def _remove_duplicate_spans(
    min_words: int, texts: pa.Array, blocks: pa.Array
) -> pa.Array:
    deduped = texts.cast(pa.large_binary()).to_pylist()
    spans = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(blocks.value_lengths()):
        words = Words.split(
            pa.concat_arrays([texts[row : row + 1], blocks[row].values])
        )
        target, *references = np.split(words.encoded()[0], words.rows[1:-1])
        spans[row] = duplicate_spans(target, references, min_words)
        byte_offsets = np.append(words.origins[: len(target)], len(deduped[row]))
        keep_bounds = [
            0,
            *(byte_offsets[bound] for span in spans[row] for bound in span),
            len(deduped[row]),
        ]
        deduped[row] = b"".join(
            deduped[row][start:end]
            for start, end in zip(keep_bounds[::2], keep_bounds[1::2])
        )
    return to_struct_array(
        text=pa.array(deduped, texts.type),
        n_words=Words.split(texts).counts(),
        n_removed=pa.array(
            [sum(end - start for start, end in row) for row in spans], pa.int64()
        ),
        duplicate_spans=pa.array(spans, _ARROW_SPANS_TYPE),
    )
