"""Detects benchmark contamination in documents using Wu-Manber search over word ids."""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorline.llm.arrays import (
    distinct_pairs,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_struct_array,
    window_starts,
)
from rotorline.llm.broadcasts import broadcast_with_code
from rotorline.llm.documents import sanitized_text, join_lookup, with_struct_fields
from rotorline.llm.words import ALPHANUMERIC, Words, text_udf
from rotorline.llm.wu_manber import WuManber
from rotorline.workspace import materialize, materialize_lookup

# The search tables for a shard of this size take about 60 MB.
SHARD_BYTES = 4 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (zero-based positions) and ``item_ids`` (sorted strings).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word
    is a hit if it is part of an n-gram of ``window`` words shared with a ``benchmark`` item
    (``item_id``, ``text``), or of a full match of a shorter item. Texts and items without words
    match nothing. An item with a null id produces hits but is not listed; a duplicate id is listed
    once. Each result depends only on the row's full text, so null ids and duplicate rows have no
    effect. Empty input gives an empty result, and existing columns of the same name are replaced.

    Documents are searched without a shuffle. A benchmark larger than ``shard_bytes`` is broadcast
    one shard at a time, with one scan of the documents per shard.
    """
    joined_df, search_result = _search_benchmark(docs, benchmark, window, shard_bytes)
    return with_struct_fields(docs, search_result, joined_df)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` reports no hits, unchanged."""
    wrapped_df = docs.select("text", F.struct("*").alias("row"))
    annotated_df = find_contamination(wrapped_df, benchmark, window, shard_bytes)
    return annotated_df.filter(F.size("hit_words") == 0).select("row.*")


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int, shard_bytes: int
) -> tuple[DataFrame, Column]:
    items = benchmark.select(F.col("item_id").cast("string"), sanitized_text()).toDF(
        "item_id", "text"
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_shards = total_bytes // shard_bytes + 1
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    search_cols = (
        _build_search_column(items.filter(shard_id == i).distinct(), window)
        for i in range(n_shards)
    )
    if n_shards == 1:
        return docs, next(search_cols)

    join_key = F.sha2(sanitized_text(), 256)
    shard_dfs = (
        docs.select(join_key.alias("key"), F.inline(F.array(col)))
        for col in search_cols
    )
    hits_df = reduce(
        DataFrame.union,
        (materialize(df.filter("size(hit_words) > 0")) for df in shard_dfs),
    )
    merged_df = hits_df.groupBy("key").agg(
        *(
            F.array_sort(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
            for name in ("hit_words", "item_ids")
        )
    )
    joined_df, hits = join_lookup(docs, join_key, materialize_lookup(merged_df))
    return joined_df, F.struct(
        F.regexp_count(sanitized_text(), F.lit(r"[0-9A-Za-z\P{ASCII}]+"))
        .cast("long")
        .alias("n_words"),
        *(
            F.coalesce(hits[name], F.array()).alias(name)
            for name in ("hit_words", "item_ids")
        ),
    )


def _build_search_column(items: DataFrame, window: int) -> Column:
    shard = items.toArrow()
    ids, texts = (shard[name].combine_chunks() for name in ("item_id", "text"))
    index = broadcast_with_code(items.sparkSession, _BenchmarkIndex(ids, texts, window))

    def search_items(texts: pa.Array) -> pa.Array:
        return index.value.search(texts)

    result_schema = "n_words long, hit_words array<int>, item_ids array<string>"
    return text_udf(search_items, result_schema)(sanitized_text())


class _BenchmarkIndex:
    """An n-gram index of benchmark items.

    Each n-gram length has its own tables, so short items do not slow the search for longer ones.
    """

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        self._item_ids = item_ids.drop_null().unique().sort()
        item_indices = pc.index_in(item_ids, self._item_ids).fill_null(-1).to_numpy()
        words = Words.split(pc.ascii_lower(texts), ALPHANUMERIC)
        word_ids, self._vocabulary = words.encoded()
        rows = offsets_to_row_indices(words.rows)
        widths = np.minimum(words.counts(), window)

        self._tables = []
        for width in np.unique(widths[widths > 0]).tolist():
            starts = window_starts(words.rows, width)
            starts = starts[widths[rows[starts]] == width]
            ngrams = word_ids[starts[:, None] + np.arange(width)]
            patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
            postings = item_indices[rows[starts]]
            has_id = postings >= 0
            pattern_ids, postings = distinct_pairs(
                pattern_ids.ravel()[has_id], postings[has_id]
            )
            offsets = lengths_to_offsets(
                np.bincount(pattern_ids, minlength=len(patterns))
            )
            self._tables.append((WuManber(patterns), postings, offsets))

    def search(self, texts: pa.Array) -> pa.Array:
        words = Words.split(pc.ascii_lower(texts), ALPHANUMERIC)
        local_ids, local_vocabulary = words.encoded()
        word_ids = (
            pc.index_in(local_vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[local_ids]
        )

        is_hit = np.zeros(len(words), bool)
        pairs = [np.empty((2, 0), np.int64)]
        for matcher, postings, offsets in self._tables:
            starts, pattern_ids = matcher.find(word_ids)
            rows = np.searchsorted(words.rows, starts, "right") - 1
            within_row = starts + matcher.width <= words.rows[rows + 1]
            is_hit[starts[within_row, None] + np.arange(matcher.width)] = True
            rows, pattern_ids = distinct_pairs(
                rows[within_row], pattern_ids[within_row]
            )
            counts = offsets[pattern_ids + 1] - offsets[pattern_ids]
            pairs.append(
                [
                    np.repeat(rows, counts),
                    postings[concat_ranges(offsets[pattern_ids], counts)],
                ]
            )
        rows, item_indices = distinct_pairs(*np.hstack(pairs))

        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, words.rows)
        item_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return to_struct_array(
            n_words=words.counts(),
            hit_words=to_list_array(
                (hits - words.rows[offsets_to_row_indices(hit_offsets)]).astype(
                    np.int32
                ),
                hit_offsets,
            ),
            item_ids=to_list_array(self._item_ids.take(item_indices), item_offsets),
        )
