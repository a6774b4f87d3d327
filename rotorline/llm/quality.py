"""Filters documents by quality, using two fixed rules and gradient-boosted trees on text stats."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorline.llm.arrays import (
    to_byte_buffers,
    counts_by_row,
    distinct_pairs,
    offsets_to_row_indices,
    to_struct_array,
    window_starts,
)
from rotorline.llm.boosting import Forest, fit_forest
from rotorline.llm.documents import sanitized_text, get_valid_labels, with_struct_fields
from rotorline.llm.words import Words, byte_class, text_udf
from rotorline.workspace import materialize_lookup

_COUNTED_BYTES = {
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_exclamations": byte_class(rb"[!?]"),
    "n_stops": byte_class(rb"[.,;:]"),
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_COUNTED_BYTES,
)
_STATISTICS_TYPE = ", ".join(f"{name} long" for name in STATISTICS)

# Model features as (numerator, denominator) statistics. A None denominator gives the raw count.
FEATURES = {
    "length": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "variety": ("n_distinct_words", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "exclamations": ("n_exclamations", "n_words"),
    "stops": ("n_stops", "n_words"),
}

# Monotonic constraints: increasing a feature can only raise (1) or only lower (-1) the score.
DIRECTIONS = {
    "length": 1,
    "repeated_words": -1,
    "repeated_lines": -1,
    "symbols": -1,
    "capitals": -1,
    "exclamations": -1,
}

_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityFilter:
    """Keeps documents that pass the fixed rules and score at least ``min_score``.

    The rules reject texts with fewer than ``min_words`` words, including null and empty ones, and
    texts with more than ``max_repeat_percent`` of their words in repeated word trigrams.
    Each row is scored only on its own full text, so duplicate rows and null ids have no effect.
    Empty input produces an empty result, and output columns replace columns of the same name.
    """

    forest: Forest
    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = 0.5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        directions: Mapping[str, int] = DIRECTIONS,
    ) -> "QualityFilter":
        """Train on ``labels`` (``doc_id``, ``quality``: 1 is good), using up to ``max_rows`` rows.

        Rows are sampled by id hash. With no labels, only the fixed rules reject documents.
        """
        texts = docs.select(
            F.col("doc_id").alias("key"), sanitized_text().alias("text")
        )
        matched_labels = get_valid_labels(labels, "quality").join(
            texts, "key", "left_semi"
        )
        sampled_labels = materialize_lookup(
            matched_labels.orderBy(F.xxhash64("key"), "key").limit(max_rows)
        )
        statistics = text_udf(text_statistics, _STATISTICS_TYPE)("text").alias(
            "statistics"
        )
        # Deduplicate so that a heavily repeated text cannot dominate the sample.
        examples = (
            texts.join(sampled_labels, "key").select(statistics, "label").distinct()
        )
        sample = (
            examples.orderBy(F.xxhash64("statistics"), "label")
            .limit(max_rows)
            .toArrow()
        )
        features = _features(sample["statistics"].combine_chunks())
        constraints = [directions.get(name, 0) for name in FEATURES]
        return cls(fit_forest(features, sample["label"].to_numpy(), constraints))

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the ``STATISTICS``, ``base_failed`` (failed a fixed rule), ``score`` and ``kept``."""
        return with_struct_fields(docs, self._verdict())

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, unchanged."""
        return docs.where(self._verdict().kept)

    def _verdict(self) -> Column:
        schema = f"{_STATISTICS_TYPE}, base_failed boolean, score double, kept boolean"
        return text_udf(self._judge_texts, schema)(sanitized_text())

    def _judge_texts(self, texts: pa.Array) -> pa.Array:
        statistics = text_statistics(texts)
        counts = {name: statistics.field(name).to_numpy() for name in STATISTICS}
        is_repetitive = (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        fails_rules = (counts["n_words"] < self.min_words) | is_repetitive
        scores = self.forest.predict(_features(statistics))
        passes_filter = ~fails_rules & (scores >= self.min_score)
        return to_struct_array(
            **counts, base_failed=fails_rules, score=scores, kept=passes_filter
        )


def text_statistics(texts: pa.Array) -> pa.Array:
    """Compute ``STATISTICS`` per text, splitting on ASCII whitespace and ignoring blank lines."""
    data, offsets = to_byte_buffers(texts)
    counts = {
        name: counts_by_row(byte_mask.take(data), offsets)
        for name, byte_mask in _COUNTED_BYTES.items()
    }

    words = Words.split(texts)
    word_ids = words.encoded()[0]
    word_rows = offsets_to_row_indices(words.rows)
    continuation_bytes = counts_by_row(data & 0xC0 == 0x80, offsets)
    counts["n_words"] = words.counts()
    counts["word_chars"] = (
        np.diff(words.offsets[words.rows]) - words.counts() - continuation_bytes
    )
    counts["n_distinct_words"] = _count_distinct_by_row(word_rows, word_ids, len(texts))

    starts = window_starts(words.rows, _REPEAT_WINDOW)
    ngram_ids = word_rows[starts]
    for i in range(_REPEAT_WINDOW):
        ngram_ids = pd.factorize(ngram_ids << 32 | word_ids[starts + i])[0]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(_REPEAT_WINDOW)
    ] = True
    counts["n_repeat_words"] = counts_by_row(is_repeated, words.rows)

    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    line_rows = lines.value_parent_indices().filter(is_non_blank).to_numpy()
    line_ids = (
        lines.flatten().filter(is_non_blank).dictionary_encode().indices.to_numpy()
    )
    counts["n_lines"] = np.bincount(line_rows, minlength=len(texts))
    counts["n_dup_lines"] = counts["n_lines"] - _count_distinct_by_row(
        line_rows, line_ids, len(texts)
    )
    return to_struct_array(**{name: counts[name] for name in STATISTICS})


def _count_distinct_by_row(
    rows: np.ndarray, ids: np.ndarray, row_count: int
) -> np.ndarray:
    return np.bincount(distinct_pairs(rows, ids)[0], minlength=row_count)


def _features(statistics: pa.Array) -> np.ndarray:
    counts = {name: statistics.field(name).to_numpy() for name in STATISTICS} | {
        None: 1
    }
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in FEATURES.values()
    ]
    return np.stack(ratios, axis=1)
