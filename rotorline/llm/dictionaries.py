"""Trains one zstandard dictionary for toxic text and one for non-toxic text.

Zstandard's built-in trainer selects frequent content, which is the same common language in both
classes, so its dictionaries differ by little more than noise. This trainer scores segments by how
well they separate the classes. The toxic dictionary holds words containing a fragment that is
significantly more frequent in toxic documents. The non-toxic one holds the substrings of those
words that also occur in non-toxic documents, so a benign word with similar spelling compresses
equally well under both.
"""

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from rotorline.llm.arrays import (
    to_byte_buffers,
    distinct_pairs,
    hash_binary_values,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    window_starts,
)
from rotorline.llm.relative_lz import window_hashes
from rotorline.llm.words import ALPHANUMERIC, SPACE, Words, slices

MAX_DICTIONARY_BYTES = 1 << 16

_MIN_MATCH = 6
_FRAGMENT_BYTES = (_MIN_MATCH, 8)
_MIN_DOCUMENTS = 3
_MIN_ODDS_RATIO = 10
_PADDING = bytes(8)
_VOCABULARY_BATCH_BYTES = 1 << 18


def extract_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words without ASCII punctuation, for training and compression."""
    return Words.split(pc.utf8_lower(texts), ALPHANUMERIC)


def build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a dictionary compressor for short windows, with minimal frame overhead."""
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY,
        window_log=17,
        hash_log=14,
        chain_log=14,
        search_log=6,
        min_match=_MIN_MATCH,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


class DictionaryTrainer:
    """Indexes a sample of texts once, so dictionaries can be trained on any subset of it."""

    def __init__(self, texts: pa.Array, is_toxic: np.ndarray):
        summaries = [_summarize(texts[batch]) for batch in slices(texts)] or [
            _summarize(texts)
        ]
        word_lists, min_hashes = zip(*summaries)
        word_lists = pa.concat_arrays(word_lists)
        encoded = word_lists.flatten().dictionary_encode()
        self._words = encoded.indices.to_numpy()
        self._vocabulary = encoded.dictionary
        self._bounds = word_lists.offsets.to_numpy()
        self._is_toxic = is_toxic
        self._is_original = ~pd.Index(np.concatenate(min_hashes)).duplicated()

        # Only fragments that occur in a toxic text can affect the result.
        toxic_words = self._vocabulary.filter(self._used_in(is_toxic))
        fragment_index = pd.Index(pd.unique(_fragments(toxic_words)[1]))
        pairs = [np.empty((2, 0), np.int32)]
        for batch in slices(self._vocabulary, _VOCABULARY_BATCH_BYTES):
            word_ids, keys = _fragments(self._vocabulary[batch])
            batch_pairs = np.stack(
                [batch.start + word_ids, fragment_index.get_indexer(keys)]
            ).astype(np.int32)
            pairs.append(batch_pairs[:, batch_pairs[1] >= 0])
        self._fragment_words, self._fragments = np.hstack(pairs)

    def train(self, text_mask: np.ndarray) -> tuple[bytes, bytes]:
        """Return the (non-toxic, toxic) dictionary contents for the texts in ``text_mask``."""
        toxic_mask = text_mask & self._is_original & self._is_toxic
        nontoxic_mask = text_mask & self._is_original & ~self._is_toxic
        toxic_counts = self._document_counts(
            toxic_mask, np.ones(len(self._fragments), bool)
        )
        is_frequent = toxic_counts >= _MIN_DOCUMENTS
        nontoxic_counts = self._document_counts(
            nontoxic_mask, is_frequent[self._fragments]
        )
        fragment_scores = np.zeros(len(toxic_counts))
        fragment_scores[is_frequent] = _g_statistic(
            toxic_counts[is_frequent],
            toxic_mask.sum(),
            nontoxic_counts[is_frequent],
            nontoxic_mask.sum(),
        )

        word_scores = np.zeros(len(self._vocabulary))
        np.maximum.at(
            word_scores, self._fragment_words, fragment_scores[self._fragments]
        )
        toxic_ids = np.flatnonzero((word_scores > 0) & self._used_in(toxic_mask))
        toxic_segments = _truncate_to_dictionary_size(
            self._padded(toxic_ids[np.argsort(-word_scores[toxic_ids], kind="stable")])
        )

        is_shared = np.isin(
            self._fragments, self._fragments[np.isin(self._fragment_words, toxic_ids)]
        )
        similar_ids = np.unique(self._fragment_words[is_shared])
        similar_ids = similar_ids[
            (word_scores[similar_ids] == 0) & self._used_in(nontoxic_mask)[similar_ids]
        ]
        substrings = set(_matchable_substrings(toxic_segments)).intersection(
            _matchable_substrings(self._padded(similar_ids))
        )
        maximal_substrings = (
            substrings - {s[1:] for s in substrings} - {s[:-1] for s in substrings}
        )
        nontoxic_segments = _truncate_to_dictionary_size(
            sorted(maximal_substrings, key=lambda s: (-len(s), s))
        )
        return _content(nontoxic_segments), _content(toxic_segments)

    def _document_counts(
        self, text_mask: np.ndarray, occurrence_mask: np.ndarray
    ) -> np.ndarray:
        """Return each fragment's document frequency over the selected texts and occurrences."""
        fragments = self._fragments[occurrence_mask]
        sizes = np.bincount(
            self._fragment_words[occurrence_mask], minlength=len(self._vocabulary)
        )
        starts = lengths_to_offsets(sizes)
        counts = np.zeros(self._fragments.max(initial=0) + 1, np.int64)
        for row in np.flatnonzero(text_mask):
            word_ids = self._words[self._bounds[row] : self._bounds[row + 1]]
            counts[fragments[concat_ranges(starts[word_ids], sizes[word_ids])]] += 1
        return counts

    def _used_in(self, text_mask: np.ndarray) -> np.ndarray:
        word_ids = self._words[np.repeat(text_mask, np.diff(self._bounds))]
        return np.bincount(word_ids, minlength=len(self._vocabulary)) > 0

    def _padded(self, word_ids: np.ndarray) -> list[bytes]:
        return [b" " + word for word in self._vocabulary.take(word_ids).to_pylist()]


def _summarize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return each text's distinct words and its MinHash, which near-duplicates usually share."""
    words = extract_normalized_words(texts)
    word_ids, vocabulary = words.encoded()
    hashes_by_text = np.split(hash_binary_values(vocabulary)[word_ids], words.rows[1:])[
        :-1
    ]
    min_hashes = np.array(
        [window_hashes(hashes, min(len(hashes), 5)).min() for hashes in hashes_by_text],
        np.uint64,
    )
    rows, word_ids = distinct_pairs(offsets_to_row_indices(words.rows), word_ids)
    return (
        to_list_array(
            vocabulary.take(word_ids), rows.searchsorted(np.arange(len(texts) + 1))
        ),
        min_hashes,
    )


def _fragments(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word ids and fragment keys (whole words and byte n-grams), sorted by word id."""
    data, offsets = to_byte_buffers(vocabulary)
    data = np.pad(np.insert(data, offsets[:-1], SPACE), (0, 8))
    offsets = offsets + np.arange(len(offsets))
    packed = np.ndarray(offsets[-1], "<u8", data, strides=1)
    word_ids = [np.arange(len(vocabulary), dtype=np.int32)]
    keys = [hash_binary_values(vocabulary)]
    for width in _FRAGMENT_BYTES:
        word_ids.append(
            np.repeat(word_ids[0], np.maximum(np.diff(offsets) - width + 1, 0))
        )
        keys.append(packed[window_starts(offsets, width)] & np.uint64(256**width - 1))
    order = np.argsort(np.concatenate(word_ids), kind="stable")
    return np.concatenate(word_ids)[order], np.concatenate(keys)[order]


def _g_statistic(
    toxic_counts: np.ndarray, n_toxic: int, nontoxic_counts: np.ndarray, n_nontoxic: int
) -> np.ndarray:
    """Return the G statistic for fragments significantly more frequent in toxic texts, else 0."""
    total = n_toxic + n_nontoxic
    observed = np.array(
        [
            [toxic_counts, n_toxic - toxic_counts],
            [nontoxic_counts, n_nontoxic - nontoxic_counts],
        ]
    )
    expected = (
        observed.sum(axis=0, keepdims=True)
        * observed.sum(axis=1, keepdims=True)
        / max(total, 1)
    )
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    statistic = 2 * (observed * np.log(ratios)).sum(axis=(0, 1))
    is_overrepresented = (
        toxic_counts * n_nontoxic >= _MIN_ODDS_RATIO * nontoxic_counts * n_toxic
    )
    return np.where(
        is_overrepresented & (statistic >= 2 * np.log(max(total, 2))), statistic, 0
    )


def _matchable_substrings(segments: Iterable[bytes]) -> Iterable[bytes]:
    """Yield every substring between the minimum match length and 32 bytes long."""
    for segment in segments:
        for start in range(len(segment)):
            for end in range(start + _MIN_MATCH, min(start + 32, len(segment)) + 1):
                yield segment[start:end]


def _truncate_to_dictionary_size(segments: list[bytes]) -> list[bytes]:
    ends = np.cumsum([len(segment) + 1 for segment in segments])
    return segments[
        : np.searchsorted(ends, MAX_DICTIONARY_BYTES - 2 * len(_PADDING), "right")
    ]


def _content(segments: list[bytes]) -> bytes:
    """Build the dictionary content with the best segments last, where matches are cheapest."""
    return _PADDING + b"\0".join(reversed(segments)) + _PADDING
