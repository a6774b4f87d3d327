"""Tokenizes batches of texts into words without allocating a Python object per word."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rotorline.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    hash_binary_values,
    lengths_to_offsets,
)

SPACE = 0x20

# Intermediate arrays are tens of times larger than the input, so batches are sliced to this size.
SLICE_BYTES = 1 << 20


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table marking which of the 256 byte values match ``pattern``."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


# Word byte classes: everything except ASCII whitespace, or ASCII alphanumerics plus non-ASCII bytes.
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``max_bytes``, or a single oversized text."""
    _, offsets = to_byte_buffers(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_udf(
    kernel: Callable[..., pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that runs ``kernel`` on bounded slices. Its first column must be text."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = slices(columns[0], max_bytes)
        return pa.concat_arrays(
            [kernel(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    apply.__name__ = getattr(kernel, "func", kernel).__name__.strip("_")
    return F.arrow_udf(apply, return_type)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed across the whole batch.

    ``spaced`` holds every word followed by one space, and ``offsets`` gives each word's start in
    that buffer. Text ``i`` spans word indices ``rows[i]`` to ``rows[i + 1]`` (exclusive).
    ``origins`` gives each word's byte offset in the original batch.
    """

    spaced: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    origins: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> "Words":
        """Tokenize ``texts``, treating each maximal run of ``word_bytes`` as a word."""
        data, text_offsets = to_byte_buffers(texts)
        data = np.insert(data, text_offsets[1:], SPACE)
        word_mask = word_bytes.take(data)
        bounds = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts, ends = bounds[::2], bounds[1::2]
        data[ends], word_mask[ends] = SPACE, True
        rows = np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
        origins = starts - np.repeat(np.arange(len(texts)), np.diff(rows))
        return cls(
            data[word_mask], lengths_to_offsets(ends - starts + 1), rows, origins
        )

    def __len__(self) -> int:
        return len(self.origins)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.rows)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, trailing space included, and return (indices, vocabulary)."""
        encoded = to_binary_array(self.spaced, self.offsets).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        word_ids, vocabulary = self.encoded()
        return hash_binary_values(vocabulary)[word_ids]

    def by_text(self) -> pa.Array:
        """Return the concatenated words of each text, with a space after every word."""
        return to_binary_array(self.spaced, self.offsets[self.rows])

    def phrase(self, start: int, stop: int) -> bytes:
        """Return the words from ``start`` to ``stop`` (exclusive), joined by single spaces."""
        return self.spaced[self.offsets[start] : self.offsets[stop]].tobytes()[:-1]
