"""Simple-8b (Anh and Moffat, 2010): unsigned integers packed into 64-bit words.

The top 4 bits of a word are a selector giving the count and bit width of the values in its 60-bit
payload, packed from the least significant bit. Selector 0 is an escape for values wider than 60
bits: its word holds the top 4 bits of the value and the next word holds the rest. Words never
cross block boundaries, so each block can be decoded independently.
"""

import numpy as np

from rotorline.llm.arrays import lengths_to_offsets

BLOCK_VALUES = 1024

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)

_PAYLOAD_BITS = 60
_ESCAPE, _SINGLE, _BEYOND_BLOCK = 0, 15, 16
_SELECTOR_BY_BITS = (
    np.searchsorted(WIDTHS, np.arange(66)).clip(1, _SINGLE).astype(np.uint8)
)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the packed words and the word offset of each block."""
    selectors = _choose_selectors(values)
    value_offsets = lengths_to_offsets(COUNTS[selectors])[:-1]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for word_indices, shifts, mask in _group_by_selector(selectors):
        starts = value_offsets[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot, shift in enumerate(shifts):
            payload |= (values[slot:].take(starts) & mask) << shift
        words[word_indices] |= payload

    single_indices = np.flatnonzero(selectors == _SINGLE)
    high_bits = values[value_offsets[single_indices]].astype(np.uint64) >> _PAYLOAD_BITS
    escape_indices = single_indices[high_bits > 0]
    block_starts = np.searchsorted(
        value_offsets, np.arange(0, len(values), BLOCK_VALUES)
    )
    block_starts += np.searchsorted(escape_indices, block_starts)
    return np.insert(words, escape_indices, high_bits[high_bits > 0]), block_starts


def decode(words: np.ndarray) -> np.ndarray:
    """Decode a sequence of complete blocks."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    value_offsets = lengths_to_offsets(COUNTS[selectors])
    values = np.empty(value_offsets[-1], np.uint64)
    for word_indices, shifts, mask in _group_by_selector(selectors):
        starts = value_offsets[word_indices]
        payload = words[word_indices]
        for slot, shift in enumerate(shifts):
            values[slot:][starts] = (payload >> shift) & mask
    escape_indices = np.flatnonzero(selectors == _ESCAPE)
    values[value_offsets[escape_indices]] |= words[escape_indices] << _PAYLOAD_BITS
    return values


def _group_by_selector(selectors: np.ndarray):
    """Yield the word indices, bit shifts and value mask for each selector in use."""
    for selector in np.flatnonzero(np.bincount(selectors)):
        width = WIDTHS[selector]
        shifts = np.arange(COUNTS[selector], dtype=np.uint64) * width
        yield np.flatnonzero(selectors == selector), shifts, (
            np.uint64(1) << width
        ) - np.uint64(1)


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """Greedily choose each word's selector to pack as many values as possible."""
    block_starts = np.arange(0, len(values), BLOCK_VALUES)
    min_selectors = _SELECTOR_BY_BITS.take(np.frexp(values)[1])
    min_selectors = np.insert(
        min_selectors,
        np.minimum(block_starts + BLOCK_VALUES, len(values)),
        _BEYOND_BLOCK,
    )

    # Use sliding-window maxima to find the best selector for a word starting at each position.
    best_selectors = np.full(len(min_selectors), _SINGLE, np.uint8)
    window_max = min_selectors
    for selector in range(_SINGLE - 1, _ESCAPE, -1):
        step = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(window_max[:-step], window_max[step:])
        best_selectors[: len(window_max)] -= window_max <= selector

    # Each word starts where the previous one ended, so iterate over words and vectorize over blocks.
    is_word_start = np.zeros(len(min_selectors), bool)
    cursors = block_starts + np.arange(len(block_starts))
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[best_selectors[cursors]]
        cursors = cursors[min_selectors[cursors] != _BEYOND_BLOCK]
    return best_selectors[np.flatnonzero(is_word_start)]
