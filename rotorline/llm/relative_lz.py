"""Relative Lempel-Ziv parsing of one sequence of word ids against reference blocks."""

from collections.abc import Iterator, Sequence

import numpy as np

from rotorline.llm.arrays import scramble

_BLOCK_END = -1
_STRIDE = 128
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive words."""
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def duplicate_spans(
    target: np.ndarray, blocks: Sequence[np.ndarray], min_words: int
) -> list[tuple[int, int]]:
    """Return the maximal spans covered by ``min_words``-word windows that also occur in a block."""
    spans: list[tuple[int, int]] = []
    for start, end in _find_long_factors(target, blocks, min_words):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    return spans


def _find_long_factors(
    target: np.ndarray, blocks: Sequence[np.ndarray], min_words: int
) -> Iterator[tuple[int, int]]:
    """Parse greedily, yielding the longest match in any block and resuming at its end.

    Words that do not start a long match are literals and are skipped. A greedy parse can split
    a repeat into two parts that are too short, so windows spanning each boundary are also checked.
    """
    reference = np.concatenate([np.append(block, _BLOCK_END) for block in blocks])
    reference_hashes, target_hashes = (
        window_hashes(scramble(words.astype(np.uint64)), min_words)
        for words in (reference, target)
    )
    order = np.argsort(reference_hashes)
    low, high = (
        np.searchsorted(reference_hashes[order], target_hashes, side)
        for side in ("left", "right")
    )
    seeds = np.flatnonzero(high > low)

    def longest_match(start: int) -> int:
        return _longest_match_length(
            target[start:], reference, order[low[start] : high[start]]
        )

    position = 0
    while (seed_index := np.searchsorted(seeds, position)) < len(seeds):
        start = int(seeds[seed_index])
        length = longest_match(start)
        if length < min_words:
            position = start + 1
            continue
        position = start + length
        yield start, position
        first, last = np.searchsorted(seeds, [position - min_words + 1, position])
        for boundary_seed in reversed(seeds[first:last].tolist()):
            if longest_match(boundary_seed) >= min_words:
                yield boundary_seed, boundary_seed + min_words
                break


def _longest_match_length(
    suffix: np.ndarray, reference: np.ndarray, starts: np.ndarray
) -> int:
    """Return the longest common prefix length of ``suffix`` and ``reference`` over ``starts``."""
    length = 0
    while True:
        chunk = suffix[length : length + _STRIDE]
        reference_chunks = reference.take(
            starts[:, None] + length + np.arange(len(chunk)), mode="clip"
        )
        match_lengths = np.logical_and.accumulate(
            reference_chunks == chunk, axis=1
        ).sum(axis=1)
        length += int(match_lengths.max())
        starts = starts[match_lengths == _STRIDE]
        if not len(starts):
            return length
