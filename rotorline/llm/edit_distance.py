"""Levenshtein similarity that scales to very long lines.

Bit vectors use the standard notation for Myers' algorithm: ``vp``/``vn`` and ``hp``/``hn`` mark
positive/negative vertical and horizontal deltas, and ``d0`` marks zero diagonal deltas.
"""

from functools import reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rotorline.llm.arrays import lengths_to_offsets

# Pairs are compared in vectorized batches, except for the few longest, which would be stragglers.
_COLUMNS_PER_UNBATCHED_PAIR = 10
_MIN_PAIRS = 16
_PAIRS_PER_BATCH = 4096
_COLUMNS_PER_BATCH = 1 << 20

_STRIP_HEIGHT = 64
_STEPS_PER_BATCH = 16
_DIGIT_BITS = 7

# At this many allowed edits or more, anchor matching is far cheaper than computing the full band.
_WIDE_BAND = 128
_ANCHOR_LENGTH = 8
_ANCHOR_SEARCH_RANGE = 40


def are_similar(first: str, second: str, min_similarity: float) -> bool:
    """Return whether ``1 - edit distance / longer length`` is at least ``min_similarity``."""
    max_edits = int((1 - min_similarity) * max(len(first), len(second)) + 1e-9)
    if abs(len(first) - len(second)) > max_edits:
        return False
    for _ in ("start", "end"):
        prefix_len = _common_prefix_length(first, second)
        first = first[prefix_len:][::-1]
        second = second[prefix_len:][::-1]
    max_len = max(len(first), len(second))
    return max_len <= max_edits or edit_distance(first, second, max_edits) <= max_edits


def allowed_edits(lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the maximum edit distance for similar texts, given the longer text's length."""
    return ((1 - min_similarity) * lengths + 1e-9).astype(np.int64)


def are_similar_batch(
    pairs: list[tuple[str, str]], min_similarity: float
) -> np.ndarray:
    """Evaluate ``are_similar`` for many pairs, much faster than calling it once per pair."""
    text_to_index: dict[str, int] = {}
    indices = [
        text_to_index.setdefault(text, len(text_to_index))
        for pair in pairs
        for text in pair
    ]
    return similar_among(
        list(text_to_index),
        np.array(indices, np.int64).reshape(-1, 2).T,
        min_similarity,
    )


def similar_among(
    texts: list[str], pairs: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Evaluate ``are_similar`` for ``pairs``, a (2, n) array of indices into ``texts``."""
    texts, pairs, lengths = _select_paired_texts(texts, pairs)
    pairs = np.where(np.less_equal(*lengths[pairs]), pairs, pairs[::-1])
    min_len, max_len = lengths[pairs]
    max_edits = allowed_edits(max_len, min_similarity)
    len_diff = max_len - min_len
    batches = np.array_split(pairs, 1 + len(len_diff) // _PAIRS_PER_BATCH, axis=1)
    prefix_len, suffix_len = np.hstack(
        [_common_affix_lengths(texts, batch) for batch in batches]
    )
    similar = np.equal(*pairs) | (max_len - prefix_len - suffix_len <= max_edits)
    radius = (max_edits - len_diff) // 2

    wide_band = np.flatnonzero(
        ~similar & (len_diff <= max_edits) & (max_edits >= _WIDE_BAND)
    )
    candidates = zip(
        *pairs[:, wide_band].tolist(),
        prefix_len[wide_band].tolist(),
        max_edits[wide_band].tolist(),
    )
    similar[wide_band] = [
        _are_similar_by_anchors(texts[a][pos:], texts[b][pos:], n)
        for a, b, pos, n in candidates
    ]

    pending = np.flatnonzero(~similar & (len_diff <= max_edits))
    widths = _STRIP_HEIGHT + len_diff + 2 * radius
    pending = pending[np.argsort(-widths[pending])]
    n_unbatched = np.count_nonzero(
        np.arange(len(pending)) < widths[pending] // _COLUMNS_PER_UNBATCHED_PAIR
    )
    unbatched, pending = np.split(pending, [n_unbatched])
    similar[unbatched] = [
        are_similar(texts[a], texts[b], min_similarity)
        for a, b in pairs[:, unbatched].T
    ]
    while len(pending):
        batch_size = np.clip(
            _COLUMNS_PER_BATCH // widths[pending[0]], _MIN_PAIRS, _PAIRS_PER_BATCH
        )
        batch, pending = np.split(pending, [batch_size])
        band_args = (
            values[batch] for values in (prefix_len, suffix_len, max_edits, radius)
        )
        similar[batch] = _within_banded_distance(texts, pairs[:, batch], *band_args)
    return similar


def edit_distance(first: str, second: str, limit: int | None = None) -> int:
    """Compute the Levenshtein distance using Myers' bit-vector algorithm (1999).

    If the distance exceeds ``limit``, the result does too, but may only be a lower bound.
    """
    char_masks: dict[str, int] = {}
    for pos, character in enumerate(first):
        char_masks[character] = char_masks.get(character, 0) | 1 << pos
    column_mask = (1 << len(first)) - 1
    vp, vn = column_mask, 0
    for start in range(0, len(second), _STRIP_HEIGHT):
        # Early exit is safe: the distance never decreases along the diagonal of the final cell.
        if limit is not None and (row := start + len(first) - len(second)) > 0:
            prefix_mask = (1 << row) - 1
            if (
                lower_bound := start
                + (vp & prefix_mask).bit_count()
                - (vn & prefix_mask).bit_count()
            ) > limit:
                return lower_bound
        for character in second[start : start + _STRIP_HEIGHT]:
            matches = char_masks.get(character, 0)
            d0 = (((matches & vp) + vp) ^ vp) | matches | vn
            hp = (vn | column_mask ^ (d0 | vp)) << 1 | 1
            hn = (vp & d0) << 1
            vp = (hn | column_mask ^ (d0 | hp)) & column_mask
            vn = hp & d0 & column_mask
    return len(second) + vp.bit_count() - vn.bit_count()


def _select_paired_texts(
    texts: list[str], pairs: np.ndarray
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the texts referenced by ``pairs``, the reindexed pairs and the text lengths."""
    unique_indices, inverse = np.unique(pairs, return_inverse=True)
    texts = [texts[i] for i in unique_indices.tolist()]
    return (
        texts,
        inverse.reshape(2, -1),
        np.fromiter(map(len, texts), np.int64, len(texts)),
    )


def _common_affix_lengths(
    texts: list[str], pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lengths of each pair's common prefix and non-overlapping common suffix."""
    texts, pairs, lengths = _select_paired_texts(texts, pairs)
    padding = " " * _STRIP_HEIGHT
    codes = np.frombuffer(
        "".join([padding, *texts, padding]).encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets(lengths) + _STRIP_HEIGHT
    min_len = lengths[pairs].min(0)
    prefix_len = _matching_run_lengths(codes, offsets[pairs], min_len)
    return prefix_len, _matching_run_lengths(
        codes[::-1], len(codes) - offsets[pairs + 1], min_len - prefix_len
    )


def _matching_run_lengths(
    codes: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the length of the matching run at each pair of ``starts``, up to ``max_lengths``."""
    windows = sliding_window_view(codes, _STRIP_HEIGHT)
    run_lengths = np.zeros_like(max_lengths)
    active = np.flatnonzero(np.not_equal(*starts))
    while len(active):
        mismatches = np.not_equal(*windows[starts[:, active] + run_lengths[active]])
        has_mismatch = mismatches.any(1)
        run_lengths[active] += np.where(
            has_mismatch, mismatches.argmax(1), _STRIP_HEIGHT
        )
        active = active[~has_mismatch & (run_lengths[active] < max_lengths[active])]
    return np.minimum(run_lengths, max_lengths)


def _are_similar_by_anchors(first: str, second: str, edit_budget: int) -> bool:
    """Return whether the gaps between anchors can be rewritten within ``edit_budget``.

    Anchors are substrings of ``first`` that occur in the same order in the longer ``second``.
    This confirms most near-duplicates in one pass; a False result is inconclusive.
    """
    first_pos = second_pos = 0
    len_diff = len(second) - len(first)
    for start in range(0, len(first) - _ANCHOR_LENGTH + 1, _ANCHOR_LENGTH):
        gap = start - first_pos
        if gap > edit_budget:
            return False
        stop = second_pos + gap + abs(len_diff) + _ANCHOR_SEARCH_RANGE
        if (
            match_pos := second.find(
                first[start : start + _ANCHOR_LENGTH], second_pos, stop
            )
        ) >= 0:
            if gap or match_pos > second_pos:
                edit_budget = edit_budget - max(gap, match_pos - second_pos)
                len_diff = len_diff + gap - (match_pos - second_pos)
                if abs(len_diff) > edit_budget:
                    return False
            first_pos = start + _ANCHOR_LENGTH
            second_pos = match_pos + _ANCHOR_LENGTH
    return max(len(first) - first_pos, len(second) - second_pos) <= edit_budget


def _within_banded_distance(
    texts: list[str],
    pairs: np.ndarray,
    prefix_len: np.ndarray,
    suffix_len: np.ndarray,
    max_edits: np.ndarray,
    radius: np.ndarray,
) -> np.ndarray:
    """Return whether each pair is within ``max_edits``, in a band padded by ``radius`` diagonals.

    Ukkonen's band (1985) is processed in 64-character strips of the first, shorter text, and a
    pair is pruned once it exceeds ``max_edits``. Pairs must be sorted by descending band width.
    ``hp`` and ``hn`` hold the deltas along a strip's edge, starting from ``corner_dist``.
    The common suffix and full strips of the common prefix need no edits and are skipped.
    """
    texts, (first_ids, second_ids), lengths = _select_paired_texts(texts, pairs)
    strip_offsets = lengths_to_offsets(-(-lengths // _STRIP_HEIGHT))
    masks = _build_character_masks(texts, np.diff(strip_offsets))

    n_skipped = prefix_len // _STRIP_HEIGHT
    len_diff = lengths[second_ids] - lengths[first_ids]
    remaining = lengths[first_ids] - _STRIP_HEIGHT * n_skipped - suffix_len
    strip = strip_offsets[first_ids] + n_skipped
    column = _STRIP_HEIGHT * (strip_offsets[second_ids] + n_skipped) - radius
    steps = np.arange(_STRIP_HEIGHT + len_diff[0] + 2 * radius[0], dtype=np.int32)[
        :, None
    ]
    hp, hn, corner_dist = steps >= radius, steps < radius, radius
    within_limit = np.zeros(len(remaining), bool)
    active = np.arange(len(remaining))
    while len(active):
        height = np.minimum(remaining, _STRIP_HEIGHT)
        widths = _STRIP_HEIGHT + len_diff + 2 * radius
        hp, hn = _advance_strip(masks, strip, column, height, widths, hp, hn)
        deltas = hp.view(np.int8) - hn.view(np.int8)
        target_step = (height + radius + len_diff).astype(np.int32)
        deltas_to_target = deltas[: target_step.max()] * (
            steps[: target_step.max()] < target_step
        )
        is_feasible = (
            corner_dist + height + deltas_to_target.sum(0, np.int32) <= max_edits
        )
        within_limit[active[is_feasible & (remaining == height)]] = True

        unfinished = np.flatnonzero(is_feasible & (remaining > height))
        corner_dist = (
            corner_dist + _STRIP_HEIGHT + deltas[:_STRIP_HEIGHT].sum(0, np.int8)
        )
        state = (
            active,
            remaining - _STRIP_HEIGHT,
            strip + 1,
            column + _STRIP_HEIGHT,
            corner_dist,
            len_diff,
            radius,
            max_edits,
        )
        active, remaining, strip, column, corner_dist, len_diff, radius, max_edits = (
            values[unfinished] for values in state
        )
        hp, hn = (edge[_STRIP_HEIGHT:].take(unfinished, axis=1) for edge in (hp, hn))
    return within_limit


def _build_character_masks(
    texts: list[str], strip_counts: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Encode characters as ids and build a bitmask of their positions for each strip and id.

    For a large alphabet, ids are split into several digits, each with its own small table.
    """
    padded = "".join(map(str.ljust, texts, (_STRIP_HEIGHT * strip_counts).tolist()))
    codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    code_to_id = np.cumsum(np.bincount(codes) > 0, dtype=np.int32) - 1
    char_ids, masks = code_to_id.take(codes), []
    for shift in range(0, int(code_to_id[-1] | 1).bit_length(), _DIGIT_BITS):
        digits = (char_ids >> shift).astype(np.uint8) & (1 << _DIGIT_BITS) - 1
        table = np.zeros((strip_counts.sum(), int(digits.max()) + 1), np.uint64)
        row_offsets = np.arange(0, table.size, table.shape[1])
        for pos in range(_STRIP_HEIGHT):
            np.add.at(
                table.ravel(),
                row_offsets + digits[pos::_STRIP_HEIGHT],
                np.uint64(1 << pos),
            )
        masks.append((digits, table))
    return masks


def _advance_strip(
    masks: list[tuple[np.ndarray, np.ndarray]],
    strip: np.ndarray,
    column: np.ndarray,
    height: np.ndarray,
    widths: np.ndarray,
    top_hp: np.ndarray,
    top_hn: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a strip's bottom-edge deltas from its top-edge deltas.

    This is the ``edit_distance`` recurrence, vectorized over all pairs.
    """
    shape = (widths[0] + _STRIP_HEIGHT, len(strip))
    bottom_hp = np.ones(shape, bool)
    bottom_hn = np.zeros(shape, bool)
    vn = np.zeros(len(strip), np.uint64)
    vp = ~vn
    bottom_bit = 1 << (height - 1).astype(np.uint64)
    for start in range(0, widths[0], _STEPS_PER_BATCH):
        stop, n_active = min(start + _STEPS_PER_BATCH, widths[0]), np.count_nonzero(
            widths > start
        )
        batch = np.s_[start:stop, :n_active]
        vp = vp[:n_active]
        vn = vn[:n_active]
        # Columns outside a text's bounds do not affect its distance, so they can hold any value.
        positions = column[:n_active] + np.arange(start, stop)[:, None]
        digit_matches = (
            table.take(
                strip[:n_active] * table.shape[1] + digits.take(positions, mode="clip")
            )
            for digits, table in masks
        )
        hp_buffer = top_hp[batch].astype(np.uint64)
        hn_buffer = top_hn[batch].astype(np.uint64)
        for matches, hp_carry, hn_carry in zip(
            reduce(np.bitwise_and, digit_matches) | hn_buffer, hp_buffer, hn_buffer
        ):
            d0 = (((matches & vp) + vp) ^ vp) | matches | vn
            hp, hn = vn | ~(d0 | vp), vp & d0
            hp_shifted = hp + hp + hp_carry
            hn_shifted = hn + hn + hn_carry
            vp, vn, hp_carry[:], hn_carry[:] = (
                hn_shifted | ~(d0 | hp_shifted),
                hp_shifted & d0,
                hp,
                hn,
            )
        bottom_hp[batch], bottom_hn[batch] = (hp_buffer & bottom_bit[:n_active]) != 0, (
            hn_buffer & bottom_bit[:n_active]
        ) != 0
    return bottom_hp, bottom_hn


def _common_prefix_length(first: str, second: str) -> int:
    length = min(len(first), len(second))
    a, b = (
        np.frombuffer(text[:length].encode("utf-32-le"), np.uint32)
        for text in (first, second)
    )
    return int(np.argmax(np.append(a != b, True)))
