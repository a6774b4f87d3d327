"""Tests for relative Lempel-Ziv parsing and substring deduplication against earlier documents."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rotorline.llm import relative_lz, window_index
from rotorline.llm.relative_lz import duplicate_spans
from rotorline.llm.substrings import drop_repeated_passages
from tests.comparing import assert_same_rows, collect_records
from tests.llm import corpora, plain
from tests.llm.corpora import generate_text

sequences = st.lists(st.integers(0, 2), max_size=30)


def find_duplicate_spans(target, blocks, width):
    return duplicate_spans(
        np.array(target, int), [np.array(b, int) for b in blocks], width
    )


@given(sequences, st.lists(sequences, min_size=1, max_size=3), st.integers(1, 4))
def test_duplicate_spans_cover_exactly_the_shared_windows(target, blocks, width):
    ref_windows = {window for block in blocks for window in plain.windows(block, width)}
    starts = [
        i
        for i, window in enumerate(plain.windows(target, width))
        if window in ref_windows
    ]
    covered = [
        pos
        for span in find_duplicate_spans(target, blocks, width)
        for pos in range(*span)
    ]
    assert covered == sorted(
        {start + offset for start in starts for offset in range(width)}
    )


def test_finds_duplicate_split_by_greedy_parse():
    assert find_duplicate_spans(
        [1, 2, 3, 4, 5, 6, 7], [[1, 2, 3, 4], [3, 4, 5, 6]], 4
    ) == [(0, 6)]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(relative_lz, "scramble", np.zeros_like)
    assert find_duplicate_spans([9, 1, 2, 3, 8, 7], [[1, 2, 3, 4, 5]], 3) == [(1, 4)]


@pytest.mark.parametrize(
    "tiny",
    [(), ("_TEXT_BYTES_PER_FOLD", "_PARCEL_BYTES_PER_FOLD"), ("_MAX_DIRECT_BUCKETS",)],
    ids=["as usual", "in many folds", "by way of depots"],
)
def test_substring_dedup_matches_brute_force_with_small_blocks(
    spark, monkeypatch, tiny
):
    for limit_name in tiny:
        monkeypatch.setattr(window_index, limit_name, 50)
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(150)]
    rows = [
        (rng.choice([None, *range(90)]), text, str(i)) for i, text in enumerate(texts)
    ]
    result = drop_repeated_passages(
        corpora.create_df(spark, rows).repartition(5), 6, block_words=4
    )
    removed = {
        row["source"]: {
            pos for span in row["duplicate_spans"] for pos in range(*span.values())
        }
        for row in collect_records(result)
    }
    assert removed == {
        row[2]: positions
        for row, positions in zip(rows, plain.find_duplicate_word_positions(rows, 6))
    }


def test_removing_passage_preserves_surrounding_text(spark):
    passage = generate_text(1, 700)
    rows = [(2, f" Dear\tall,\n{passage}\nbye  now\n"), *[(1, passage)] * 2, (3, None)]
    result = drop_repeated_passages(
        corpora.with_conflicting_columns(corpora.create_df(spark, rows), "n_words")
    )
    expected = [(2, " Dear\tall,\nbye  now\n", 700), *[(1, passage, 0)] * 2, (3, "", 0)]
    assert_same_rows(result.select("doc_id", "text", "n_removed"), expected)
    corpora.assert_conflicting_columns_preserved(result)
