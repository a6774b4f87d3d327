"""Tests for Wu-Manber multi-pattern search and benchmark decontamination."""

import numpy as np
import pytest

from rotorline.llm.corpus import Corpus
from rotorline.llm.decontamination import drop_contaminated, find_contamination
from rotorline.llm.wu_manber import WuManber
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import corpora, plain


@pytest.mark.parametrize(
    ("width", "alphabet"), [(1, 9), (2, 5), (3, 4), (4, 3), (10, 2), (10, 99)]
)
def test_finds_all_matches_across_lanes(width, alphabet):
    rng = np.random.default_rng(width)
    words = rng.integers(0, alphabet, 3000, np.int32)
    patterns = np.unique(
        words[rng.integers(0, 2990, 60)[:, None] + np.arange(width)], axis=0
    )
    words[rng.integers(0, 3000, 50)] = -1
    pattern_ids = {tuple(pattern): i for i, pattern in enumerate(patterns.tolist())}
    windows = enumerate(plain.windows(words.tolist(), width))
    expected = [
        (pos, pattern_ids[window]) for pos, window in windows if window in pattern_ids
    ]
    assert expected and sorted(zip(*WuManber(patterns).find(words))) == expected


def test_shifts_skip_most_positions(monkeypatch):
    rng = np.random.default_rng(1)
    matcher = WuManber(rng.integers(0, 5000, (500, 10)))
    visited = []
    hash_fn = matcher._block_hashes
    monkeypatch.setattr(
        matcher, "_block_hashes", lambda w, e: visited.extend(e) or hash_fn(w, e)
    )
    matcher.find(rng.integers(0, 5000, 100_000))
    assert len(visited) < 20_000


def test_sharded_benchmark_matches_unsharded_result(spark, odd_corpus):
    corpus = Corpus(spark, odd_corpus)
    docs = corpora.with_conflicting_columns(corpus.documents(), "item_ids")
    sharded = find_contamination(docs, corpus.benchmark(), shard_bytes=200)
    assert_same_rows(sharded, find_contamination(docs, corpus.benchmark()))
    corpora.assert_conflicting_columns_preserved(sharded)


def test_decontamination_respects_document_boundaries_without_shuffle(spark):
    rows = [
        (1, "it is forty"),
        (2, "two more"),
        (3, "Forty-TWO"),
        (None, None),
        (1, "it is forty"),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.create_df(spark, rows).coalesce(1), "hit_words"
    )
    benchmark = corpora.create_df(spark, [(7, "forty two")], "benchmark")
    decontaminated = drop_contaminated(docs, benchmark)
    assert_same_rows(decontaminated, docs.filter("doc_id IS DISTINCT FROM 3"))
    assert "Exchange" not in get_physical_plan(decontaminated)
    hits = (
        find_contamination(docs, benchmark)
        .filter("doc_id = 3")
        .select("hit_words", "item_ids")
    )
    assert collect_rows(hits) == [([0, 1], ["7"])]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
