"""Tests for source mixing: scheduling, block packing and document sampling."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from rotorline.llm.mixing import mix_sources, schedule_blocks
from tests.comparing import assert_same_rows, collect_records, collect_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text


def test_every_schedule_prefix_approximates_source_weights(spark):
    quotas = [70_000, 1, 0, 20_000, 9_999]
    sources = spark.createDataFrame(enumerate(quotas), "source_no long, quota long")
    schedule = schedule_blocks(sources, block_words=1).toArrow().sort_by("slot")
    assert len(schedule["slot"].unique()) == sum(quotas)
    for source_no, quota in enumerate(quotas):
        source_mask = schedule["source_no"].to_numpy() == source_no
        assert schedule["block_no"].to_numpy()[source_mask].tolist() == list(
            range(quota)
        )
        expected_counts = np.arange(1, len(source_mask) + 1) * quota / sum(quotas)
        assert np.abs(np.cumsum(source_mask) - expected_counts).max() < 8


def test_blocks_are_full_and_depend_on_seed_but_not_partitioning(spark):
    docs = corpora.create_df(
        spark, ((i, generate_text(i, i % 70), "ab"[i % 5 > 0]) for i in range(150))
    )
    columns = ["slot", "place", "source", "doc_id", "first_word", "n_words"]
    baseline, repartitioned, reseeded = (
        mix_sources(df, F.lit(1), block_words=32, seed=seed)
        .pieces.select(*columns)
        .toArrow()
        for df, seed in ((docs, 0), (docs.repartition(3), 0), (docs, 1))
    )
    assert (
        collect_rows(baseline) == collect_rows(repartitioned) != collect_rows(reseeded)
    )

    word_counts = Counter()
    block_sizes = defaultdict(list)
    for segment in baseline.sort_by(
        [("slot", "ascending"), ("place", "ascending")]
    ).to_pylist():
        assert segment["place"] == word_counts[segment["slot"], segment["source"]]
        assert segment["first_word"] + segment["n_words"] <= segment["doc_id"] % 70
        word_counts[segment["slot"], segment["source"]] += segment["n_words"]
    for (_, source), size in word_counts.items():
        block_sizes[source].append(size)
    assert block_sizes["a"] == block_sizes["b"] and set(block_sizes["a"][:-1]) == {32}


def test_returns_whole_documents_once_per_epoch(spark):
    duplicate = (1, generate_text(1, 10), None)
    rows = [
        duplicate,
        duplicate,
        (2, None, None),
        (3, generate_text(3, 10), "unwanted"),
    ]
    rows += [(None, generate_text(seed, 10), "large") for seed in range(10, 27)]
    docs = corpora.with_conflicting_columns(corpora.create_df(spark, rows), "slot")
    mix = mix_sources(
        docs, F.expr("CASE source WHEN 'unwanted' THEN NULL ELSE 1 END"), share=0.98
    )
    targets = {row["source"]: row["target"] for row in collect_records(mix.usage())}
    assert targets == {None: 60, "large": 136, "unwanted": 0}

    mixed = mix.documents(docs, with_places=True)
    assert_same_rows(mixed.groupBy("source").count(), [(None, 6), ("large", 14)])
    assert set(collect_rows(mixed.select("doc_id", "text", "source"))) <= set(rows)
    corpora.assert_conflicting_columns_preserved(mixed)


def test_distributes_duplicate_rows_across_blocks(spark):
    rows = [(None, "twin", "web")] * 200 + [
        (doc_id, "other", "web") for doc_id in range(200)
    ]
    segments = mix_sources(
        corpora.create_df(spark, rows), F.lit(1), block_words=100
    ).pieces
    blocks = collect_rows(segments.groupBy("slot").agg(F.count("doc_id"), F.count("*")))
    assert len(blocks) == 4 and all(
        30 < n_ids < 70 and size == 100 for _, n_ids, size in blocks
    )
