"""Tests for SimHash fingerprints, Hamming distance search and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rotorline.llm.arrays import lengths_to_offsets
from rotorline.llm.components import find_connected_components
from rotorline.llm.hamming import link_cells, majority_bits, assign_pigeonhole_cells
from rotorline.llm.near_duplicates import cluster_fingerprints, drop_near_duplicates
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import corpora, plain
from tests.llm.corpora import generate_text


def generate_fingerprint_cluster(
    seed: int, size: int, n_noisy_bits: int, max_flips: int
) -> list[int]:
    """Generate signed 64-bit fingerprints within `max_flips` bit flips of a random center."""
    rng = random.Random(seed)
    center = rng.getrandbits(64)
    noisy_bits = rng.sample(range(64), n_noisy_bits)
    bit_flips = (rng.sample(noisy_bits, rng.randint(0, max_flips)) for _ in range(size))
    return [(center ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips]


def expected_roots(nodes, edges) -> list[tuple]:
    components = plain.groups(nodes, edges)
    return [
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    ]


def test_majority_bits_requires_strict_majority():
    counts = [0, 1, 2, 255, 256, 0, 511, 1000, 0]
    hashes = np.random.default_rng(1).integers(
        0, 2**64, sum(counts), np.uint64
    ) | np.uint64(1)
    expected = [
        sum(1 << bit for bit in range(64) if 2 * (row >> bit & 1).sum() > len(row))
        for row in np.split(hashes, lengths_to_offsets(counts)[1:-1])
    ]
    assert (
        majority_bits(hashes, lengths_to_offsets(counts)).view(np.uint64).tolist()
        == expected
    )


@pytest.mark.parametrize(("max_distance", "max_cell"), [(3, 40), (1, 2048), (6, 2048)])
def test_multi_index_hashing_matches_brute_force_with_split_buckets(
    spark, max_distance, max_cell
):
    fingerprints = {
        fp for seed in range(80) for fp in generate_fingerprint_cluster(seed, 6, 64, 5)
    }
    fingerprints = sorted(
        fingerprints.union(generate_fingerprint_cluster(99, 500, 24, 5))
    )
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    clusters = cluster_fingerprints(df, max_distance, max_cell)
    assert_same_rows(
        clusters,
        expected_roots(
            fingerprints, plain.find_near_duplicate_pairs(fingerprints, max_distance)
        ),
    )


def test_dense_cluster_produces_spanning_forest_instead_of_all_pairs(spark):
    fingerprints = sorted(set(generate_fingerprint_cluster(5, 3000, 10, 10)))
    buckets = assign_pigeonhole_cells(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 3
    )
    edges = collect_rows(link_cells(buckets, 3))
    assert (
        len(edges)
        < 4 * len(fingerprints)
        < len(plain.find_near_duplicate_pairs(fingerprints, 3)) / 10
    )
    assert len(plain.groups(fingerprints, edges)[fingerprints[0]]) == len(fingerprints)


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(200, 500)),
        (7000, 7000),
    ]
    components = find_connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert_same_rows(
        components, expected_roots({node for edge in edges for node in edge}, edges)
    )


def test_keeps_one_row_per_duplicate_group(spark):
    long_text = generate_text(1, 2000)
    short_text = generate_text(2, 60)
    variant = corpora.replace_word(long_text, 900, "changed")
    rows = [
        (None, long_text),
        (5, variant),
        (9, long_text),
        (3, short_text),
        (3, short_text),
        (8, None),
        (7, ""),
    ]
    rows += [(3, "other"), (None, "alone")]
    docs = corpora.with_conflicting_columns(corpora.create_df(spark, rows), "leader")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(5, variant), (3, short_text), (7, ""), (3, "other"), (None, "alone")]
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)
    corpora.assert_conflicting_columns_preserved(deduplicated)
