"""Tests for edit similarity and fuzzy line deduplication."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rotorline.llm import line_links
from rotorline.llm.edit_distance import are_similar, edit_distance, are_similar_batch
from rotorline.llm.fuzzy_lines import fingerprint_lines, drop_near_duplicate_lines
from rotorline.llm.line_links import assign_bundles, assign_tiles, link_pivot_groups
from tests.comparing import assert_same_rows
from tests.llm import corpora, plain
from tests.llm.corpora import generate_text

short_texts = st.text("abé😀", max_size=12)


@given(short_texts, short_texts)
def test_edit_similarity_matches_reference(left, right):
    distance = plain.edit_distance(left, right)
    assert edit_distance(left, right) == distance
    assert are_similar(left, right, 0.8) == (5 * distance <= max(len(left), len(right)))


@pytest.mark.parametrize("min_similarity", [0, 0.5, 0.8, 0.97, 1])
def test_batch_similarity_matches_scalar(min_similarity):
    rng, pairs = random.Random(1), []
    for _ in range(2000):
        left = right = "".join(
            rng.choices("abé😀", k=rng.randrange(rng.choice([4, 30, 300])))
        )
        for _ in range(rng.randrange(2 + len(left) // 2)):
            pos = rng.randint(0, len(right))
            right = (
                right[:pos]
                + rng.choice(["", "a", "x"])
                + right[pos + rng.randint(0, 1) :]
            )
        pairs.append((left, right))
    expected = [are_similar(*pair, min_similarity) for pair in pairs]
    assert are_similar_batch(pairs, min_similarity).tolist() == expected


@pytest.mark.parametrize("letters", [3, 40, 20_000])
def test_batch_similarity_matches_scalar_for_long_pairs_around_threshold(letters):
    # Random synthetic texts with single-character and block insertions, deletions and replacements.
    rng = random.Random(letters)
    alphabet = [chr(0x4E00 + i) for i in range(letters)]
    pairs = []
    for _ in range(300):
        left = right = "".join(
            rng.choices(alphabet, k=rng.choice([64, 128, 700, 1200]))
        )
        size = rng.choice([1, 5, 40])
        for _ in range(rng.randrange(2 + len(left) // (2 * size))):
            pos = rng.randint(0, len(right))
            added = rng.choices(alphabet, k=rng.choice([0, size]))
            right = right[:pos] + "".join(added) + right[pos + rng.choice([0, size]) :]
        pairs.append((left, right))
    expected = [are_similar(*pair, 0.8) for pair in pairs]
    assert 50 < sum(expected) < 250
    assert are_similar_batch(pairs, 0.8).tolist() == expected


def assert_keeps_first_of_similar_lines(spark, lines: list[str], **options) -> None:
    line_ids = range(len(lines))
    edges = [
        (a, b)
        for a, b in combinations(line_ids, 2)
        if are_similar(lines[a], lines[b], 0.8)
    ]
    first_ids = {min(group) for group in plain.groups(line_ids, edges).values()}
    assert 1 < len(first_ids) < len(lines)
    result = drop_near_duplicate_lines(
        corpora.create_df(spark, enumerate(lines)), **options
    )
    assert_same_rows(
        result.filter("text != ''").select("doc_id"), [(i,) for i in first_ids]
    )


def test_deduplicates_lines_of_varying_length_with_replaced_word(spark):
    lines = [generate_text(n_words, n_words) for n_words in range(10, 70)]
    variants = [corpora.replace_word(line, 5, "the") for line in lines]
    assert_keeps_first_of_similar_lines(spark, lines + variants)


def test_deduplicates_lines_with_replaced_word_in_large_dissimilar_cluster(spark):
    lines = [
        f"{generate_text(0, 20)} {generate_text(seed, 20)}" for seed in range(1, 41)
    ]
    variants = [corpora.replace_word(line, 30, "the") for line in lines]
    assert_keeps_first_of_similar_lines(spark, lines + variants, max_cell=4)


def with_typos(lines: list[str], replacement: str) -> list[str]:
    # Simulate typos by replacing one character at a random position in each line.
    rng = random.Random(2)
    positions = [rng.randrange(len(line)) for line in lines]
    return [
        f"{line[:pos]}{replacement}{line[pos + 1 :]}"
        for line, pos in zip(lines, positions)
    ]


def test_deduplicates_typo_variants_of_typical_length_lines(spark):
    lines = [generate_text(n_words, n_words) for n_words in range(2, 100, 2)]
    assert_keeps_first_of_similar_lines(spark, lines + with_typos(lines, "x"))


def test_deduplicates_typo_variants_of_lines_without_spaces(spark):
    # Synthetic lines of random Chinese characters. The original and truncated lines straddle every
    # length threshold at which the shingle width increases.
    rng = random.Random(4)
    characters = [chr(code) for code in range(0x4E00, 0x5600)]
    lines = [
        "".join(rng.choices(characters, k=length))
        for length in (*range(7, 70), 200, 2000)
    ]
    truncated = [line[:-1] for line in lines]
    assert_keeps_first_of_similar_lines(
        spark, lines + with_typos(lines, "的") + truncated
    )


def test_keeps_first_occurrence_of_exact_and_near_duplicate_lines(spark):
    line = generate_text(1, 1500)
    duplicate = (3, "Page footer\nMine\nMine")
    rows = [
        (2, f"PAGE  footer!\n\n---\n{line}s\nÄrger"),
        (1, f"{line}\nPage footer\n\n---\npage footer\närger\r\n"),
        *(duplicate, duplicate, (None, "page footer\nOnly here"), (4, None), (5, "")),
    ]
    result = drop_near_duplicate_lines(
        corpora.with_conflicting_columns(corpora.create_df(spark, rows), "N_LINES")
    )
    assert_same_rows(
        result.select("doc_id", "text", "n_lines", "removed_lines"),
        [
            (2, "\n---", 5, [0, 3, 4]),
            (1, f"{line}\nPage footer\n\n---\närger\r\n", 7, [4]),
            *[(3, "Mine", 3, [0, 2])] * 2,
            (None, "Only here", 2, [0]),
            *((doc_id, "", 0, []) for doc_id in (4, 5)),
        ],
    )
    corpora.assert_conflicting_columns_preserved(result)


def test_duplicate_groups_match_all_pairs_comparison(spark):
    # Mutate each line incrementally so its first and last variants are only linked transitively.
    rng = random.Random(3)
    lines = []
    min_similarity = 0.995
    for seed in range(6):
        line = generate_text(seed, 110)
        for _ in range(25):
            for _ in range(rng.choice([1, 1, 1, 4])):
                pos = rng.choice(
                    [pos for pos, char in enumerate(line) if char not in " x"]
                )
                line = f"{line[:pos]}x{line[pos + 1 :]}"
            lines.append(line)
    rng.shuffle(lines)
    fingerprints = [
        row[0]["fingerprint"] for row in fingerprint_lines(pa.array(lines)).to_pylist()
    ]

    def is_similar_pair(a: int, b: int) -> bool:
        return are_similar(lines[a], lines[b], min_similarity)

    line_ids = range(len(lines))
    pairs = combinations(line_ids, 2)
    hamming_pairs = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 3
    ]
    edges = [pair for pair in combinations(line_ids, 2) if is_similar_pair(*pair)]
    assert set(hamming_pairs) - set(edges) and set(edges) - set(hamming_pairs)
    first_ids = {min(group) for group in plain.groups(line_ids, edges).values()}

    docs = corpora.create_df(spark, enumerate(lines))
    result = drop_near_duplicate_lines(docs, min_similarity=min_similarity, max_cell=8)
    assert_same_rows(
        result.filter("text != ''").select("doc_id"), [(i,) for i in first_ids]
    )


def test_distinguishes_lines_by_word_order(spark):
    # Synthetic lines sharing a fingerprint: eight word permutations, each with minor variants.
    rng, words, lines = random.Random(5), sorted(set(generate_text(7, 40).split())), []
    for _ in range(8):
        permutation = rng.sample(words, len(words))
        lines += [" ".join([*permutation, extra_word]) for extra_word in words[:12]]
    result = drop_near_duplicate_lines(
        corpora.create_df(spark, enumerate(lines)), max_cell=16
    )
    retained_ids = result.filter("text != ''").select("doc_id")
    assert_same_rows(retained_ids, [(i,) for i in range(0, len(lines), 12)])


def create_skewed_bucket(spark, lines: int, probing: int):
    return spark.range(lines).selectExpr(
        "0L AS cluster",
        "0L AS fingerprint",
        "id AS digest",
        f"least(id, {probing}) AS family",
        f"id < {probing} AS probes",
        "concat('one footer that differs only in its number ', id) AS line",
    )


def test_splits_skewed_bucket_into_bounded_tiles_covering_all_pairs(spark):
    bucket = create_skewed_bucket(spark, lines=100, probing=30).selectExpr(
        "*", "0L AS cell"
    )
    tiles = assign_tiles(bucket, max_cell=10)
    assert (
        tiles.groupBy("across", "down", "asks").count().filter("count > 10").isEmpty()
    )
    probes = tiles.filter("asks").alias("a")
    candidates = tiles.filter("NOT asks").alias("b")
    joined = probes.join(candidates, ["across", "down"])
    expected = [(a, b) for a in range(30) for b in range(100)]
    assert_same_rows(
        joined.selectExpr("a.digest AS asking", "b.digest AS asked"), expected
    )


def test_similar_lines_produce_spanning_tree_instead_of_all_pairs(spark):
    edges = link_pivot_groups(
        create_skewed_bucket(spark, lines=500, probing=499), 3, 0.8, max_cell=1000
    )
    assert edges.count() == 499


def test_pairs_sharing_multiple_buckets_are_verified_once(spark, monkeypatch):
    # Synthetic lines sharing a fingerprint, assigned to 90 randomly overlapping buckets.
    rng = random.Random(6)
    prefix = generate_text(0, 60)[:150]
    lines = [f"{prefix}{generate_text(seed, 60)[:150]}x" for seed in range(1, 41)]
    buckets = [sorted(rng.sample(range(40), 6)) for _ in range(90)]
    members = spark.createDataFrame(
        enumerate(lines), "digest long, line string"
    ).selectExpr(
        "*", "0L AS cluster", "0L AS fingerprint", "digest AS family", "true AS probes"
    )
    assignments = [
        (0, i, digest) for i, digests in enumerate(buckets) for digest in digests
    ]
    assignments = spark.createDataFrame(
        assignments, "cluster long, cell long, digest long"
    )
    tiles = assign_tiles(assign_bundles(members, assignments), max_cell=16).selectExpr(
        "*", "xxhash64(cell, across, down) AS tile", "string(family) AS family_name"
    )
    verified, verify = [], line_links.similar_among

    def record_and_verify(texts, pairs, min_similarity):
        verified.extend(
            tuple(sorted(lines.index(texts[i]) for i in pair)) for pair in pairs.T
        )
        return verify(texts, pairs, min_similarity)

    monkeypatch.setattr(line_links, "similar_among", record_and_verify)
    assert not line_links._spanning_forest(
        tiles.sort("tile").toArrow(), 3, 0.8
    ).num_rows
    assert sorted(verified) == sorted(
        {pair for bucket in buckets for pair in combinations(bucket, 2)}
    )


def test_comparison_count_is_linear_when_all_lines_are_similar(spark, monkeypatch):
    bucket = create_skewed_bucket(spark, lines=300, probing=299).selectExpr(
        "*",
        "0L AS cell",
        "array(0L) AS here",
        "CAST(array() AS array<long>) AS earlier",
    )
    tile = assign_tiles(bucket, max_cell=1000).selectExpr(
        "*", "0L AS tile", "string(family) AS family_name"
    )
    pair_counts, verify = [], line_links.similar_among

    def count_and_verify(texts, pairs, min_similarity):
        pair_counts.append(pairs.shape[1])
        return verify(texts, pairs, min_similarity)

    monkeypatch.setattr(line_links, "similar_among", count_and_verify)
    assert line_links._spanning_forest(tile.toArrow(), 3, 0.8).num_rows == 299
    assert sum(pair_counts) <= 6 * 300
