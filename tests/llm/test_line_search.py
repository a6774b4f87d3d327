"""Test that optimizations to the duplicate line search do not change its results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from rotorline.llm import edit_distance, fuzzy_lines
from rotorline.llm.arrays import to_byte_buffers, lengths_to_offsets
from rotorline.llm.hamming import link_fingerprints
from rotorline.llm.parcels import PackedRecords, pack_records
from rotorline.llm.word_hashes import hash_words
from tests.comparing import assert_same_rows
from tests.llm import corpora, plain
from tests.llm.corpora import generate_text


@pytest.mark.parametrize("sizes", [[], [2], [4], [9], [*range(21)] * 50])
def test_batch_word_hashes_match_xxhash(sizes):
    words = list(map(random.Random(7).randbytes, sizes))
    hashes = hash_words(*to_byte_buffers(pa.array(words, pa.binary())))
    assert hashes.tolist() == list(map(xxhash.xxh3_64_intdigest, words))


@given(st.lists(st.lists(st.sampled_from([0, 1, 2, 1 << 40, 1 << 63]))))
def test_first_occurrence_mask_distinguishes_hashes_differing_in_low_bits(rows):
    hashes = np.array([value for row in rows for value in row], np.uint64)
    mask = fuzzy_lines._first_occurrence_mask(
        hashes, lengths_to_offsets(list(map(len, rows)))
    )
    assert mask.tolist() == [
        value not in row[:i] for row in rows for i, value in enumerate(row)
    ]


def test_common_affix_trimming_and_early_exit_match_reference():
    # Synthetic pairs with a common prefix and suffix, and an edit distance near the threshold.
    rng, pairs, expected = random.Random(8), [], []
    for _ in range(300):
        sizes = [rng.randrange(150) for _ in range(4)]
        prefix, suffix, *middles = (
            "".join(rng.choices("abé😀", k=size)) for size in sizes
        )
        pairs.append(tuple(prefix + middle + suffix for middle in middles))
        expected.append(5 * plain.edit_distance(*middles) <= max(map(len, pairs[-1])))
    assert 50 < sum(expected) < 250
    assert edit_distance.are_similar_batch(pairs, 0.8).tolist() == expected
    assert [edit_distance.are_similar(*pair, 0.8) for pair in pairs] == expected


@pytest.mark.parametrize("max_cell", [40, 2048])
def test_packed_fingerprint_groups_match_all_pairs_comparison(spark, max_cell):
    rng = random.Random(9)
    fingerprints = [rng.getrandbits(48) - (1 << 63) for _ in range(60)]
    for n_flips in [0, 1, 2, 3, 4, 5] * 10:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(63), n_flips))
        )
    records = np.array(fingerprints, np.int64).view([("fingerprint", "i8")])
    df = spark.createDataFrame(pa.table(pack_records(values=records)))
    edges = link_fingerprints(
        PackedRecords(df, "values", records.dtype), 5, 3, max_cell
    ).collect()

    hamming_pairs = [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 3
    ]
    assert plain.groups(set(fingerprints), edges) == plain.groups(
        set(fingerprints), hamming_pairs
    )
    assert {a for a, b in edges if a == b} == {
        fp for fp, n in Counter(fingerprints).items() if n > 1
    }


def test_deduplicates_lines_across_partitions_with_duplicate_documents(spark):
    line = generate_text(3, 60)
    variant = corpora.replace_word(line, 5, "the")
    rows = [(doc_id, f"Page footer\n{variant}") for doc_id in range(2, 20)] + [
        (1, line)
    ]
    docs = corpora.create_df(spark, rows)
    result = fuzzy_lines.drop_near_duplicate_lines(docs.union(docs))
    expected = [(1, []), (2, [1]), *((doc_id, [0, 1]) for doc_id in range(3, 20))]
    assert_same_rows(result.select("doc_id", "removed_lines"), expected * 2)
