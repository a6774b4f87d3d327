"""Tests for the Simple-8b codec, tokenizer caching and token shard storage."""

import os
import random
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rotorline.llm import simple8b
from rotorline.llm.corpus import tokenizer_file
from rotorline.llm.shard_format import ShardReader, ShardWriter
from rotorline.llm.token_store import TokenStore
from rotorline.llm.tokenizing import BatchTokenizer
from tests.llm import corpora
from tests.llm.corpora import generate_text

values = st.integers(0, 64).flatmap(lambda bits: st.integers(2**bits // 2, 2**bits - 1))


@given(st.lists(st.tuples(values, st.integers(1, 300)), max_size=12))
def test_simple8b_round_trips_full_array_and_each_block(runs):
    numbers = np.array(
        [value for value, count in runs for _ in range(count)], np.uint64
    )
    words, block_offsets = simple8b.encode(numbers)
    assert simple8b.decode(words).tolist() == numbers.tolist()
    for i, block in enumerate(np.split(words, block_offsets[1:])):
        expected = numbers[i * simple8b.BLOCK_VALUES :][: simple8b.BLOCK_VALUES]
        assert simple8b.decode(block).tolist() == expected.tolist()


@pytest.mark.parametrize("selector", range(1, 16))
def test_each_selector_fills_one_word(selector):
    numbers = np.full(
        simple8b.COUNTS[selector], 2 ** int(simple8b.WIDTHS[selector]) - 1, np.uint64
    )
    assert (simple8b.encode(numbers)[0] >> 60).tolist() == [selector]


def test_value_over_60_bits_is_prefixed_with_escape_word():
    words, _ = simple8b.encode(np.array([1, 2, 5 << 60 | 7], np.uint64))
    assert words.tolist() == [14 << 60 | 2 << 30 | 1, 5, 15 << 60 | 7]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_tokenization_matches_reference_tokenizer(name):
    definition = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    reference = Tokenizer.from_str(definition)
    batched = BatchTokenizer(definition, max_ids=3000)
    fragments = [
        *"    ..,,\n\t\r'sa7é—😀\0\x1c\x85 　",
        "'ll",
        "the",
        "<|endoftext|>",
        "?!",
    ]
    rng = random.Random(1)
    for _ in range(12):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(250)
        ]
        ids, offsets = batched.encode(pa.array(texts))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_shard_reader_reads_ranges_and_rejects_truncated_shard():
    tokens = np.arange(5000, dtype=np.uint32) * 7919 % 50257
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream)
    writer.add(pa.array([4, 0]), tokens[:1500], np.array([1, 1499]))
    writer.add(pa.array([None], pa.int64()), tokens[1500:], np.array([3500]))
    writer.finish()
    content = stream.getvalue()
    shard = ShardReader(pa.BufferReader(content))
    assert (shard.doc_ids.to_pylist(), shard.offsets.tolist()) == (
        [4, 0, None],
        [0, 1, 1500, 5000],
    )
    for start, stop in [(0, 5000), (1023, 1025), (2048, 2048), (4999, 5000)]:
        assert shard.tokens(start, stop).tolist() == tokens[start:stop].tolist()
    with pytest.raises(ValueError, match="not a finished shard"):
        ShardReader(pa.BufferReader(content[:-8]))


def test_token_store_round_trips_texts_and_ignores_orphaned_shards(spark, tmp_path):
    long_text = generate_text(1, 2000) * 130
    rows = [
        (1, None),
        *[(2, "twice")] * 2,
        *((i, long_text) for i in (3, 4, 5)),
        (None, "z"),
    ]
    store = TokenStore(spark, f"{tmp_path}/token ids")
    store.write(
        corpora.with_conflicting_columns(corpora.create_df(spark, rows[::-1])),
        tokenizer_file(),
        2,
        1000,
    )
    shards = list(Path(store.path, "shards").glob("*.s8b"))
    assert len(shards) == store.manifest().count() >= 3
    shutil.copy(shards[0], shards[0].with_name("orphan.s8b"))

    decode = Tokenizer.from_file(tokenizer_file()).decode
    stored = store.read().toArrow().sort_by("start").to_pylist()
    expected = [(doc_id, text or "", 2) for doc_id, text in rows]
    assert [
        (row["doc_id"], decode(row["ids"][:-1]), row["ids"][-1]) for row in stored
    ] == expected
    with pytest.raises(FileExistsError):
        store.write(corpora.create_df(spark, rows), tokenizer_file(), 2)


def test_write_can_be_retried_after_manifest_failure(spark, tmp_path, monkeypatch):
    def failing_manifest(shards_df, *args, **kwargs):
        return shards_df.selectExpr(
            "*", "bigint(raise_error('made up for the test')) AS start"
        )

    docs_df = corpora.create_df(spark, [(1, "one"), (2, "two")])
    store = TokenStore(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made up"):
        patch.setattr("rotorline.llm.token_store.with_preceding", failing_manifest)
        store.write(docs_df, tokenizer_file(), 2)
    assert not store.exists()
    store.write(docs_df, tokenizer_file(), 2)
    assert store.read().toArrow().sort_by("start")["doc_id"].to_pylist() == [1, 2]
