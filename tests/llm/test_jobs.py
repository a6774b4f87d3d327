"""Test built-in jobs against brute-force references on recorded, edge-case and empty corpora."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import duckdb
import pytest
from tokenizers import Tokenizer

from rotorline.llm import jobs, statements
from rotorline.llm.corpus import END_ID, tokenizer_file
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.corpora import read_rows


@pytest.fixture
def results(spark, recorded_dir, odd_corpus, empty_corpus):
    """Provide a function that runs a job and returns (directory, documents, result) per corpus."""
    corpus_dirs = [recorded_dir, odd_corpus, empty_corpus]

    def run_job(job):
        with ThreadPoolExecutor() as pool:
            tables = list(
                pool.map(lambda path: job(spark, path).toArrow(), corpus_dirs)
            )
        assert all(table.schema.types == tables[0].schema.types for table in tables)
        return list(
            zip(
                corpus_dirs,
                (read_rows(path, "documents") for path in corpus_dirs),
                tables,
            )
        )

    return run_job


def run_reference_sql(sql: str, corpus_dir: str):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def test_source_mix_meets_target_word_counts(results):
    for _, docs, result in results(jobs.source_mix):
        assert_same_rows(result.select(range(4)), plain.source_mix(docs))
        word_counts = Counter()
        for row in result.to_pylist():
            assert 0 <= row["taken"] <= 3 * row["size"]
            word_counts[row["source"], row["target"]] += row["taken"]
        assert all(
            abs(n_words - target) <= 0.5 for (_, target), n_words in word_counts.items()
        )


def test_license_scan_preserves_base_labels(results):
    for _, docs, result in results(jobs.license_scan):
        assert_same_rows(result.select(range(6)), plain.license_scan(docs))
        for row in result.to_pylist():
            labels = row["labels"].split(",")
            assert labels == sorted(set(labels))
            assert set(row["base_labels"].split(",")) - {""} <= set(labels)
            assert 0 < row["score"] <= 1 if row["labels"] else row["score"] == 0


def test_secret_scan_preserves_base_spans(results):
    for _, docs, result in results(jobs.secret_scan):
        assert_same_rows(result.select(range(5)), plain.secret_scan(docs))
        for row in result.to_pylist():
            spans = row["spans"].split(",")
            base_spans = [
                span
                for span in spans
                if span.startswith(("assign:", "access:", "hex:"))
            ]
            assert plain.sha256(",".join(base_spans)) == row["base_sha256"]


def test_fuzzy_line_dedup_removes_duplicate_lines(results):
    for _, docs, result in results(jobs.fuzzy_line_dedup):
        line_counts = [
            (doc_id, text.count("\n") + 1 if text else 0) for doc_id, text, _ in docs
        ]
        assert_same_rows(result.select(["doc_id", "n_lines"]), line_counts)
        texts = [
            text for _, text in set(collect_rows(result.select(["doc_id", "text"])))
        ]
        lines = [
            line
            for text in texts
            for line in text.split("\n")
            if plain.split_normalized_words(line)
        ]
        input_lines = {line for _, text, _ in docs for line in (text or "").split("\n")}
        assert len(lines) == len(set(lines)) and set(lines) <= input_lines
        assert len(lines) >= 0.8 * len(input_lines)


def test_toxicity_scores_generalize_to_held_out_rows(results):
    (corpus_dir, _, scored), *_ = all_results = results(jobs.toxicity_scores)
    for _, docs, result in all_results:
        assert_same_rows(result.select(["doc_id"]), [row[:1] for row in docs])
        for row in result.to_pylist():
            assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
            hash_bucket = zlib.crc32(str(row["doc_id"]).encode()) % 3
            assert row["held_out"] == (row["doc_id"] is not None and hash_bucket == 1)
    labels = {doc_id: toxic for doc_id, _, toxic in read_rows(corpus_dir, "labels")}
    eval_rows = [
        row for row in scored.to_pylist() if row["held_out"] and row["doc_id"] in labels
    ]
    confusion = Counter((labels[row["doc_id"]], row["predicted"]) for row in eval_rows)
    assert (
        confusion[1, 1] > confusion[1, 0] and confusion[0, 1] <= 0.03 * confusion[0, 0]
    )


def test_token_shards_match_tokenizer_output_in_order(results):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for _, docs, result in results(jobs.token_shards):
        texts = [text or "" for _, text, _ in docs]
        encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
        token_ids = [[*encoding.ids, END_ID] for encoding in encodings]
        expected = [
            (doc[0], len(ids), plain.crc32(ids)) for doc, ids in zip(docs, token_ids)
        ]
        assert_same_rows(result.drop_columns("start"), expected)
        sorted_by_start = result.sort_by("start").to_pydict()
        assert (
            sorted_by_start["doc_id"] == result.sort_by("doc_id")["doc_id"].to_pylist()
        )
        assert (
            sorted_by_start["start"]
            == [0, *accumulate(sorted_by_start["n_tokens"])][:-1]
        )


def test_benchmark_contamination_matches_reference(results):
    for corpus_dir, docs, result in results(jobs.benchmark_contamination):
        benchmark_items = read_rows(corpus_dir, "benchmark")
        assert_same_rows(result, plain.benchmark_contamination(docs, benchmark_items))
        assert_same_rows(
            result,
            run_reference_sql(statements.BENCHMARK_CONTAMINATION_SQL, corpus_dir),
        )


def test_simhash_groups_match_reference(results):
    for _, docs, result in results(jobs.simhash_groups):
        assert_same_rows(result, plain.simhash_groups(docs))


def test_substring_dedup_matches_reference(results):
    for corpus_dir, docs, result in results(jobs.substring_dedup):
        assert_same_rows(result, plain.substring_dedup(docs))
        assert_same_rows(
            result, run_reference_sql(statements.SUBSTRING_DEDUP_SQL, corpus_dir)
        )


def test_quality_verdicts_match_reference_counts_and_enforce_base_rules(results):
    for _, docs, result in results(jobs.quality_verdicts):
        assert_same_rows(result.select(range(7)), plain.quality_verdicts(docs))
        verdict_counts = Counter(collect_rows(result.select(["base_failed", "kept"])))
        assert not verdict_counts[True, True] and verdict_counts[
            False, True
        ] >= 0.6 * len(docs)
