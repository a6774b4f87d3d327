"""Test the pipeline stages end to end, and individually on edge-case input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from rotorline.llm.corpus import Corpus
from rotorline.llm.token_store import TokenStore
from rotorline.workspace import materialize
from tests.comparing import collect_rows
from tests.llm import corpora, plain


def test_each_stage_transforms_previous_stage_output(spark, recorded_dir, monkeypatch):
    outputs = []

    def materialize_and_record(df):
        outputs.append(materialize(df))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_record)
    token_output = corpus_pipeline.run(spark, recorded_dir)
    input_df = Corpus(spark, recorded_dir).documents()
    assert all(df.dtypes == input_df.dtypes for df in outputs[:-1])
    filtered, deduplicated, decontaminated, mixed = (
        collect_rows(df.select("doc_id", "text", "source")) for df in outputs[:-1]
    )

    docs = corpora.read_rows(recorded_dir, "documents")
    passing_ids = {row[0] for row in plain.quality_verdicts(docs) if not row[-1]}
    retained_ids = {row[0] for row in filtered}
    labels = {
        doc_id: label for doc_id, label, _ in corpora.read_rows(recorded_dir, "labels")
    }
    misclassified = [
        i for i in passing_ids & labels.keys() if (i in retained_ids) != labels[i]
    ]
    assert retained_ids < passing_ids and len(misclassified) <= 0.01 * len(labels)

    groups = plain.simhash_groups(filtered)
    assert deduplicated == [
        doc for doc, row in zip(filtered, groups) if row[0] == row[2]
    ]
    hits = plain.benchmark_contamination(
        deduplicated, corpora.read_rows(recorded_dir, "benchmark")
    )
    assert decontaminated == [
        doc for doc, row in zip(deduplicated, hits) if not row[-1]
    ]
    assert len(filtered) > len(deduplicated) > len(decontaminated)

    assert set(mixed) < set(decontaminated) and 1 < max(Counter(mixed).values()) <= 3
    word_counts = Counter()
    max_sizes = Counter()
    targets = {}
    for (_, _, source), (_, size, _, target) in zip(
        decontaminated, plain.source_mix(decontaminated)
    ):
        max_sizes[source], targets[source] = max(max_sizes[source], size), target
    for _, text, source in mixed:
        word_counts[source] += len(plain.split_words(text))
    assert all(
        abs(word_counts[name] - targets[name]) <= max_sizes[name] / 2 + 1
        for name in targets
    )
    assert collect_rows(token_output.select("doc_id")) == [row[:1] for row in mixed]


def test_failed_run_resumes_from_checkpoint(
    spark, odd_corpus, empty_corpus, tmp_path, monkeypatch, capsys
):
    calls = []
    conditions = ["raise_error('made up for the test') IS NULL", "doc_id < 200"]

    def run_first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id >= 120")

    def run_second_stage(spark, docs, sf_dir):
        calls.append("second")
        return docs.filter(conditions.pop(0))

    stages = [
        ("first", run_first_stage),
        ("second", run_second_stage),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="made up"):
        corpus_pipeline.run_with_checkpoints(spark, odd_corpus, str(tmp_path))
    row_counts = corpus_pipeline.run_with_checkpoints(spark, odd_corpus, str(tmp_path))
    corpus_pipeline.main([odd_corpus, str(tmp_path)])

    assert calls == ["first", "second", "second"]
    assert row_counts == {"first": 35, "second": 12, "token_output": 12}
    assert capsys.readouterr().out.endswith("token_output: 12 rows\n")
    stored = TokenStore(spark, f"{tmp_path}/tokens").read()
    assert sorted(collect_rows(stored.select("doc_id"))) == [
        (i,) for i in range(120, 200, 7)
    ]
    with pytest.raises(ValueError, match="another corpus"):
        corpus_pipeline.run_with_checkpoints(spark, empty_corpus, str(tmp_path))


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    docs = corpora.with_conflicting_columns(
        Corpus(spark, corpus_dir).documents(), "slot", "kept", "n_words"
    )

    def run_stage(stage):
        return stage[1](spark, docs, corpus_dir).toArrow()

    with ThreadPoolExecutor() as pool:
        *filter_outputs, token_output = pool.map(run_stage, corpus_pipeline.STAGES)
    input_rows = collect_rows(docs)
    for result in filter_outputs:
        assert result.column_names == docs.columns
        assert set(collect_rows(result)) <= set(input_rows) and bool(
            result.num_rows
        ) == bool(input_rows)
    assert len(set(collect_rows(filter_outputs[1]))) == filter_outputs[1].num_rows
    assert token_output.num_rows == len(input_rows)
