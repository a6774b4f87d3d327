"""Tests for gradient-boosted trees and the quality filter built on them."""

import numpy as np

from rotorline.llm.boosting import fit_forest
from rotorline.llm.quality import QualityFilter
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm import corpora
from tests.llm.corpora import generate_text


def generate_non_monotonic_examples(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate examples whose labels trend up in feature 0 and down in feature 1, non-monotonically."""
    features = np.random.default_rng(seed).uniform(-1, 1, (3000, 3))
    a, b, c = features.T
    return features, (
        a + 0.4 * np.sin(9 * a) - b - 0.4 * np.sin(9 * b) + c * c > 0.3
    ).astype(int)


def test_trees_learn_nonlinear_decision_boundary():
    features, labels = generate_non_monotonic_examples(2)
    forest = fit_forest(*generate_non_monotonic_examples(1), directions=[0, 0, 0])
    assert np.mean((forest.predict(features) > 0.5) == labels) > 0.95


def test_constraints_make_predictions_monotonic():
    def get_min_signed_delta(forest, feature: int, direction: int) -> float:
        sweeps = np.repeat(
            generate_non_monotonic_examples(3)[0][:40, None], 200, axis=1
        )
        sweeps[:, :, feature] = np.linspace(-1.2, 1.2, 200)
        scores = forest.predict(sweeps.reshape(-1, 3)).reshape(40, 200)
        return (direction * np.diff(scores)).min()

    unconstrained, constrained = (
        fit_forest(*generate_non_monotonic_examples(1), signs)
        for signs in ([0, 0, 0], [1, -1, 0])
    )
    assert (
        get_min_signed_delta(unconstrained, 0, 1) < 0
        and get_min_signed_delta(unconstrained, 1, -1) < 0
    )
    assert (
        get_min_signed_delta(constrained, 0, 1) >= 0
        and get_min_signed_delta(constrained, 1, -1) >= 0
    )


def test_vectorized_scoring_matches_tree_traversal():
    features, labels = generate_non_monotonic_examples(1)
    forest = fit_forest(features, labels, [1, 0, 0], trees=10)
    for row, score in zip(features[:50], forest.predict(features[:50])):
        margin = forest.bias
        for node in forest.roots:
            while forest.left[node] != node:
                node = forest.left[node] + (
                    row[forest.feature[node]] > forest.threshold[node]
                )
            margin += forest.value[node]
        assert np.isclose(score, 1 / (1 + np.exp(-margin)))


def test_drops_unlabeled_low_quality_documents_and_keeps_clean_ones(spark):
    transforms = [str, str, str.upper, lambda text: text.replace(" ", " | ")]
    docs = corpora.create_df(
        spark, ((i, transforms[i % 4](generate_text(i, 60 + i))) for i in range(400))
    )
    labels = corpora.create_df(
        spark, ((i, int(i % 4 < 2)) for i in range(400) if i % 3), "labels"
    )
    quality_filter = QualityFilter.fit(docs, labels, max_rows=120)
    assert_same_rows(quality_filter.apply(docs), docs.filter("doc_id % 4 < 2"))
    assert (
        get_physical_plan(quality_filter.judge(docs).filter("kept")).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_applies_only_base_rules_without_labels(spark):
    rows = [
        (None, generate_text(1, 50)),
        (1, generate_text(1, 49)),
        (2, "la " * 99),
        (3, None),
        (4, ""),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.create_df(spark, rows * 2), "kept", "Score"
    )
    quality_filter = QualityFilter.fit(docs, corpora.create_df(spark, [], "labels"))
    assert_same_rows(quality_filter.apply(docs), docs.filter("doc_id IS NULL"))
    corpora.assert_conflicting_columns_preserved(quality_filter.judge(docs))
