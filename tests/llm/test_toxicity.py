"""Dictionaries and calibrated scores. The insults are made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from rotorline.llm.dictionaries import DictionaryTrainer
from rotorline.llm.toxicity import ToxicityModel, compute_window_gains
from tests.comparing import collect_records, collect_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text

INSULTS = ["blockwit", "snarkface", "dullbrick", "grumbletoad"]


def text(no: int) -> str:
    """Generate a document. Every fifth is toxic; the rest may contain similar but benign words."""
    rng = random.Random(no)
    words = generate_text(no, 40 + no % 150).split()
    for _ in range(3):
        extra_words = INSULTS if no % 5 == 0 else ["blockwise", "grumbled", "sunshine"]
        words.insert(rng.randrange(len(words) + 1), rng.choice(extra_words))
    return " ".join(words)


def test_only_insults_compress_better_with_toxic_dictionary():
    doc_ids = np.arange(200)
    trainer = DictionaryTrainer(pa.array(map(text, doc_ids.tolist())), doc_ids % 5 == 0)
    benign, toxic = dictionaries = trainer.train(doc_ids >= 0)
    assert all(
        word.encode() in toxic and word.encode() not in benign for word in INSULTS
    )
    texts = pa.array(["you Grumbletoad!", "you grumbled", "good morning"])
    insult, similar, neutral = (
        gains[0] for gains in compute_window_gains(texts, dictionaries, 6)
    )
    assert insult >= 3 and similar <= 1 and neutral == 0


def test_classifies_held_out_documents_by_text_only(spark):
    docs_df = corpora.create_df(spark, ((i, text(i)) for i in range(600)))
    labels_df = corpora.create_df(
        spark, ((i, 1, int(i % 5 == 0)) for i in range(400)), "labels"
    )
    model = ToxicityModel.fit(docs_df, labels_df, sample_rows=150)
    assert model == ToxicityModel.fit(
        docs_df.repartition(3), labels_df, sample_rows=150
    )
    holdout_df = model.score(docs_df.filter("doc_id >= 400"))
    for doc_id, score in collect_rows(holdout_df.select("doc_id", "score")):
        assert (score >= 0.7) == (doc_id % 5 == 0)

    toxic_tail_text = (
        f"{generate_text(1, 30_000)} {' '.join(text(i) for i in range(0, 500, 5))}"
    )
    rows = [
        (None, text(5), None),
        (7, text(5), "web"),
        (1, None),
        (2, ""),
        (3, toxic_tail_text),
    ]
    scored_df = model.score(
        corpora.with_conflicting_columns(corpora.create_df(spark, rows), "score")
    )
    scores = {row["doc_id"]: row["score"] for row in collect_records(scored_df)}
    assert scores[None] == scores[7] > 0.7 > scores[1] == scores[2] and scores[3] > 0.7
    corpora.assert_conflicting_columns_preserved(scored_df)


def test_predicts_no_toxicity_without_positive_labels(spark):
    docs_df = corpora.create_df(spark, ((i, text(i)) for i in range(20)))
    for label_rows, max_score in (([], 0.5), ([(i, 1, 0) for i in range(20)], 0.1)):
        model = ToxicityModel.fit(
            docs_df, corpora.create_df(spark, label_rows, "labels")
        )
        assert (
            max(row["score"] for row in collect_records(model.score(docs_df)))
            <= max_score
        )
