"""Toxicity scoring based on how well text windows compress against a toxic dictionary.

A window's gain is its compressed size with the non-toxic Zstandard dictionary minus its size with
the toxic one. Windows whose gain meets a threshold are flagged, and a logistic regression maps the
flagged and total window counts to a probability. The threshold and regression are calibrated on
all labelled documents, using out-of-fold dictionaries for each.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorline.llm.arrays import to_list_array, to_struct_array
from rotorline.llm.boosting import sigmoid
from rotorline.llm.dictionaries import (
    DictionaryTrainer,
    build_compressor,
    extract_normalized_words,
)
from rotorline.llm.documents import sanitized_text, get_valid_labels, with_struct_fields
from rotorline.llm.words import text_udf
from rotorline.workspace import materialize, materialize_lookup

_GAIN_THRESHOLDS = np.arange(1, 7)
_NUM_FOLDS = 5

# Counts are binned on a log scale for calibration, which bounds the rows collected to the driver.
_STEPS_PER_LOG_UNIT = 8

# Zstandard stores short inputs raw unless compression saves space. This padding ensures it does.
_TAIL_PADDING = b"\1" * 24


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: non-toxic and toxic dictionaries, gain threshold and regression weights."""

    dictionaries: tuple[bytes, bytes]
    window_words: int
    min_gain: int
    weights: tuple[float, float, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        window_words: int = 6,
        sample_rows: int = 20_000,
        sample_bytes: int = 16 << 20,
    ) -> "ToxicityModel":
        """Fit the model to ``labels`` (``doc_id``, ``toxic``).

        The dictionaries are trained on a deduplicated, hash-based sample of whole texts, capped at
        ``sample_rows`` rows and ``sample_bytes`` in total. Texts over a sixteenth of the byte limit
        are not sampled. With no labels every score is 0.5; with a single class, scores are biased
        towards it.
        """
        texts = docs.select(
            F.col("doc_id").alias("key"), sanitized_text().alias("text")
        )
        labelled = materialize(
            texts.join(
                materialize_lookup(get_valid_labels(labels, "toxic")), "key"
            ).selectExpr(
                "text",
                "label",
                "xxhash64(text, label) AS draw",
                "octet_length(text) AS size",
                f"pmod(xxhash64(text), {_NUM_FOLDS}) AS fold",
            )
        )
        sample = _sample_texts(labelled, sample_rows, sample_bytes)
        is_toxic = sample["label"].to_numpy() == 1
        trainer = DictionaryTrainer(sample["text"].combine_chunks(), is_toxic)
        folds = sample["fold"].to_numpy()
        held_out = [trainer.train(folds != fold) for fold in range(_NUM_FOLDS)]

        bin_counts = _compute_calibration_counts(labelled, held_out, window_words)
        fits = [
            _fit_logistic_regression(bin_counts[bin_counts.gain_no == i])
            for i in range(len(_GAIN_THRESHOLDS))
        ]
        best_idx = int(np.argmin([loss for loss, _ in fits]))
        return cls(
            trainer.train(folds >= 0),
            window_words,
            int(_GAIN_THRESHOLDS[best_idx]),
            fits[best_idx][1],
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_windows``, ``n_flagged`` and ``score`` columns, computed from the text only.

        Windows cover the whole text and are deduplicated within it. A null or empty text has no
        windows and gets the baseline score. Identical texts get the same score regardless of id.
        Empty input returns an empty result, and existing columns with these names are
        overwritten.
        """
        score_udf = text_udf(
            self._score_texts, "n_windows long, n_flagged long, score double"
        )
        return with_struct_fields(docs, score_udf(sanitized_text()))

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        gains = compute_window_gains(texts, self.dictionaries, self.window_words)
        n_windows = np.array(list(map(len, gains)))
        n_flagged = np.array(
            [np.count_nonzero(text_gains >= self.min_gain) for text_gains in gains]
        )
        scores = sigmoid(
            _build_design_matrix(np.log1p(n_flagged), np.log1p(n_windows))
            @ self.weights
        )
        return to_struct_array(
            n_windows=n_windows, n_flagged=n_flagged, score=scores.round(9)
        )


def compute_window_gains(
    texts: pa.Array, dictionaries: tuple[bytes, bytes], window_words: int
) -> list[np.ndarray]:
    """Return the bytes saved by the toxic dictionary for each distinct window of each text."""
    compress_non_toxic, compress_toxic = (
        build_compressor(content).compress for content in dictionaries
    )
    words = extract_normalized_words(texts)
    data = b" " + words.spaced.tobytes()
    gains = []
    for word_start, word_end in zip(words.rows, words.rows[1:]):
        bounds = [
            *words.offsets[word_start:word_end:window_words].tolist(),
            words.offsets[word_end],
        ]
        windows = {
            data[start : end + 1] + _TAIL_PADDING
            for start, end in zip(bounds, bounds[1:])
        }
        gains.append(
            np.array(
                [
                    len(compress_non_toxic(window)) - len(compress_toxic(window))
                    for window in windows
                ]
            )
        )
    return gains


def _sample_texts(labelled: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Sample distinct texts in ascending hash (``draw``) order, up to the row and byte limits."""
    eligible = labelled.where(F.col("size") <= max_bytes // 16)
    candidates = (
        eligible.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    sampled_hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_bytes
    ]
    is_sampled = (
        F.col("draw") <= int(sampled_hashes[-1])
        if len(sampled_hashes)
        else F.lit(False)
    )
    return eligible.where(is_sampled).distinct().toArrow().sort_by("draw")


def _compute_calibration_counts(
    labelled: DataFrame, held_out: Sequence[tuple[bytes, bytes]], window_words: int
) -> pd.DataFrame:
    """Count texts by threshold, label, and log-binned flagged and total window counts."""
    count_udf = text_udf(
        partial(_count_flagged_windows, held_out, window_words),
        "windows long, flagged array<long>",
    )
    window_counts = labelled.select(
        "draw", "label", F.inline(F.array(count_udf("text", "fold")))
    ).distinct()
    bin_cols = [
        (F.round(F.log1p(name) * _STEPS_PER_LOG_UNIT) / _STEPS_PER_LOG_UNIT).alias(name)
        for name in ("flagged", "windows")
    ]
    bin_counts = (
        window_counts.select(
            "label", "windows", F.posexplode("flagged").alias("gain_no", "flagged")
        )
        .groupBy("gain_no", "label", *bin_cols)
        .agg(F.count("*").alias("texts"))
    )
    return bin_counts.toArrow().to_pandas().sort_values(bin_counts.columns)


def _count_flagged_windows(
    held_out: Sequence[tuple[bytes, bytes]],
    window_words: int,
    texts: pa.Array,
    folds: pa.Array,
) -> pa.Array:
    n_windows = np.zeros(len(texts), np.int64)
    n_flagged = np.zeros((len(texts), len(_GAIN_THRESHOLDS)), np.int64)
    for fold, dictionaries in enumerate(held_out):
        rows = np.flatnonzero(folds.to_numpy() == fold)
        for row, gains in zip(
            rows, compute_window_gains(texts.take(rows), dictionaries, window_words)
        ):
            n_windows[row], n_flagged[row] = len(gains), (
                gains[:, None] >= _GAIN_THRESHOLDS
            ).sum(axis=0)
    offsets = np.arange(len(texts) + 1) * len(_GAIN_THRESHOLDS)
    return to_struct_array(
        windows=n_windows, flagged=to_list_array(n_flagged.ravel(), offsets)
    )


def _build_design_matrix(
    log_flagged: np.ndarray, log_windows: np.ndarray
) -> np.ndarray:
    return np.stack([np.ones(len(log_flagged)), log_flagged, log_windows], axis=1)


def _fit_logistic_regression(
    bin_counts: pd.DataFrame, l2_penalty: float = 0.1
) -> tuple[float, tuple]:
    """Return the fitted loss and weights. A fixed Hessian bound keeps updates from overshooting."""
    design = _build_design_matrix(
        bin_counts.flagged.to_numpy(), bin_counts.windows.to_numpy()
    )
    labels = bin_counts.label.to_numpy()
    counts = bin_counts.texts.to_numpy()
    inv_hessian_bound = np.linalg.inv(
        design.T * counts @ design / 4 + l2_penalty * np.eye(3)
    )
    weights = np.zeros(3)
    for _ in range(1000):
        residuals = counts * (labels - sigmoid(design @ weights))
        weights += inv_hessian_bound @ (residuals @ design - l2_penalty * weights)
    loss = counts @ np.logaddexp(0, (1 - 2 * labels) * (design @ weights))
    return float(loss), tuple(weights.tolist())
