"""Document quality scoring with a Bradley-Terry model (as in Wettig et al., "QuRating", ICML 2024).

A document's strength is a linear function of its text features, and the probability that one document is preferred to
another is the logistic function of their strength difference. Weights are learned from preference pairs. Strengths
only define a ranking, so the cutoff between kept and rejected documents is a quantile over the whole corpus.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, exp, xxhash64

from graftline.llm.arrays import is_run_start, chunk_texts, to_list_array, to_matrix
from graftline.llm.labels import sample_labels
from graftline.llm.words import TokenizedTexts, combine_hashes, utf8_bytes
from graftline.operators.frames import create_local_dataframe
from graftline.sources.scratch import materialize

# Score of a document whose strength is exactly at the cutoff.
PASS_SCORE = 0.3

_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,",
    b"!?",
    b"\"'()-:;",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    np.float64,
)
# Every statistic lies between 0 and 1, and its effect is piecewise linear between these knots.
_KNOTS = np.array([0, 0.02, 0.05, 0.1, 0.15, 0.25, 0.4, 0.6, 0.8, 1])
_N_FEATURES = (len(_BYTE_CLASSES) + 8) * (len(_KNOTS) - 1)
# Strengths are clipped and quantized so that exact quantiles can be computed from a bounded histogram.
_GRID, _MAX_STRENGTH = 2**-10, 64


@dataclass(frozen=True)
class QualityModel:
    """Feature ``weights`` and the strength ``boundary`` that best separates winners from losers in training pairs."""

    weights: np.ndarray
    boundary: float

    def strength(self, text_col: str = "text") -> Column:
        @arrow_udf("double")
        def strength(texts: pa.Array) -> pa.Array:
            return pa.array(_quantize(extract_text_features(texts) @ self.weights))

        return strength(utf8_bytes(text_col))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, computed without truncation. Requires at least one text."""
    statistics = np.vstack(
        [_compute_text_statistics(chunk) for _, chunk in chunk_texts(texts)]
    )
    return np.clip(
        (statistics[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS), 0, 1
    ).reshape(len(texts), -1)


def build_preference_pairs(
    labels: DataFrame, label_col: str = "quality", max_rows: int = 20_000, seed: int = 0
) -> DataFrame:
    """Build pairs of ``better`` and ``worse`` ids from at most ``max_rows`` labels.

    Each sampled document is paired with two random documents from the opposite class.
    """
    sample = sample_labels(labels, label_col, max_rows).toArrow()
    ids = np.asarray(sample["doc_id"])
    is_positive = np.asarray(sample["label"]) == 1
    positives = np.tile(ids[is_positive], 2)
    negatives = np.tile(ids[~is_positive], 2)
    rng = np.random.default_rng(seed)
    pairs = []
    if len(positives) and len(negatives):
        pairs = [
            *zip(positives, rng.choice(negatives, len(positives))),
            *zip(rng.choice(positives, len(negatives)), negatives),
        ]
    return create_local_dataframe(
        labels.sparkSession, pairs, "better BIGINT, worse BIGINT"
    )


def fit_quality(
    documents: DataFrame,
    pairs: DataFrame,
    max_pairs: int = 40_000,
    ridge: float = 0.003,
) -> QualityModel:
    """Fit a quality model on at most ``max_pairs`` pairs of ``better`` and ``worse`` ids, sampled by hash.

    Self-pairs and pairs with an unknown or null id are skipped. If none remain, all documents get the same strength.
    """
    sampled_pairs = pairs.select(
        col("better").cast("long"), col("worse").cast("long")
    ).filter("better != worse")
    sampled_pairs = (
        sampled_pairs.orderBy(xxhash64("better", "worse"), "better", "worse")
        .limit(max_pairs)
        .toArrow()
    )
    pair_ids = np.column_stack(
        [np.asarray(sampled_pairs["better"]), np.asarray(sampled_pairs["worse"])]
    )
    ids_df = create_local_dataframe(
        documents.sparkSession, zip(np.unique(pair_ids)), "doc_id BIGINT"
    )
    texts_df = documents.select(col("doc_id").cast("long"), "text").join(
        broadcast(ids_df), "doc_id", "left_semi"
    )
    features = arrow_udf(
        lambda texts: to_list_array(np.float32(extract_text_features(texts))),
        "array<float>",
    )(utf8_bytes())
    doc_features = texts_df.select("doc_id", features.alias("features")).groupBy(
        "doc_id"
    )
    doc_features = (
        doc_features.agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids = np.asarray(doc_features["doc_id"])
    better, worse = np.searchsorted(
        doc_ids, pair_ids[np.isin(pair_ids, doc_ids).all(axis=1)]
    ).T
    if not len(better):
        return QualityModel(np.zeros(_N_FEATURES), -np.inf)
    return fit_bradley_terry(
        to_matrix(doc_features["features"], np.float32), better, worse, ridge
    )


def fit_bradley_terry(
    features: np.ndarray, better: np.ndarray, worse: np.ndarray, ridge: float
) -> QualityModel:
    """Minimise the L2-regularised mean logistic loss over pairwise feature differences using Newton's method."""
    differences = features[better] - features[worse]
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        error_prob = np.exp(
            -np.logaddexp(0, differences @ weights.astype(differences.dtype))
        )
        gradient = ridge * weights - error_prob @ differences / len(differences)
        hessian = (
            (differences.T * (error_prob * (1 - error_prob)))
            @ differences
            / len(differences)
        )
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-5:
            break
    net_wins = np.bincount(better, minlength=len(features)) - np.bincount(
        worse, minlength=len(features)
    )
    return QualityModel(
        weights,
        _find_decision_boundary(_quantize(features @ weights), np.sign(net_wins)),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, reject_share: float | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1 (``PASS_SCORE`` at the cutoff), and ``strength``.

    The cutoff is the ``reject_share`` quantile of all strengths. By default, ``reject_share`` is the fraction of
    documents below the model's decision boundary. Documents tied at the cutoff pass. Null texts are scored as empty
    strings. Rows with null or duplicate ids are included, and other columns are ignored.
    """
    strengths = materialize(
        documents.select("doc_id", model.strength().alias("strength"))
    )
    odds = (
        exp(col("strength") - _compute_cutoff(strengths, model, reject_share))
        * PASS_SCORE
        / (1 - PASS_SCORE)
    )
    return strengths.select("doc_id", (odds / (1 + odds)).alias("score"), "strength")


def filter_low_quality(
    documents: DataFrame, model: QualityModel, reject_share: float | None = None
) -> DataFrame:
    """Return the rows that pass :func:`score_quality`, with all their columns.

    Strengths are computed twice to avoid shuffling the texts.
    """
    strength = model.strength()
    return documents.filter(
        strength
        > _compute_cutoff(
            documents.select(strength.alias("strength")), model, reject_share
        )
    )


def _compute_cutoff(
    strengths: DataFrame, model: QualityModel, reject_share: float | None
) -> float:
    """Return a cutoff half a quantization step below the quantile, so that no strength equals it exactly."""
    histogram = strengths.groupBy("strength").count().toArrow().sort_by("strength")
    values = np.asarray(histogram["strength"])
    counts = np.asarray(histogram["count"])
    if reject_share is None:
        reject_share = counts[values < model.boundary].sum() / max(counts.sum(), 1)
    quantile_idx = np.searchsorted(
        np.cumsum(counts), round(reject_share * counts.sum()), "right"
    )
    return float(np.append(values, values.max(initial=0) + 1)[quantile_idx] - _GRID / 2)


def _quantize(strengths: np.ndarray) -> np.ndarray:
    return np.round(np.clip(strengths, -_MAX_STRENGTH, _MAX_STRENGTH) / _GRID) * _GRID


def _find_decision_boundary(strengths: np.ndarray, labels: np.ndarray) -> float:
    """Return the midpoint of the widest gap between strengths among those with near-minimal classification error."""
    values, value_indices = np.unique(strengths, return_inverse=True)
    if len(values) < 2:
        return -np.inf
    relative_errors = np.cumsum(np.bincount(value_indices, labels))[:-1]
    tolerance = np.sqrt(relative_errors.min() + (labels < 0).sum()) / 2
    gap_idx = np.argmax(
        np.diff(values) * (relative_errors <= relative_errors.min() + tolerance)
    )
    return float(values[gap_idx : gap_idx + 2].mean())


def _compute_text_statistics(texts: list[bytes]) -> np.ndarray:
    words, rows = TokenizedTexts(texts), []
    word_hashes = words.hashes()
    bigram_hashes = combine_hashes(word_hashes[:-1], word_hashes[1:])
    for text, start, end in zip(texts, words.first.tolist(), words.first[1:].tolist()):
        doc_word_hashes = word_hashes[start:end]
        word_lengths = words.lengths[start:end]
        lines = text.split(b"\n")
        # Smooth the denominators so that very short texts don't produce extreme ratios.
        n_words, n_bytes = end - start + 4, len(text) + 24
        rows.append(
            [
                *(
                    np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                    @ _BYTE_CLASS_MATRIX
                    / n_bytes
                ).tolist(),
                16 / (12 + n_words),
                min(word_lengths.sum() / n_words / 20, 1),
                np.count_nonzero(word_lengths == 1) / n_words,
                np.count_nonzero((word_lengths == 2) | (word_lengths == 3)) / n_words,
                np.count_nonzero(~is_run_start(doc_word_hashes)) / n_words,
                np.count_nonzero(~is_run_start(np.sort(doc_word_hashes))) / n_words,
                np.count_nonzero(
                    ~is_run_start(np.sort(bigram_hashes[start : max(start, end - 1)]))
                )
                / n_words,
                (len(lines) - len(set(lines))) / (len(lines) + 1),
            ]
        )
    return np.array(rows)
