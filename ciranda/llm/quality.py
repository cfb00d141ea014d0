"""Positive-unlabelled (PU) quality classifier, trained on trusted documents without negative examples.

The unlabelled text is a mixture of good and bad documents. The fraction of good ones, the class prior, is estimated
by the best-bin method (Garg et al., "Mixture Proportion Estimation and PU Learning"). The loss on bad documents is
then the loss on the mixture minus the prior-weighted loss on the positives. Training minimises the resulting
unbiased risk while keeping that difference non-negative (Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator").

The model is linear in low-quality signals: the fractions of unusual characters and of repeated content. Weights are
constrained to be non-positive, so a small sample cannot teach the model to favour a defect that the sample lacks.
"""

import math
import operator
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from ciranda.llm.arrays import apply_in_batches
from ciranda.llm.corpus import bounded_sample, text_or_empty

SAMPLE_ROWS = 10_000
MIN_POSITIVES = 10

# Character classes whose relative frequency in a text is used as a feature.
CHARACTER_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "exclamations": b"!?",
    "separators": b"|\t",
    "symbols": b"#$%&*^~",
    "markup": b"<>[\\]{}",
}
FEATURES = (
    *CHARACTER_CLASSES,
    "echoed_words",
    "repeated_trigrams",
    "repeated_lines",
    "overlong_words",
)

_OVERLONG_WORD = 60
# Smoothing terms added to the denominators, so one capital in a two-word text does not count as evidence.
_PRIOR_BYTES, _PRIOR_WORDS = 60, 10
# Added to each feature's standard deviation when scaling, so a negligible difference cannot become decisive.
_MIN_FEATURE_SCALE = 0.05
# Failure probability of the confidence bound on the class prior.
_CONFIDENCE_DELTA = 0.1
_TRAINING_STEPS = 600
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-4


class QualityModel(NamedTuple):
    """Linear model with one weight per entry of ``FEATURES``, a bias, and the estimated fraction of good documents."""

    weights: np.ndarray
    bias: float
    prior: float


def train_quality_model(
    docs: DataFrame, trusted_ids: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Train with the documents whose ``doc_id`` is in ``trusted_ids`` as positives and all ``docs`` as unlabelled.

    Each set is a uniform sample of at most ``sample_rows`` ids, so the texts are neither shuffled nor collected.
    Null ids are dropped, and rows with the same id count once. With fewer than ``MIN_POSITIVES`` positives there
    is too little evidence to reject anything, so the model accepts every text.
    """
    ids = docs.select("doc_id").dropna()
    positives = bounded_sample(
        ids.join(trusted_ids.select("doc_id"), "doc_id", "left_semi"),
        sample_rows,
        "doc_id",
    )
    labels = positives.withColumn("trusted", lit(True))
    labels = labels.union(
        bounded_sample(ids, sample_rows, "doc_id").withColumn("trusted", lit(False))
    )

    def extract_batch_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(list(extract_text_features(texts)))

    features_col = apply_in_batches(
        text_or_empty().cast("binary"), extract_batch_features, "array<double>"
    ).alias("features")
    sampled = docs.select("doc_id", "text").join(broadcast(labels.distinct()), "doc_id")
    examples = sampled.select("doc_id", "trusted", features_col).groupBy(
        "doc_id", "trusted"
    )
    table = (
        examples.agg(F.max("features").alias("features")).toArrow().sort_by("doc_id")
    )
    features = np.array(table["features"].to_pylist()).reshape(-1, len(FEATURES))
    is_trusted = table["trusted"].to_numpy()
    return fit_positive_unlabelled(features[is_trusted], features[~is_trusted])


def quality_score(model: QualityModel) -> Column:
    """Return a quality score from 0 to 1 (higher is better), computed only from the full ``text`` column.

    Null or blank text has no training value and scores 0. Identical texts get the same score.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            has_words = [bool(text.strip()) for text in texts.to_pylist()]
            yield pa.array(
                _sigmoid(
                    (extract_text_features(texts) * model.weights).sum(axis=1)
                    + model.bias
                )
                * has_words
            )

    return apply_in_batches(text_or_empty().cast("binary"), score_batches, "double")


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per non-null binary text. Every feature is a fraction from 0 to 1."""
    class_matrix = np.zeros((256, len(CHARACTER_CLASSES)))
    for column, characters in enumerate(CHARACTER_CLASSES.values()):
        class_matrix[list(characters), column] = 1

    def compute_features(text: bytes) -> list[float]:
        words, lines = text.split(), text.splitlines()
        byte_count = len(text) + _PRIOR_BYTES
        word_count = len(words) + _PRIOR_WORDS
        return [
            *np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ class_matrix
            / byte_count,
            sum(map(operator.eq, words, words[1:])) / word_count,
            (len(words[2:]) - len(set(zip(words, words[1:], words[2:], strict=False))))
            / word_count,
            (sum(map(len, lines)) - sum(map(len, set(lines)))) / byte_count,
            sum(length for length in map(len, words) if length > _OVERLONG_WORD)
            / byte_count,
        ]

    return np.array([compute_features(text) for text in texts.to_pylist()]).reshape(
        -1, len(FEATURES)
    )


def fit_positive_unlabelled(
    positives: np.ndarray, unlabelled: np.ndarray
) -> QualityModel:
    """Estimate the class prior and minimise the non-negative risk, given a row of features per example."""
    accept_all = QualityModel(np.zeros(positives.shape[1]), math.inf, 1.0)
    if len(positives) < MIN_POSITIVES or not len(unlabelled):
        return accept_all
    mean = positives.mean(axis=0)
    scale = unlabelled.std(axis=0) + _MIN_FEATURE_SCALE
    positives, unlabelled = (
        np.c_[(rows - mean) / scale, np.ones(len(rows))]
        for rows in (positives, unlabelled)
    )
    prior = estimate_prior(positives, unlabelled)
    if prior == 1:
        return accept_all
    coefficients = _minimise_risk(positives, unlabelled, prior)
    weights = coefficients[:-1] / scale
    return QualityModel(weights, float(coefficients[-1] - mean @ weights), prior)


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives among the unlabelled rows.

    Rows score higher when they are low in the features overrepresented in the unlabelled sample. Above a high
    enough threshold only positives remain, so the ratio of the two samples' tail fractions is the prior. Uses the
    threshold with the lowest upper confidence bound on that ratio. Returns 1 if the fractions are within two
    standard errors.
    """
    direction = np.minimum(positives.mean(axis=0) - unlabelled.mean(axis=0), 0)
    scores = [
        np.sort((rows * direction).sum(axis=1)) for rows in (positives, unlabelled)
    ]
    positive_tail, unlabelled_tail = (
        1 - np.searchsorted(sample, scores[0]) / len(sample) for sample in scores
    )
    margin = sum(
        math.sqrt(math.log(4 / _CONFIDENCE_DELTA) / (2 * len(sample)))
        for sample in scores
    )
    best_bin = np.argmin((unlabelled_tail + margin) / positive_tail)
    unlabelled_frac = unlabelled_tail[best_bin]
    positive_frac = positive_tail[best_bin]
    tolerance = 2 * math.sqrt(unlabelled_frac * (1 - unlabelled_frac) / len(positives))
    return (
        float(unlabelled_frac / positive_frac)
        if positive_frac - unlabelled_frac > tolerance
        else 1.0
    )


def _minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Minimise the logistic loss with Adam, switching to ascent on the negative-class risk while it is below zero."""
    weights, moment1, moment2 = np.zeros((3, positives.shape[1]))
    for step in range(1, _TRAINING_STEPS + 1):
        positive_logits = positives @ weights
        unlabelled_logits = unlabelled @ weights
        positive_probs = _sigmoid(positive_logits)
        negative_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        gradient = _sigmoid(unlabelled_logits) @ unlabelled / len(unlabelled)
        gradient -= prior * positive_probs @ positives / len(positives)
        if negative_risk < 0:
            gradient = -gradient
        else:
            gradient += (
                prior * (positive_probs - 1) @ positives / len(positives)
                + _WEIGHT_DECAY * weights
            )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        weights -= (
            _LEARNING_RATE
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        weights[:-1] = np.minimum(weights[:-1], 0)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
