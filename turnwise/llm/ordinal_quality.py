"""Document quality scoring using ordinal regression on hashed word and word-shape features.

Uses the cumulative link model from McCullagh, "Regression Models for Ordinal Data" (1980): all
grades share one score ``s``, and a document exceeds threshold ``t`` with probability sigmoid(s - t).
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from turnwise.llm import documents
from turnwise.llm.arrays import (
    change_mask,
    from_list_array,
    mix64,
    owners,
    run_bounds,
    find_true_runs,
    segment_sums,
    to_list_array,
)
from turnwise.llm.batches import Columns, with_computed_columns
from turnwise.llm.fitting import minimize, sample_rated_documents
from turnwise.llm.texts import Texts

FEATURE_BITS = 22

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
# Word shapes map letters and digits to their character class and leave punctuation unchanged.
_SHAPES = np.frombuffer(
    bytes.maketrans(_WORD_BYTES, b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class OrdinalModel:
    """Fitted ``weights`` for the sorted hashed ``features``, and thresholds between ``grades``."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Predict the probability of each grade for each text."""
        features, values, bounds = extract_hashed_features(texts)
        indices = np.searchsorted(self.features, features)
        is_known = np.append(self.features, -1)[indices] == features
        scores = segment_sums(
            np.append(self.weights, 0)[indices] * is_known * values, bounds
        )
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return np.diff(_sigmoid(cutpoints - scores[:, None]))


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    l2_penalty: float = 0.1,
    max_iter: int = 60,
) -> OrdinalModel:
    """Fit a model to ``ratings``, a table of ``doc_id`` and an integer ``grade``; higher is better.

    Features for up to ``max_examples`` documents are extracted on the executors, and the model is
    trained on the driver. It only predicts grades that occur in that sample.
    """

    def featurize(column: pa.Array) -> Columns:
        features, values, bounds = extract_hashed_features(Texts.of(column))
        return {
            "features": to_list_array(features, bounds),
            "values": to_list_array(values, bounds),
        }

    sample = sample_rated_documents(docs, ratings, max_examples)
    fields = "features array<int>, values array<float>"
    examples = with_computed_columns(sample, featurize, fields, col("text")).drop(
        "text"
    )
    table = examples.toArrow().sort_by("doc_id")
    grades, labels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), np.zeros(0, np.int32), np.zeros(0))
    features, bounds = from_list_array(table["features"].combine_chunks())
    values = table["values"].combine_chunks().flatten().to_numpy()
    return _fit(
        features.to_numpy(), values, bounds, grades, labels, l2_penalty, max_iter
    )


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Score documents, adding ``expected_grade``, ``tail_probability`` and ``kept``.

    ``tail_probability`` is P(grade >= ``min_grade``), and ``kept`` is true if it is at least
    ``min_probability``. Scores depend only on the text, so ids may be null or duplicated. Null or
    empty text has no features and is scored from the thresholds alone. A model trained without
    ratings keeps every document and returns a null ``expected_grade``.
    """

    def predict(column: pa.Array) -> Columns:
        if not len(model.grades):
            num_rows = len(column)
            return {
                "expected_grade": pa.nulls(num_rows),
                "tail_probability": np.ones(num_rows),
            }
        probs = model.probabilities(Texts.of(column))
        tail_probs = probs[:, model.grades >= min_grade].sum(axis=1)
        return {
            "expected_grade": (probs * model.grades).sum(axis=1),
            "tail_probability": tail_probs,
        }

    fields = "expected_grade double, tail_probability double"
    scored_docs = with_computed_columns(docs, predict, fields, documents.text())
    return scored_docs.withColumn("kept", col("tail_probability") >= min_probability)


def extract_hashed_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features in CSR layout: feature indices, values and per-text bounds.

    Features are lowercased alphanumeric terms and word shapes. A shape encodes the character class
    of a word's first, middle and last byte, its bucketed length, and whether it repeats the
    previous word. Each value is sqrt(feature count / word count).
    """
    terms = texts.spans(*find_true_runs(texts.is_one_of(_WORD_BYTES)))
    words = texts.words
    shapes = np.minimum((words.ends - words.starts) // 4, 7).astype(np.uint64) * 2
    shapes += change_mask(texts.word_hashes, words.owners)
    for positions in (words.starts, (words.starts + words.ends) // 2, words.ends - 1):
        shapes = (shapes << 8) + _SHAPES[texts.data[positions]]
    hashes = np.append(texts.hashes(terms, lower=True), mix64(shapes)) >> (
        64 - FEATURE_BITS
    )
    keys = np.sort(
        (np.append(terms.owners, words.owners) << FEATURE_BITS) + hashes.view(np.int64)
    )
    key_bounds = run_bounds(keys)
    text_indices, features = np.divmod(keys[key_bounds[:-1]], 1 << FEATURE_BITS)
    values = np.sqrt(np.diff(key_bounds) / words.counts[text_indices], dtype=np.float32)
    return (
        features.astype(np.int32),
        values,
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
    )


def _fit(
    features: np.ndarray,
    values: np.ndarray,
    bounds: np.ndarray,
    grades: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
    max_iter: int,
) -> OrdinalModel:
    """Maximize the L2-regularized log-likelihood over features seen in at least two examples.

    Each feature is scaled by how far the examples containing it deviate from the mean grade. This
    weakens regularization for rare but predictive words, such as insults, and shrinks the weights
    of uninformative ones.
    """
    doc_freqs = np.bincount(features, minlength=1)
    selected_features = np.flatnonzero(doc_freqs > 1)
    is_selected = doc_freqs[features] > 1
    rows = owners(bounds)[is_selected]
    columns = np.searchsorted(selected_features, features[is_selected])
    z_scores = (labels - labels.mean()) / labels.std()
    scales = np.abs(
        np.bincount(columns, z_scores[rows], len(selected_features))
    ) / np.sqrt(doc_freqs[selected_features])
    values = values[is_selected] * scales[columns]
    num_thresholds = len(grades) - 1

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        cutpoints = np.concatenate([[-np.inf], params[:num_thresholds], [np.inf]])
        weights = params[num_thresholds:]
        if (np.diff(cutpoints) <= 0).any():
            return np.inf, params
        scores = np.bincount(rows, weights[columns] * values, len(labels))
        lower = cutpoints[labels] - scores
        upper = cutpoints[labels + 1] - scores
        interval_factor = -np.expm1(lower - upper)
        neg_log_likelihood = (
            np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(interval_factor)
        )
        grad_lower = _sigmoid(lower) + 1 / interval_factor - 1
        grad_upper = _sigmoid(upper) - 1 / interval_factor
        grad_thresholds = (
            np.bincount(labels, grad_lower)[1:] + np.bincount(labels, grad_upper)[:-1]
        )
        grad_weights = np.bincount(
            columns, -(grad_lower + grad_upper)[rows] * values, len(selected_features)
        )
        loss = neg_log_likelihood.sum() + l2_penalty * (weights @ weights) / 2
        return loss, np.append(grad_thresholds, grad_weights + l2_penalty * weights)

    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    params = minimize(
        compute_loss_and_grad,
        np.append(
            np.log(label_cdf / (1 - label_cdf)), np.zeros(len(selected_features))
        ),
        max_iter,
    )
    return OrdinalModel(
        grades,
        params[:num_thresholds],
        selected_features.astype(np.int32),
        params[num_thresholds:] * scales,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
