"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

High-quality text clusters in feature space, while low-quality text deviates in many directions.
The classes are not linearly separable, so each one gets its own covariance matrix.
"""

from __future__ import annotations

import operator
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.columns import document_text, apply_in_batches
from pitchledger.llm.labels import get_binary_labels
from pitchledger.operators.skew import skew_aware_join

# Each character class yields one feature: the fraction of the text's bytes in that class.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "symbols": "#$%&*+<=>@\\^_|~",
    "exclamations": "!?",
    "stops": ".",
    "pauses": ",:;",
}
FEATURE_NAMES = (
    "words",
    "bytes_per_word",
    "words_per_line",
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "repeated_lines",
    *CHARACTER_CLASSES,
)
# Features are stored as integer multiples of this step, so sums are exact and order-independent.
QUANTIZATION_STEP = 2.0**-10
# Added to each standardised variance so that a constant feature cannot make a covariance singular.
MIN_VARIANCE = 1e-3

_CHARACTER_CLASS_MASKS = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in CHARACTER_CLASSES.values()
    ],
    float,
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``statistics`` feature vector, in ``FEATURE_NAMES`` order (all zeros for empty text).

    Sizes are log-transformed and fractions use the arcsine square root transform, so that both
    are approximately normally distributed.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_statistics(text.as_py()) for text in texts], pa.list_(pa.int32())
        )

    text_bytes = document_text().cast("binary")
    return docs.withColumn(
        "statistics", apply_in_batches(extract_features, "array<int>", text_bytes)
    )


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian with a precomputed Cholesky factor of its covariance."""

    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density, up to an additive constant shared by all classes."""
        whitened = np.linalg.solve(self.cholesky, (features - self.mean).T)
        return -0.5 * np.square(whitened).sum(0) - np.log(np.diag(self.cholesky)).sum()


@dataclass(frozen=True)
class Discriminant:
    """A fitted QDA model: the densities of classes 0 and 1, and the prior log odds of class 1."""

    poor: Gaussian
    good: Gaussian
    prior_log_odds: float

    def probabilities(self, statistics: pa.Array) -> pa.Array:
        features = _as_matrix(statistics) * QUANTIZATION_STEP
        log_ratio = self.good.log_density(features) - self.poor.log_density(features)
        return pa.array(np.exp(-np.logaddexp(0, -log_ratio - self.prior_log_odds)))


def fit_discriminant(
    features_df: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    pooling: float = 0.1,
    shrinkage: float = 0.1,
) -> Discriminant:
    """Fit on every row of ``features_df`` (doc_id, statistics) that has a label in ``column``.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk towards
    a scaled identity matrix by ``shrinkage``, in standardised units. Only per-class sums of outer
    products are collected to the driver. If either class has no examples, every score equals the
    smoothed fraction of positive examples.
    """
    rows = features_df.select(
        "doc_id", "statistics", F.spark_partition_id().alias("task")
    )
    examples = skew_aware_join(
        rows, get_binary_labels(labels, column), "doc_id", spread_by="task"
    )
    product_sums = (
        examples.select("label", "statistics")
        .mapInArrow(_sum_outer_products, "label int, products array<long>")
        .select("label", F.posexplode("products").alias("cell", "product"))
        .groupBy("label", "cell")
        .agg(F.sum(F.col("product").cast("decimal(38, 0)")))
    )
    dim = len(FEATURE_NAMES) + 1
    moments = np.zeros((2, dim * dim))
    for label, cell, total in product_sums.collect():
        moments[label, cell] = total
    return _fit_regularised_discriminant(
        moments.reshape(2, dim, dim), pooling, shrinkage
    )


def score_quality(features_df: DataFrame, model: Discriminant) -> DataFrame:
    """Add ``score``, the probability of label 1 (from 0 to 1), computed from ``statistics``.

    Null text is scored as empty text.
    Returns one row per input row, including duplicates and rows with nulls; empty input gives empty
    output. An existing ``score`` column is overwritten.
    """
    score = apply_in_batches(model.probabilities, "double", F.col("statistics"))
    return features_df.withColumn("score", score)


def _fit_regularised_discriminant(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> Discriminant:
    """Fit the model from ``moments``, the per-class summed outer products of (1, statistics)."""
    counts = moments[:, 0, 0]
    identity = np.eye(len(FEATURE_NAMES))
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        standard_normal = Gaussian(np.zeros(len(FEATURE_NAMES)), identity)
        return Discriminant(standard_normal, standard_normal, prior_log_odds)

    def compute_mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = sums[0, 1:] * QUANTIZATION_STEP / sums[0, 0]
        return mean, sums[1:, 1:] * QUANTIZATION_STEP**2 / sums[0, 0] - np.outer(
            mean, mean
        )

    means, covariances = zip(*map(compute_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=counts)
    scale = np.sqrt(
        np.maximum(
            np.diag(compute_mean_and_covariance(moments.sum(0))[1]), MIN_VARIANCE
        )
    )

    def build_gaussian(mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        blended = ((1 - pooling) * covariance + pooling * pooled) / np.outer(
            scale, scale
        )
        ridge = shrinkage * np.diag(blended).mean() + MIN_VARIANCE
        cholesky = np.linalg.cholesky((1 - shrinkage) * blended + ridge * identity)
        return Gaussian(mean, scale[:, None] * cholesky)

    return Discriminant(*map(build_gaussian, means, covariances), prior_log_odds)


def _compute_statistics(text: bytes) -> np.ndarray:
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    frequencies = Counter(words)
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    sizes = [len(words), len(text) / word_count, len(words) / line_count]
    fractions = [
        (len(words) - len(frequencies)) / word_count,
        (max(frequencies.values(), default=1) - 1) / word_count,
        sum(map(operator.eq, words, words[1:])) / word_count,
        (len(lines) - len(set(lines))) / line_count,
        *(_CHARACTER_CLASS_MASKS @ byte_counts / max(len(text), 1)),
    ]
    features = np.concatenate([np.log1p(sizes), np.arcsin(np.sqrt(fractions))])
    return np.rint(features / QUANTIZATION_STEP).astype(np.int32)


def _sum_outer_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        design_matrix = np.insert(
            _as_matrix(batch["statistics"]).astype(np.int64), 0, 1, axis=1
        )
        class_matrices = (
            design_matrix[batch["label"].to_numpy() == label] for label in (0, 1)
        )
        products = [(matrix.T @ matrix).ravel() for matrix in class_matrices]
        yield pa.record_batch(
            {"label": pa.array([0, 1], pa.int32()), "products": products}
        )


def _as_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))
