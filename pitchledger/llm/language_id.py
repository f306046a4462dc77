"""Language identification with a byte-level recurrent network (based on Kocmi and Bojar, 2017).

Each text is split into consecutive windows. A bidirectional network classifies every byte, and the
per-byte probabilities are mean-pooled over the document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.columns import (
    document_text,
    apply_in_batches,
    deterministic_uniform,
    with_struct_fields,
)
from pitchledger.llm.gru import (
    PADDING,
    Weights,
    init_weights,
    predict_probabilities,
    loss_and_gradient,
)
from pitchledger.operators.skew import skew_aware_join
from pitchledger.workspace import materialize

UNDETERMINED = "und"
WINDOW_BYTES = 128
# Inference batch size, chosen so that the hidden states fit in the CPU cache.
WINDOWS_PER_BATCH = 256

_LETTER_PATTERN = r"\p{L}"
_PREDICTION_TYPE = "struct<lang_pred: string, score: double, lang_share: double>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with Adam and linear learning rate decay to zero.

    Training uses at most ``max_documents`` labelled documents, roughly balanced across languages,
    and at most ``windows_per_document`` windows spaced evenly across each document.
    """

    max_documents: int = 4096
    windows_per_document: int = 8
    units: int = 16
    steps: int = 300
    windows_per_step: int = 32
    learning_rate: float = 0.03
    max_gradient_norm: float = 1.0
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: Weights


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    The sample depends only on these two columns and is deduplicated. If no rows remain, the
    model's only language is 'und'.
    """
    rng = np.random.default_rng(config.seed)
    sample = [
        (row.lang, window)
        for row in _sample_training_data(docs, config)
        for window in row.windows
    ]
    languages = tuple(sorted({lang for lang, _ in sample})) or (UNDETERMINED,)
    weights = init_weights(config.units, len(languages), rng)
    if len(languages) > 1:
        lang_to_index = {lang: index for index, lang in enumerate(languages)}
        windows, _ = _split_into_windows([window for _, window in sample])
        _train(
            weights,
            windows,
            np.array([lang_to_index[lang] for lang, _ in sample]),
            config,
            rng,
        )
    return LanguageModel(languages, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its mean-pooled probability ``score``, and ``lang_share``.

    ``lang_share`` is the fraction of bytes classified as that language, and is low for
    mixed-language text. Ties are broken alphabetically. Text with no letters gets 'und' and zeros.

    Returns one row per input row, including duplicates and rows with nulls; empty input gives
    empty output. Existing columns with the same names as the added ones are overwritten.
    """
    text = document_text()
    encoded = F.when(text.rlike(_LETTER_PATTERN), text).otherwise("").cast("binary")
    return with_struct_fields(
        docs, apply_in_batches(partial(_predict, model), _PREDICTION_TYPE, encoded)
    )


def _sample_training_data(docs: DataFrame, config: TrainingConfig) -> list:
    """Return rows of ``lang`` and ``windows``, collecting only the sampled documents' windows."""
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", document_text().alias("text")
    )
    lang_counts = materialize(
        labelled.groupBy("lang").count().hint("rebalance"), "language-sizes"
    )
    # Approximate rank of the document in a random ordering of its language's documents.
    approx_rank = deterministic_uniform("text", seed=config.seed) * F.col("count")
    # Allow well over an equal share, so sampling variance leaves no language underrepresented.
    rank_cutoff = 2 * config.max_documents / max(lang_counts.count(), 1) + 32

    num_bytes = F.octet_length("text")
    max_windows = config.windows_per_document
    stride = F.greatest(
        F.ceil(num_bytes / max_windows).cast("int"), F.lit(WINDOW_BYTES)
    )
    encoded = F.col("text").cast("binary")
    windows = F.transform(
        F.sequence(F.lit(1), num_bytes, stride),
        lambda start: encoded.substr(start, F.lit(WINDOW_BYTES)),
    )
    return (
        skew_aware_join(labelled, lang_counts, "lang", spread_by="text")
        .filter((approx_rank < rank_cutoff) & F.col("text").rlike(_LETTER_PATTERN))
        .select(approx_rank.alias("place"), "lang", windows.alias("windows"))
        .distinct()
        .orderBy("place", "lang")
        .limit(config.max_documents)
        .collect()
    )


def _train(
    weights: Weights,
    windows: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Update the weights in place with Adam, sampling all languages with equal probability."""
    sample_weights = 1 / np.bincount(labels)[labels]
    shape = (config.steps, config.windows_per_step)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, batch in enumerate(
        rng.choice(len(labels), shape, p=sample_weights / sample_weights.sum()), 1
    ):
        _, grads = loss_and_gradient(weights, windows[batch], labels[batch])
        grad_norm = float(np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        clip_factor = config.max_gradient_norm / max(
            grad_norm, config.max_gradient_norm
        )
        lr = config.learning_rate * (1 - (step - 1) / config.steps)
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (clip_factor * grad - m)
            v += 0.01 * (np.square(clip_factor * grad) - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    windows, text_indices = _split_into_windows(texts.to_pylist())
    prob_sums, votes = np.zeros((2, len(texts), len(model.languages)))
    for start in range(0, len(windows), WINDOWS_PER_BATCH):
        batch = slice(start, start + WINDOWS_PER_BATCH)
        probs = predict_probabilities(model.weights, windows[batch])
        is_predicted = (probs == probs.max(1, keepdims=True)) & (probs > 0)
        np.add.at(prob_sums, text_indices[batch], probs.sum(0).T)
        np.add.at(votes, text_indices[batch], is_predicted.sum(0).T)
    top_lang = prob_sums.argmax(1)

    def top_lang_share(sums: np.ndarray) -> np.ndarray:
        return sums[np.arange(len(texts)), top_lang] / np.maximum(sums.sum(1), 0.5)

    predictions = np.where(
        prob_sums.any(1), np.array(model.languages, object)[top_lang], UNDETERMINED
    )
    columns = [
        pa.array(predictions, pa.string()),
        top_lang_share(prob_sums),
        top_lang_share(votes),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "lang_share"])


def _split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return padded byte windows of shape (window, time) and the text index of each window."""
    padding = bytes([PADDING])
    padded = b"".join(
        part for t in texts for part in (t, padding * (-len(t) % WINDOW_BYTES))
    )
    window_counts = [-(-len(text) // WINDOW_BYTES) for text in texts]
    windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)
    return windows, np.repeat(np.arange(len(texts)), window_counts)
