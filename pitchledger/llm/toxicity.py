"""Toxicity scoring from the log-likelihood ratio of toxic and non-toxic language models.

Words are lowercased runs of letters and digits, each represented by a 64-bit hash.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.by_text import join_by_text, text_digest
from pitchledger.llm.columns import (
    limit_arrow_batch_size,
    document_text,
    apply_in_batches,
    pack_rows,
    unpack_rows,
)
from pitchledger.llm.kneser_ney import CLASSES, Smoothing, compute_log_ratio_terms
from pitchledger.llm.labels import get_binary_labels, bounded_sample
from pitchledger.operators.joins import union_all
from pitchledger.workspace import materialize

MAX_LABELS = 1_000_000
TERMS_PER_PASS = 2_000_000
# Each task pre-aggregates bigrams for about this many words at a time, then emits smaller batches.
GROUP_WORDS = 1_000_000
BATCH_BIGRAMS = 50_000

_WORD_PATTERN = re.compile(r"[^\W_]+")
# Sentinels: the start-of-text context, and the wildcard that matches any word in a term.
_START, _ANY = 1, 0
_HASH_FACTOR = np.int64(0x5851F42D4C957F2D)
# Per-word log ratios above roughly this magnitude are compressed before calibration, because
# very short texts produce extreme values.
_RATIO_SCALE = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """The log ratio from ``compute_log_ratio_terms``, with its logistic calibration parameters."""

    constant: float
    terms: DataFrame
    slope: float = 0.0
    intercept: float = 0.0


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    smoothing: Smoothing = Smoothing(),
    max_labels: int = MAX_LABELS,
) -> ToxicityModel:
    """Fit and calibrate the model on all bigrams of the documents labelled in ``column``.

    Labels are downsampled to at most ``max_labels`` so they can be broadcast, which avoids
    shuffling the text. Calibration weights both classes equally, so a score of 0.5 means the
    evidence favours neither. If either class has no examples, every text with words scores 0.5.
    """
    limit_arrow_batch_size(docs.sparkSession)
    binary_labels = materialize(get_binary_labels(labels, column), "toxicity-labels")
    binary_labels = F.broadcast(bounded_sample(binary_labels, "doc_id", max_labels))
    examples = docs.select("doc_id", document_text().alias("text")).join(
        binary_labels, "doc_id"
    )
    bigram_counts = (
        examples.select("text", "label")
        .mapInArrow(_count_bigrams, "word long, context long, toxic int, ordinary int")
        .groupBy("word", "context")
        .agg(*(F.sum(name).alias(name) for name in CLASSES))
    )
    constant, terms = compute_log_ratio_terms(
        materialize(bigram_counts, "bigram-counts"), smoothing
    )
    model = ToxicityModel(constant, materialize(terms, "toxicity-terms"))

    # Safe to collect: rounding leaves at most a few thousand distinct compressed ratios.
    scored_df = score_toxicity(examples, model).where("log_ratio IS NOT NULL")
    histogram = (
        scored_df.groupBy(F.round(_compress_ratio("log_ratio"), 2), "label")
        .count()
        .collect()
    )
    slope, intercept = _fit_logistic_curve(
        np.array(sorted(histogram), float).reshape(-1, 3)
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, terms_per_pass: int = TERMS_PER_PASS
) -> DataFrame:
    """Add ``log_ratio`` (toxic minus non-toxic log-likelihood per word) and ``score``.

    The score ranges from 0 to 1 and increases with the ratio. Text without words gets a null ratio
    and a score of 0. Each task holds about ``terms_per_pass`` terms in memory. The ratio is a sum
    over terms, so larger models are applied in multiple passes with the same result. Each extra
    pass rescans the texts and writes one partial ratio per distinct text.

    Returns one row per input row, including duplicates and rows with nulls; empty input gives empty
    output. Existing columns with the same names as the added ones are overwritten.
    """
    num_passes = max(1, -(-model.terms.count() // terms_per_pass))
    bucket = F.pmod(F.xxhash64("context", "word"), F.lit(num_passes))
    partial_ratios = (
        _partial_log_ratio(model.terms.where(bucket == i)) for i in range(num_passes)
    )
    packed_df = pack_rows(
        docs, log_ratio=F.explode(F.array(model.constant + next(partial_ratios)))
    )
    partial_dfs = [
        materialize(
            docs.select(text_digest(), ratio.alias("part")).distinct(), "toxicity-parts"
        )
        for ratio in partial_ratios
    ]
    if partial_dfs:
        packed_df = _add_partial_log_ratios(packed_df, docs, union_all(partial_dfs))
    logit = model.slope * _compress_ratio("log_ratio") + model.intercept
    score = F.coalesce(1 / (1 + F.exp(-logit)), F.lit(0.0))
    return unpack_rows(packed_df.withColumn("score", score), "log_ratio", "score")


def _partial_log_ratio(terms: DataFrame) -> Column:
    """Return the contribution of one bucket of terms to the log ratio of ``text``."""
    context, word, weight = map(np.asarray, terms.fillna(_ANY).toArrow().columns)
    mean_weights = partial(
        _mean_weights, pd.Index(_keys(context, word)), np.append(weight, 0)
    )
    return apply_in_batches(mean_weights, "double", document_text())


def _add_partial_log_ratios(
    packed_df: DataFrame, docs: DataFrame, partials_df: DataFrame
) -> DataFrame:
    """Add ``partials_df`` (digest, part), with one row per text and extra pass, to ``log_ratio``."""
    # Sort before summing so the floating-point result does not depend on row order.
    total = F.expr(
        "aggregate(sort_array(collect_list(part)), 0D, (total, part) -> total + part)"
    )
    joined = join_by_text(
        packed_df, docs, partials_df.groupBy("digest").agg(total.alias("more"))
    )
    return joined.selectExpr("doc", "log_ratio + more AS log_ratio")


def _compress_ratio(ratio_col: str) -> Column:
    return F.asinh(F.col(ratio_col) / _RATIO_SCALE)


def _fit_logistic_curve(histogram: np.ndarray) -> tuple[float, float]:
    """Fit slope and intercept to (value, label, count) rows by Newton's method with an L2 penalty."""
    value, label, count = histogram.T
    class_counts = np.bincount(label.astype(int), count, 2)
    if not class_counts.all():
        return 0.0, 0.0
    weight = count * class_counts.mean() / class_counts[label.astype(int)]
    inputs = np.stack([value, np.ones_like(value)])
    ridge = 0.01
    coefs = np.zeros(2)
    for _ in range(50):
        prob = np.exp(-np.logaddexp(0, -coefs @ inputs))
        gradient = inputs @ (weight * (prob - label)) + ridge * coefs
        hessian = (inputs * weight * prob * (1 - prob)) @ inputs.T + ridge * np.eye(2)
        coefs -= np.linalg.solve(hessian, gradient)
    return (float(coefs[0]), float(coefs[1])) if coefs[0] > 0 else (0.0, 0.0)


def _extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of (row index, context hash, word hash), with one entry per word."""

    def hash_words(text: pa.Scalar) -> np.ndarray:
        words = map(str.encode, _WORD_PATTERN.findall(text.as_py().lower()))
        return np.fromiter(
            chain([_START], map(xxhash.xxh3_64_intdigest, words)), np.uint64
        )

    hashes_by_text = list(map(hash_words, texts))
    hashes = np.concatenate([np.empty(0, np.uint64), *hashes_by_text]).view(np.int64)
    positions = np.flatnonzero(hashes != _START)
    return (
        np.cumsum(hashes == _START, dtype=np.int32)[positions] - 1,
        hashes[positions - 1],
        hashes[positions],
    )


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-class bigram document frequencies for each buffered group of texts."""
    buffer, row_offset = [], 0
    for batch in batches:
        row, context, word = _extract_bigrams(batch["text"])
        buffer.append(
            (word, context, row + row_offset, batch["label"].to_numpy()[row] == 1)
        )
        row_offset += len(batch)
        if sum(len(chunk[0]) for chunk in buffer) >= GROUP_WORDS:
            yield from _count_group_bigrams(buffer)
            buffer, row_offset = [], 0
    if buffer:
        yield from _count_group_bigrams(buffer)


def _count_group_bigrams(group: list[tuple[np.ndarray, ...]]) -> list[pa.RecordBatch]:
    word, context, row, is_toxic = map(np.concatenate, zip(*group))
    order = np.lexsort((context, word))
    for column in (word, context, row, is_toxic):
        column[:] = column[order]
    is_new_bigram = np.ones(len(row), bool)
    is_new_bigram[1:] = (word[1:] != word[:-1]) | (context[1:] != context[:-1])
    is_first_in_text = is_new_bigram | (row != np.roll(row, 1))
    starts = np.flatnonzero(is_new_bigram)
    columns = {"word": word[starts], "context": context[starts]}
    for name, class_mask in zip(CLASSES, (is_toxic, ~is_toxic)):
        columns[name] = np.add.reduceat(
            is_first_in_text & class_mask, starts, dtype=np.int32
        )
    return pa.table(columns).to_batches(BATCH_BIGRAMS)


def _mean_weights(index: pd.Index, weights: np.ndarray, texts: pa.Array) -> pa.Array:
    """Return each text's matching term weights averaged over its words, or null if it has none.

    ``weights`` must end with a zero, so keys missing from ``index`` (position -1) add nothing.
    """
    row, context, word = _extract_bigrams(texts)
    wildcard = np.full_like(word, _ANY)
    terms = ((wildcard, word), (context, wildcard), (context, word))
    word_weights = sum(weights[index.get_indexer(_keys(*term))] for term in terms)
    word_counts = np.bincount(row, minlength=len(texts))
    return pa.array(
        np.bincount(row, word_weights, len(texts)) / np.maximum(word_counts, 1),
        mask=word_counts == 0,
    )


def _keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return context * _HASH_FACTOR + word
