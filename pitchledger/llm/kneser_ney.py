"""Interpolated Kneser-Ney bigram models for toxic and ordinary text, with a shared backoff.

For a class c, a word w and the preceding word v (Kneser and Ney, 1995; Chen and Goodman, 1999):

    P_c(w | v) = max(C_c(v w) - D, 0) / C_c(v .) + backoff_c(v) * P_c(w)
    P_c(w)     = max(N_c(. w) - D, 0) / N_c(. .) + backoff_c    * P_shared(w)

C is a bigram's document frequency. N is the continuation count (the number of distinct words
preceding w), which duplicate documents cannot inflate. P_shared is estimated from the continuation
counts of both classes and reserves some probability mass for out-of-vocabulary words.

Class-specific counts are kept only for *discriminative* words, whose rates differ significantly
between the classes, and for their frequent bigrams. All other counts go to the backoff weights.
Both models fall back to the shared counts for those n-grams, so sampling noise from a small toxic
corpus does not outweigh the few informative words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.operators.joins import union_all
from pitchledger.operators.skew import skew_aware_join
from pitchledger.workspace import materialize

CLASSES = ("toxic", "ordinary")


@dataclass(frozen=True)
class Smoothing:
    """Smoothing and pruning parameters for the bigram models.

    Attributes:
        discount: Absolute discount D subtracted from every count, between 0 and 1.
        rate_ratio: A word is discriminative if its rate in one class exceeds this multiple of its
            rate in the other, with a log-likelihood ratio of at least ``min_evidence``.
        min_bigram_count: Minimum document frequency for a bigram to keep class-specific counts.
    """

    discount: float = 0.75
    rate_ratio: float = 4.0
    min_evidence: float = 2.0
    min_bigram_count: int = 2


def compute_log_ratio_terms(
    bigrams: DataFrame, smoothing: Smoothing
) -> tuple[float, DataFrame]:
    """Estimate both models from distinct ``bigrams`` (context, word, toxic, ordinary).

    Returns a constant and terms (context, word, weight). ``log P_toxic(w | v) - log P_ordinary(w |
    v)`` is the constant plus the weights, where present, of (null, w), (v, null) and (v, w). The
    shared probability of a non-discriminative word cancels out, so it is not stored.
    """
    constant, unigrams = _estimate_unigram_model(bigrams, smoothing)
    frequent = bigrams.filter(
        F.col("toxic") + F.col("ordinary") >= smoothing.min_bigram_count
    )
    discriminative = materialize(
        skew_aware_join(frequent, unigrams, "word", spread_by="context"),
        "telling-bigrams",
    )

    discounted_totals = discriminative.groupBy("context").agg(
        *(F.sum(_discounted_count(c, smoothing)).alias(f"kept_{c}") for c in CLASSES)
    )
    totals = bigrams.groupBy("context").agg(
        *(F.greatest(F.sum(c), F.lit(1)).alias(f"total_{c}") for c in CLASSES)
    )
    backoffs = {
        f"backoff_{c}": 1 - F.col(f"kept_{c}") / F.col(f"total_{c}") for c in CLASSES
    }
    contexts = materialize(
        discounted_totals.join(totals, "context").withColumns(backoffs),
        "telling-contexts",
    )

    def compute_lift(class_name: str) -> Column:
        """Return the ratio of the bigram's probability to its backoff-only probability."""
        backoff_prob = F.col(f"backoff_{class_name}") * F.col(f"p_{class_name}")
        return (
            1
            + _discounted_count(class_name, smoothing)
            / F.col(f"total_{class_name}")
            / backoff_prob
        )

    bigram_stats = skew_aware_join(
        discriminative, contexts, "context", spread_by="word"
    )
    terms = [
        bigram_stats.select(
            "context",
            "word",
            F.log(compute_lift("toxic") / compute_lift("ordinary")).alias("weight"),
        ),
        contexts.selectExpr(
            "context", "ln(backoff_toxic / backoff_ordinary) AS weight"
        ),
        unigrams.select(
            "word", (F.expr("ln(p_toxic / p_ordinary)") - constant).alias("weight")
        ),
    ]
    return constant, union_all(terms)


def _estimate_unigram_model(
    bigrams: DataFrame, smoothing: Smoothing
) -> tuple[float, DataFrame]:
    """Return the log ratio of the backoff weights and ``p_<class>`` per discriminative word."""
    continuations = bigrams.groupBy("word").agg(
        *(F.count_if(F.col(c) > 0).alias(c) for c in CLASSES),
        F.count("*").alias("shared"),
    )
    words = materialize(continuations, "continuation-counts")
    sum_exprs = (
        F.greatest(F.sum(name), F.lit(1)).alias(name) for name in (*CLASSES, "shared")
    )
    totals = words.agg(*sum_exprs, F.count("*").alias("words")).first()

    is_discriminative = _is_overrepresented(*CLASSES, totals, smoothing)
    is_discriminative |= _is_overrepresented(*reversed(CLASSES), totals, smoothing)
    discriminative = words.filter(is_discriminative)
    discounted_totals = discriminative.agg(
        *(F.sum(_discounted_count(c, smoothing)).alias(c) for c in CLASSES)
    ).first()
    backoff = {c: 1 - (discounted_totals[c] or 0) / totals[c] for c in CLASSES}

    # Distribute the discounted mass uniformly over the vocabulary plus one out-of-vocabulary token.
    pseudocount = smoothing.discount * totals.words / (totals.words + 1)
    shared_prob = (_discounted_count("shared", smoothing) + pseudocount) / totals.shared
    class_probs = (
        (_discounted_count(c, smoothing) / totals[c] + backoff[c] * shared_prob).alias(
            f"p_{c}"
        )
        for c in CLASSES
    )
    discriminative = materialize(
        discriminative.select("word", *class_probs).hint("rebalance"), "telling-words"
    )
    return math.log(backoff["toxic"] / backoff["ordinary"]), discriminative


def _is_overrepresented(
    class_name: str, other_class: str, totals, smoothing: Smoothing
) -> Column:
    """Compare a word's rate between classes with a one-sided binomial likelihood-ratio test."""
    class_count = F.col(class_name)
    other_count = F.col(other_class)
    scaled_total = smoothing.rate_ratio * totals[class_name]
    class_share = scaled_total / (scaled_total + totals[other_class])

    def llr_term(observed: Column, expected_share: float) -> Column:
        expected = (class_count + other_count) * expected_share
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    llr = llr_term(class_count, class_share) + llr_term(other_count, 1 - class_share)
    return (class_count > (class_count + other_count) * class_share) & (
        llr >= smoothing.min_evidence
    )


def _discounted_count(count_col: str, smoothing: Smoothing) -> Column:
    return F.greatest(F.col(count_col) - smoothing.discount, F.lit(0.0))
