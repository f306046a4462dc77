"""Source mixing to target weights using Pareto order sampling (Rosén, 1997).

Each source first contributes as many *whole copies* of its documents as fit within its target. The
remainder is sampled without replacement, with inclusion probabilities that grow with document
size. Documents whose probability reaches 1 are always selected. The others are ranked by their
random odds divided by their inclusion odds, and a fixed number with the lowest ranks is selected.

Document sizes vary widely, so a fixed document count does not guarantee a fixed word count. The
sample is therefore stratified by size, and sample sizes are allocated up front so that the strata
together meet the target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchledger.functions.aggregates import named_columns
from pitchledger.llm.columns import (
    document_text,
    pack_rows,
    deterministic_uniform,
    unpack_rows,
    word_count,
)
from pitchledger.llm.numbering import number_rows
from pitchledger.operators.skew import skew_aware_join
from pitchledger.workspace import materialize

# Document sizes within a stratum differ by less than a factor of sqrt(2).
_SIZE_CLASS = "int(floor(2 * log2(size + 1)))"
# ``origin`` wraps the source in a struct to make it a null-safe join key.
_STRATUM_KEYS = ["origin", "size_class"]
_PARETO_RANK = "try_divide(draw / (1 - draw), try_divide(inclusion, 1 - inclusion))"
_IS_SAMPLING_CANDIDATE = "inclusion > 0 AND inclusion < 1"


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning ``weights`` round-robin in code point order, null last."""
    source = F.col("source")
    sources, _ = number_rows(docs.select(source).distinct(), source.isNull(), source)
    weight_index = (F.col("row_number") % len(weights)).cast("int")
    return sources.select(
        source, F.lit([float(w) for w in weights])[weight_index].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_copies: int = 3,
    size_exponent: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """Add ``size`` (word count), the per-source ``source_size`` and ``target``, and ``copies``.

    A budget of ``budget_share`` times the total word count is split between sources according to
    ``weights`` (source, weight). Each target is capped at ``max_copies`` times the source's size,
    and the excess is redistributed. Sources without a finite, positive weight get a target of
    zero; null is treated as a regular source. Inclusion probabilities are proportional to
    ``size ** size_exponent``.

    Sampling uses a hash of the seed, document id and text, so it is deterministic, and rows with
    the same id and text get the same copy count. Documents with no words get only the whole
    copies. The text is scanned twice and joined only to the sampling plan, which has one row per
    source and stratum.

    Returns one row per input row, including duplicates and rows with nulls; empty input gives
    empty output. Existing columns with the same names as the added ones are overwritten.
    """
    with_copies = _with_copy_counts(
        docs, weights, budget_share, max_copies, size_exponent, seed
    )
    return unpack_rows(with_copies, "size", "source_size", "target", "copies")


def sample_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_copies: int = 3,
    size_exponent: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """Return the mixed dataset, with one row per document copy assigned by ``mix_sources``."""
    with_copies = _with_copy_counts(
        docs, weights, budget_share, max_copies, size_exponent, seed
    )
    return unpack_rows(
        with_copies.select("doc", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _with_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_copies: int,
    size_exponent: float,
    seed: int,
) -> DataFrame:
    packed = pack_rows(
        docs,
        origin=F.struct(F.col("source").cast("string").alias("source")),
        size=F.explode(F.array(word_count(document_text()))),
        draw=deterministic_uniform("doc_id", "text", seed=seed),
    ).withColumn("size_class", F.expr(_SIZE_CLASS))
    doc_sizes = materialize(packed.drop("doc"), "mix-sizes")
    histogram = doc_sizes.groupBy(*_STRATUM_KEYS, "size").count()
    size_weight = F.when(
        F.col("size") > 0, F.pow("size", float(size_exponent))
    ).otherwise(0.0)
    inclusion_prob = F.col("scale") * size_weight

    targets = _compute_source_targets(doc_sizes, weights, budget_share, max_copies)
    scaled = _with_inclusion_scale(histogram.join(targets, "origin"), size_weight)
    strata = materialize(
        _allocate_sample_sizes(scaled.withColumn("inclusion", inclusion_prob)),
        "mix-strata",
    )
    candidates = skew_aware_join(doc_sizes, strata, _STRATUM_KEYS, spread_by="draw")
    cutoffs = _compute_rank_cutoffs(candidates.withColumn("inclusion", inclusion_prob))
    plan = materialize(
        strata.join(cutoffs, _STRATUM_KEYS, "left").hint("rebalance"), "mix-plan"
    )

    is_sampled = f"if({_IS_SAMPLING_CANDIDATE}, ({_PARETO_RANK} <= cutoff) IS TRUE, inclusion >= 1)"
    return (
        skew_aware_join(
            packed, plan, _STRATUM_KEYS, "left", spread_by="draw", hot=doc_sizes
        )
        .withColumn("inclusion", inclusion_prob)
        .withColumn("copies", F.expr(f"whole_copies + int({is_sampled})"))
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` and the ``whole_copies`` that fit in it."""
    raw_weight = F.col("weight").cast("double")
    valid_weights = weights.filter((raw_weight > 0) & (raw_weight < math.inf))
    weights_by_source = valid_weights.groupBy(
        F.struct(F.col("source").cast("string").alias("source"))
    )
    sources = (
        doc_sizes.groupBy("origin")
        .agg(*named_columns(source_size="sum(size)"))
        .join(
            weights_by_source.agg(F.max(raw_weight)).toDF("origin", "weight"),
            "origin",
            "left",
        )
        .fillna({"weight": 0.0})
    )
    sources = materialize(sources.hint("rebalance"), "mix-sources")
    size = F.col("source_size")
    weight = F.col("weight")
    cap = max_copies * size

    # Water-filling: the rate (words per unit of weight) rises whenever a source reaches its cap.
    rate, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= rate * weight
        remaining_budget = budget_share * F.sum(size) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        rate_expr = F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        num_capped, next_rate = sources.agg(F.count_if(is_capped), rate_expr).first()
        if num_capped == prev_num_capped or next_rate is None:
            break
        rate = max(rate, next_rate)
        prev_num_capped = num_capped
    return sources.withColumn("target", F.least(cap, rate * weight)).withColumn(
        "whole_copies", F.expr("int(floor(target / greatest(source_size, 1)))")
    )


def _with_inclusion_scale(histogram: DataFrame, size_weight: Column) -> DataFrame:
    """Add the per-source ``scale`` at which the expected word count meets the remaining target.

    The inclusion probability is ``min(1, scale * size_weight)``. Each size yields a candidate scale
    by assuming that all larger documents are selected and the rest supply the remaining words. The
    largest candidate is the solution. The histogram has one row per source and distinct size,
    regardless of the number of documents.
    """
    words = F.col("size") * F.col("count")
    source_window = Window.partitionBy("origin")
    cumulative_window = source_window.orderBy("size")
    remaining_target = F.col("target") - F.col("whole_copies") * F.col("source_size")
    larger_doc_words = F.col("source_size") - F.sum(words).over(cumulative_window)
    candidate_scale = F.try_divide(
        remaining_target - larger_doc_words,
        F.sum(words * size_weight).over(cumulative_window),
    )
    scale = F.coalesce(F.max("proposal").over(source_window), F.lit(0.0))
    return histogram.withColumn("proposal", candidate_scale).withColumn("scale", scale)


def _allocate_sample_sizes(histogram: DataFrame) -> DataFrame:
    """Return each stratum's ``sample_size`` along with its source-level columns.

    Strata are processed in descending order of document size, and the rounding error in words is
    carried over to the next stratum. A source has at most 128 strata.
    """
    source_cols = ["origin", "source_size", "target", "whole_copies", "scale"]
    candidate_filter = f"FILTER (WHERE {_IS_SAMPLING_CANDIDATE})"
    strata = histogram.groupBy(*source_cols, "size_class").agg(
        *named_columns(
            members=f"nvl(sum(count) {candidate_filter}, 0)",
            words=f"nvl(sum(count * inclusion * size) {candidate_filter}, 0)",
            expected=f"sum(count * inclusion) {candidate_filter}",
        )
    )
    mean_size = F.expr("nvl(words / expected, 1) AS typical_size")
    stratum_struct = F.struct("size_class", "members", "words", mean_size)
    sorted_strata = F.sort_array(F.collect_list(stratum_struct), asc=False)

    def allocate(acc: Column, stratum: Column) -> Column:
        target_words = acc.owed + stratum.words
        # Round twice so that floating-point summation error cannot decide a tie.
        rounded_count = F.round(F.round(target_words / stratum.typical_size, 6)).cast(
            "long"
        )
        sample_size = F.greatest(F.least(rounded_count, stratum.members), F.lit(0))
        allocation = F.struct(
            stratum.size_class.alias("size_class"), sample_size.alias("sample_size")
        )
        residual = target_words - sample_size * stratum.typical_size
        return F.struct(
            residual.alias("owed"), F.array_append(acc.sizes, allocation).alias("sizes")
        )

    initial = F.struct(F.lit(0.0), F.array()).cast(
        "struct<owed: double, sizes: array<struct<size_class: int, sample_size: bigint>>>"
    )
    strata_by_source = strata.groupBy(*source_cols).agg(sorted_strata.alias("strata"))
    return strata_by_source.select(
        *source_cols, F.inline(F.aggregate("strata", initial, allocate).sizes)
    )


def _compute_rank_cutoffs(candidates: DataFrame) -> DataFrame:
    """Return the Pareto rank of the last sampled document in each stratum.

    To avoid sorting a whole stratum, ranks are binned into bands and only the band containing the
    cutoff is searched. Both steps sort roughly sqrt(sample_size) rows.
    """
    ranked = (
        candidates.filter(f"{_IS_SAMPLING_CANDIDATE} AND sample_size > 0")
        .selectExpr(*_STRATUM_KEYS, "sample_size", f"{_PARETO_RANK} AS rank")
        .withColumn("band", F.expr("floor(ln(rank) * sqrt(sample_size) / 2)"))
    )
    cutoff_band = ranked.drop("sample_size").join(
        _find_sample_boundary(ranked, "band"), [*_STRATUM_KEYS, "band"]
    )
    return _find_sample_boundary(cutoff_band, "rank").selectExpr(
        *_STRATUM_KEYS, "rank AS cutoff"
    )


def _find_sample_boundary(df: DataFrame, order_col: str) -> DataFrame:
    """Return each stratum's last sampled ``order_col`` value and its remaining ``sample_size``."""
    counts = df.groupBy(*_STRATUM_KEYS, "sample_size", order_col).count()
    preceding_count = F.sum("count").over(
        Window.partitionBy(*_STRATUM_KEYS).orderBy(order_col)
    ) - F.col("count")
    remaining = counts.withColumn("sample_size", F.col("sample_size") - preceding_count)
    return remaining.filter("sample_size BETWEEN 1 AND count").drop("count")
