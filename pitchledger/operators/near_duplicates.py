"""Near-duplicate detection for strings within edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pitchledger.functions.aggregates import named_columns
from pitchledger.functions.literals import identifier, struct_of
from pitchledger.operators.graph import connected_components
from pitchledger.operators.pairs import many_to_many_join
from pitchledger.operators.skew import skew_aware_join
from pitchledger.workspace import materialize

# Variants of longer strings delete a segment instead of a code point, to keep the cost linear.
MAX_VARIANTS = 1024

_LINK = ("spelling", "other")


def one_edit_pairs(
    rows: DataFrame, key: str, text: str, *, within: Sequence[str]
) -> DataFrame:
    """Return (id_a, id_b, distance) for pairs of rows whose ``text`` is within edit distance 1.

    Both rows must have equal, non-null blocking keys (``within``), and ``id_a`` is the lower
    ``key``. An edit inserts, deletes or substitutes one code point.

    Two such strings become equal after deleting at most one code point from each (Mor and
    Fraenkel, 1982). Distinct strings are therefore joined on hashes of these deletion variants,
    and only the resulting candidate pairs are compared. Cost scales with the input and output
    size, not the block size.
    """
    members = rows.dropna(subset=[text, *within]).selectExpr(
        f"{identifier(key)} AS id",
        f"{struct_of(within)} AS block",
        f"{identifier(text)} AS text",
        f"xxhash64({struct_of(within)}, {identifier(text)}) AS spelling",
    )
    members = materialize(members, "spellings")
    candidates_df = materialize(_candidate_spelling_pairs(members), "spelling-links")

    left_df = many_to_many_join(
        members, candidates_df, ["spelling"], spread_by=("id", "other")
    ).selectExpr(
        "id AS id_a", "block AS block_a", "text AS text_a", "other AS spelling"
    )
    right_df = members.selectExpr(
        "id AS id_b", "block AS block_b", "text AS text_b", "spelling"
    )
    return (
        many_to_many_join(left_df, right_df, ["spelling"], spread_by=("id_a", "id_b"))
        .filter("id_a < id_b AND block_a = block_b")
        .filter(f"text_a = text_b OR {_is_one_edit('text_a', 'text_b')}")
        .selectExpr("id_a", "id_b", "int(text_a != text_b) AS distance")
    )


def one_edit_groups(
    rows: DataFrame, key: str, text: str, *, within: Sequence[str]
) -> DataFrame:
    """Return (id, lowest_id), mapping each row to the lowest key in its near-duplicate cluster.

    Clusters are the connected components of ``one_edit_pairs``. Identical strings are deduplicated
    first, so they are never paired with one another.
    """
    dedup_cols = [text, *within]
    members = rows.dropna(subset=dedup_cols)
    representatives_df = members.groupBy(*dedup_cols).agg(
        *named_columns(node=f"min({identifier(key)})")
    )
    representatives_df = materialize(representatives_df, "first-spellings")
    pairs_df = one_edit_pairs(representatives_df, "node", text, within=within)
    edges_df = materialize(
        pairs_df.selectExpr("id_a AS source", "id_b AS target"), "spelling-pairs"
    )
    nodes_df = edges_df.selectExpr("explode(array(source, target)) AS node").distinct()
    clusters_df = representatives_df.join(
        connected_components(nodes_df, edges_df), "node", "left"
    )
    return skew_aware_join(members, clusters_df, dedup_cols, spread_by=key).selectExpr(
        f"{identifier(key)} AS id", "nvl(component, node) AS lowest_id"
    )


def _is_one_edit(a: str, b: str) -> str:
    """Build a SQL predicate: two unequal strings match after one edit at their first mismatch.

    Avoids ``levenshtein``, which takes quadratic time on long strings even with a threshold.
    """
    mismatch_pos = f"array_position(zip_with(split({a}, ''), split({b}, ''), (x, y) -> x <=> y), false)"
    suffix_offsets = ((1, 1), (1, 0), (0, 1))
    suffix_condition = " OR ".join(
        f"substr({a}, at + {i}) = substr({b}, at + {j})" for i, j in suffix_offsets
    )
    return f"exists(array(int({mismatch_pos})), at -> {suffix_condition})"


def _candidate_spelling_pairs(members: DataFrame) -> DataFrame:
    """Return symmetric (spelling, other) pairs for strings that share a variant or are duplicated."""
    spellings_df = members.groupBy("spelling", "block", "text").count()
    variants_df = _deletion_variants(spellings_df).union(
        _segment_variants(spellings_df)
    )
    # Almost all variants belong to a single string; this aggregation drops them without a sort.
    shared_variants_df = (
        variants_df.groupBy("variant")
        .agg(*named_columns(is_shared="min(spelling) != max(spelling)"))
        .filter("is_shared")
    )
    matched_df = variants_df.join(
        materialize(shared_variants_df, "shared-variants"), "variant", "left_semi"
    ).distinct()
    matched_df = materialize(matched_df, "met-variants")
    pairs_df = many_to_many_join(
        matched_df, matched_df.toDF("variant", "other"), ["variant"], spread_by=_LINK
    )
    candidates_df = pairs_df.filter("spelling != other")
    exact_duplicates_df = spellings_df.filter("count > 1").select(
        "spelling", "spelling"
    )
    return candidates_df.select(*_LINK).distinct().union(exact_duplicates_df)


def _deletion_variants(spellings_df: DataFrame) -> DataFrame:
    """Hash each short string and every variant of it with one code point deleted."""
    return (
        spellings_df.filter(f"length(text) <= {MAX_VARIANTS}")
        .selectExpr("*", "explode(sequence(1, length(text) + 1)) AS at")
        .selectExpr("spelling", "xxhash64(block, overlay(text, '', at, 1)) AS variant")
    )


def _segment_variants(spellings_df: DataFrame) -> DataFrame:
    """Hash the prefix and suffix around each segment of a long string.

    One edit changes only one segment. The shorter string of a pair determines the segment
    boundaries, so each string is segmented for both its own length and its length minus one.
    """
    prefix_suffix_exprs = "left(text, at), right(text, span - at - width)"
    return (
        spellings_df.filter(f"length(text) >= {MAX_VARIANTS}")
        .selectExpr("*", "explode(array(length(text) - 1, length(text))) AS span")
        .selectExpr("*", f"int(ceil(span / {MAX_VARIANTS})) AS width")
        .selectExpr("*", "explode(sequence(0, span - 1, width)) AS at")
        .selectExpr(
            "spelling", f"xxhash64(block, span, at, {prefix_suffix_exprs}) AS variant"
        )
    )
