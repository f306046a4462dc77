"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

Based on Yao, Li and Kumar (2010). A point's neighbours on a Z-order curve give an upper bound on
the distance to its k-th nearest neighbour. A grid with cells sized to that bound then finds every
point within it. Dense regions use fine grids and outliers coarse ones, and only a few points can
share a cell at their own grid level, so the cost stays close to linear for any distribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from pitchledger.functions.literals import identifier, struct_of
from pitchledger.operators.ordered import OrderedGroups
from pitchledger.operators.skew import skew_aware_join, partition_count
from pitchledger.workspace import materialize

MAX_DIMENSIONS = 5
# The Z-order curve has a coordinate resolution of 2^-32.
FRACTION_BITS = 32
# Points closer than this are treated as ties, so any k of them are valid nearest neighbours.
TIE_DISTANCE = 2.0**-30


def nearest_neighbours(
    df: DataFrame, key: str, coordinate_cols: Sequence[str], k: int, *, within: str
) -> DataFrame:
    """Return each row's ``k`` nearest neighbours, excluding itself, as (id, neighbour_id, distance).

    Neighbours have the same non-null ``within`` value, and distance is Euclidean. The coordinates
    must be finite. If a group has fewer than ``k`` other rows, all of them are returned.
    """
    if len(coordinate_cols) > MAX_DIMENSIONS:
        raise ValueError(f"A grid search suits at most {MAX_DIMENSIONS} dimensions")
    axes = [f"x{axis}" for axis in range(len(coordinate_cols))]
    points_df = df.filter(f"{identifier(within)} IS NOT NULL").selectExpr(
        f"{identifier(key)} AS id",
        f"{identifier(within)} AS grp",
        *(
            f"double({identifier(name)}) AS {axis}"
            for name, axis in zip(coordinate_cols, axes)
        ),
    )
    points_df = materialize(points_df, "points")
    bounds_df = materialize(_nearest_on_curve(points_df, axes, k), "curve-neighbours")

    ties_df = bounds_df.filter(f"radius < {TIE_DISTANCE}").selectExpr(
        "id", "inline(nearest)"
    )
    candidates_df = _within_radius(
        bounds_df.filter(f"radius >= {TIE_DISTANCE}"), points_df, axes
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id) AS place"
    )
    top_k_df = (
        candidates_df.selectExpr("*", rank_expr).filter(f"place <= {k:d}").drop("place")
    )
    return top_k_df.unionByName(ties_df)


def _nearest_on_curve(points_df: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Add each point's k ``nearest`` Z-order neighbours and their maximum distance, ``radius``."""
    z_order_exprs = _z_order_words(axes)
    z_order_df = points_df.selectExpr(
        "*",
        f"{struct_of(['id', *axes])} AS point",
        *(f"{expr} AS {name}" for name, expr in z_order_exprs.items()),
    )
    max_offset = 2 * k

    def collect_neighbours(window: WindowSpec) -> dict[str, Column]:
        return {
            "around": F.collect_list("point").over(
                window.rowsBetween(-max_offset, max_offset)
            )
        }

    neighbours_df = (
        OrderedGroups.of(z_order_df, ["grp"], [*z_order_exprs, "id"])
        .with_nearby(max_offset, collect_neighbours)
        .rows
    )
    neighbour_struct = (
        f"struct({_distance(axes, 'other.')} AS distance, other.id AS neighbour_id)"
    )
    sorted_expr = f"sort_array(transform(filter(around, other -> other.id != id), other -> {neighbour_struct}))"
    nearest_df = neighbours_df.selectExpr(
        "id", "grp", *axes, f"slice({sorted_expr}, 1, {k:d}) AS nearest"
    )
    return nearest_df.selectExpr("*", "array_max(nearest.distance) AS radius")


def _z_order_words(axes: Sequence[str]) -> dict[str, str]:
    """Build SQL to interleave the fixed-point coordinate bits into BIGINTs, most significant first.

    Parsing a number's binary digits in base 2^d spaces its bits d positions apart.
    """
    bits_per_axis = 63 // len(axes)

    def spread_bits(axis: str, shift: int) -> str:
        fixed_point = f"floor({axis} * {2**FRACTION_BITS}D)"
        unsigned = (
            f"least(greatest({fixed_point}, {-(2**62)}L), {2**62 - 1}L) + {2**62}L"
        )
        binary_digits = (
            f"bin(shiftright({unsigned}, {shift}) & {2**bits_per_axis - 1}L)"
        )
        return f"bigint(conv({binary_digits}, {2 ** len(axes)}, 10))"

    return {
        f"z{shift}": " | ".join(
            f"shiftleft({spread_bits(axis, shift)}, {i})" for i, axis in enumerate(axes)
        )
        for shift in reversed(range(0, 63, bits_per_axis))
    }


def _within_radius(
    queries_df: DataFrame, points_df: DataFrame, axes: Sequence[str]
) -> DataFrame:
    """Return all other points within each query point's ``radius``.

    Each query uses the finest grid (cell width 2^level) on which its search region spans at most
    two cells per axis.
    """
    # Pad the radius so rounding errors cannot exclude a point exactly on the boundary.
    padded_radius = "radius * 1.000001"
    probes_df = queries_df.selectExpr(
        "id", "grp", *axes, "radius", f"ceil(log2(2 * {padded_radius})) AS level"
    )
    levels = probes_df.selectExpr("collect_set(level)").scalar()
    for axis in axes:
        min_cell, max_cell = (
            f"floor(({axis} {sign} {padded_radius}) / pow(2, level))" for sign in "-+"
        )
        probes_df = probes_df.selectExpr(
            "*", f"explode(sequence({min_cell}, {max_cell})) AS cell_{axis}"
        )

    # Repartition first, because the explode expands each point into one row per level.
    repartitioned_df = points_df.repartition(
        partition_count(points_df.sparkSession), "id"
    )
    grid_df = repartitioned_df.withColumn("level", F.explode(levels)).selectExpr(
        "id AS neighbour_id",
        "grp",
        "level",
        *(f"floor({axis} / pow(2, level)) AS cell_{axis}" for axis in axes),
        *(f"{axis} AS other_{axis}" for axis in axes),
    )
    join_keys = ["grp", "level", *(f"cell_{axis}" for axis in axes)]
    distance_expr = _distance(axes, "other_")
    return (
        skew_aware_join(
            grid_df,
            materialize(probes_df, "grid-probes"),
            join_keys,
            spread_by="neighbour_id",
        )
        .filter(f"id != neighbour_id AND {distance_expr} <= radius")
        .selectExpr("id", "neighbour_id", f"{distance_expr} AS distance")
    )


def _distance(axes: Sequence[str], other_prefix: str) -> str:
    squared_diffs = (
        f"({axis} - {other_prefix}{axis}) * ({axis} - {other_prefix}{axis})"
        for axis in axes
    )
    return f"sqrt({' + '.join(squared_diffs)})"
