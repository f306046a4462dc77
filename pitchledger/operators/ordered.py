"""Skew-aware window functions over ordered groups that may be too large for one task.

A standard window sorts each group in a single task. Here, hot groups are range-partitioned into
slices, the window runs within each slice, and cross-slice dependencies are resolved from a few
rows per slice. Other groups are not split. The results match those of a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pitchledger.functions.aggregates import named_columns, total
from pitchledger.functions.literals import struct_of
from pitchledger.operators.as_of import count_up_to
from pitchledger.operators.keyed import null_safe_join
from pitchledger.operators.skew import SAMPLE_SEED, HotKeys, find_hot_keys
from pitchledger.workspace import materialize

MAX_BROADCAST_SLICES = 500_000
# Rows sampled per slice boundary. Oversampling keeps the slice sizes balanced.
SAMPLES_PER_CUT = 16

# Slice index: increases with the sort order in a hot group, and is 0 in all other groups.
_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must be unique per group."""

    sliced_rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot: HotKeys | None = None,
    ) -> OrderedGroups:
        """Slice the hot groups of ``df``. Pass ``hot`` to reuse hot keys from a cheaper scan."""
        if hot is None:
            hot = find_hot_keys(df, keys)
        if not hot:
            return cls(df.withColumn(_SLICE, F.lit(0)), keys, order, hot)
        df = materialize(df, "ordered-groups")
        boundaries, boundary_count = _sample_cuts(df, order, hot)
        with_boundaries_df = df.withColumn(
            "_cuts", F.when(F.expr(hot.condition), boundaries)
        )
        sliced_df = count_up_to(
            with_boundaries_df, _SLICE, "_cuts", struct_of(order), boundary_count
        )
        return cls(sliced_df.drop("_cuts"), keys, order, hot)

    @property
    def rows(self) -> DataFrame:
        return self.sliced_rows.drop(_SLICE)

    def with_running_sums(self, **exprs: str) -> OrderedGroups:
        """Add the running sum of each SQL expression within its group, treating nulls as 0."""
        running_window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_sums = {
            name: F.expr(f"sum(nvl({expr}, 0))").over(running_window)
            for name, expr in exprs.items()
        }
        summed_df = self.sliced_rows.withColumns(running_sums)
        if not self.hot:
            return replace(self, sliced_rows=summed_df)

        carry_exprs = {f"_carried_{name}": expr for name, expr in exprs.items()}
        joined_df = null_safe_join(
            summed_df, self._carry(carry_exprs), [*self.keys, _SLICE], "left"
        )
        adjusted_sums = {
            name: F.expr(f"{name} + nvl(_carried_{name}, 0)") for name in exprs
        }
        return replace(
            self, sliced_rows=joined_df.withColumns(adjusted_sums).drop(*carry_exprs)
        )

    def with_nearby(
        self,
        max_offset: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> OrderedGroups:
        """Add window columns that read at most ``max_offset`` preceding or following rows.

        ``build_columns`` takes a group's ordered window and returns the columns by name.
        """
        window = self._within_slice
        window_cols = dict(build_columns(window))
        if not self.hot:
            return replace(self, sliced_rows=self.sliced_rows.withColumns(window_cols))

        def is_near_boundary(offset: int) -> Column:
            preceding = F.lag(_SLICE, offset).over(window)
            following = F.lead(_SLICE, offset).over(window)
            return F.expr(self.hot.condition) & (
                preceding.isNull() | following.isNull()
            )

        boundary_flag = {"_is_seam": is_near_boundary(max_offset)}
        interior_df = self.sliced_rows.withColumns(window_cols | boundary_flag).filter(
            "NOT _is_seam"
        )
        boundary_context_df = (
            self.sliced_rows.filter(self.hot.condition)
            .withColumns(
                boundary_flag | {"_is_border": is_near_boundary(2 * max_offset)}
            )
            .filter("_is_border")
            .drop("_is_border")
        )
        group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        boundary_df = boundary_context_df.withColumns(
            dict(build_columns(group_window))
        ).filter("_is_seam")
        return replace(
            self, sliced_rows=interior_df.unionByName(boundary_df).drop("_is_seam")
        )

    @property
    def _within_slice(self) -> WindowSpec:
        slice_cols = [_SLICE] if self.hot else []
        return Window.partitionBy(*self.keys, *slice_cols).orderBy(*self.order)

    def _carry(self, exprs: Mapping[str, str]) -> DataFrame:
        """Return the totals of all preceding slices for each slice of a hot group."""
        hot_slices = self.sliced_rows.filter(self.hot.condition).groupBy(
            *self.keys, _SLICE
        )
        totals_df = hot_slices.agg(
            *named_columns(**{name: total(expr) for name, expr in exprs.items()})
        )
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_df = totals_df.withColumns(
            {name: F.sum(name).over(preceding_window) for name in exprs}
        )
        max_slices = len(self.hot.hashes) * (self.hot.pieces + 1)
        return F.broadcast(carry_df) if max_slices <= MAX_BROADCAST_SLICES else carry_df


def _sample_cuts(
    df: DataFrame, order: Sequence[str], hot: HotKeys
) -> tuple[Column, int]:
    """Return a sorted array literal of at most ``hot.pieces`` slice boundaries, and its length.

    Any boundaries give the same result provided every use sees the same ones, hence the literal.
    """
    sort_keys_df = df.filter(hot.condition).select(*order)
    sample_size = SAMPLES_PER_CUT * hot.pieces
    sample_df = sort_keys_df.sample(
        min(1.0, sample_size / hot.estimated_rows), SAMPLE_SEED
    )
    sorted_expr = f"sort_array(collect_list({struct_of(order)}))"
    boundaries_json, boundary_count = (
        sample_df.limit(2 * sample_size)
        .selectExpr(
            f"{sorted_expr} AS sample", f"ceil(count(*) / {hot.pieces}) AS stride"
        )
        .selectExpr("filter(sample, (position, n) -> n % stride = 0) AS cuts")
        .selectExpr("to_json(cuts)", "size(cuts)")
        .first()
    )
    return (
        F.from_json(F.lit(boundaries_json), ArrayType(sort_keys_df.schema)),
        boundary_count,
    )
