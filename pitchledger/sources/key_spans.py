"""Build pushdown predicates from the integer key ranges in a batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.literals import identifier, literal

# Keys are bucketed into blocks of 2 ** FINEST_BITS, widened until MAX_BLOCKS cover all keys.
FINEST_BITS = 12
MAX_BLOCKS = 8192


@dataclass(frozen=True)
class KeySpans:
    """Sorted (min, max) ranges that cover every input key, and possibly other keys too."""

    spans: tuple[tuple[int, int], ...]
    has_null: bool

    @classmethod
    def of(cls, keys: DataFrame, column: str) -> KeySpans:
        for bits in range(FINEST_BITS, 64, 10):
            blocks_df = keys.groupBy(F.shiftright(column, bits)).agg(
                F.min(column), F.max(column)
            )
            blocks = blocks_df.orderBy(1).limit(MAX_BLOCKS + 1).collect()
            if len(blocks) <= MAX_BLOCKS:
                break
        spans = tuple((low, high) for block, low, high in blocks if block is not None)
        return cls(spans, has_null=len(spans) < len(blocks))

    def condition(self, column: str, max_terms: int, shift: int = 0) -> str:
        """Return a SQL predicate matching all keys, optionally right-shifted by ``shift`` bits.

        Spans are merged across the smallest gaps until at most ``max_terms`` remain. Gaps smaller
        than a block are always merged: they would add a comparison per row and rarely skip a page.
        """
        name, spans = identifier(column), self.spans
        gaps = {i: spans[i][0] - spans[i - 1][1] for i in range(1, len(spans))}
        by_gap = sorted(
            (i for i in gaps if gaps[i] >> FINEST_BITS), key=gaps.get, reverse=True
        )
        cuts = sorted({0, *by_gap[: max_terms - 1], len(spans)})
        bounds = (
            (spans[a][0] >> shift, spans[b - 1][1] >> shift)
            for a, b in zip(cuts, cuts[1:])
        )
        terms = [
            f"{name} >= {literal(low)} AND {name} <= {literal(high)}"
            for low, high in bounds
        ]
        return " OR ".join(
            [*dict.fromkeys(terms), f"{name} IS NULL" if self.has_null else "false"]
        )
