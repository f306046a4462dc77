"""Row validity intervals for a keyed table across a series of deliveries.

Applying deliveries sequentially reads and writes the stored table once per delivery. A timeline
instead assigns each row a validity interval in a single pass, so the snapshot after any delivery
can be obtained with a filter.

``valid_from`` is the delivery that introduced a row, or null for a previously stored row.
``valid_to`` is the delivery that superseded it, or null if it is current. ``lines`` has the stored
columns, ``delivery_id``, and the ``order_by`` columns, which break ties within a key and delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.literals import identifier, struct_of
from pitchledger.operators.keyed import null_safe_join, deduplicate_keep_last
from pitchledger.operators.skew import find_hot_keys, fits_broadcast
from pitchledger.operators.sparse import KeyBloomFilter

_NO_DELIVERY = "CAST(NULL AS bigint)"


def stored_spans(stored: DataFrame, lines: DataFrame, key: str) -> DataFrame:
    """Return stored rows with validity intervals ending at the first delivery of their key.

    The stored table is joined only to the delivered keys, avoiding a shuffle when they can be
    broadcast. Otherwise, only rows that pass a Bloom filter of those keys are shuffled.
    """
    first_deliveries = lines.groupBy(key).agg(F.expr("min(delivery_id) AS valid_to"))
    states = _stored_states(stored)
    keys = lines.select(key)
    bloom_filter = (
        None
        if fits_broadcast(first_deliveries)
        else KeyBloomFilter.if_useful(stored, keys)
    )
    if bloom_filter is None:
        return null_safe_join(states, first_deliveries, [key], "left")
    joined = null_safe_join(
        bloom_filter.candidates(states), first_deliveries, [key], "left"
    )
    return joined.union(
        bloom_filter.others(states).selectExpr("*", f"{_NO_DELIVERY} AS valid_to")
    )


def delivered_spans(
    lines: DataFrame,
    columns: Sequence[str],
    key: str,
    order_by: Sequence[str],
    *,
    single_delivery: bool = False,
) -> DataFrame:
    """Return deduplicated lines with validity intervals ending at their key's next delivery."""
    if single_delivery:
        deduplicated = _as_states(
            deduplicate_keep_last(lines, [key, "delivery_id"], order_by), columns
        )
        return deduplicated.selectExpr("*", f"{_NO_DELIVERY} AS valid_to")
    deduplicated = _deduplicate_states(
        _candidate_states(lines, columns, key, order_by), key, order_by
    )
    return deduplicated.selectExpr(
        "*", f"lead(valid_from) {_state_window(key)} AS valid_to"
    )


def snapshot_spans(
    stored: DataFrame, lines: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return all rows with validity intervals, for snapshot deliveries that resend most keys.

    ``is_repeated`` is true when the next row for the key is identical.
    """
    row_struct = struct_of(stored.columns)
    return _all_states(stored, lines, key, order_by).selectExpr(
        "*",
        f"lead(valid_from) {_state_window(key)} AS valid_to",
        f"lead({row_struct}) {_state_window(key)} <=> {row_struct} AS is_repeated",
    )


def row_transitions(
    stored: DataFrame, lines: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return each row state with ``valid_from`` and its prior state in the ``previous`` struct."""
    previous_expr = f"lag({struct_of(stored.columns)}) {_state_window(key)} AS previous"
    return _all_states(stored, lines, key, order_by).selectExpr("*", previous_expr)


def row_versions(
    stored: DataFrame, lines: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Build a Type 2 slowly changing dimension with a numbered version for each change."""
    changes = row_transitions(stored, lines, key, order_by).filter(
        f"NOT previous <=> {struct_of(stored.columns)}"
    )
    return changes.selectExpr(
        *map(identifier, stored.columns),
        f"row_number() {_state_window(key)} AS version_no",
        "valid_from",
        f"lead(valid_from) {_state_window(key)} AS valid_to",
    )


def _state_window(key: str) -> str:
    """Return the window clause over a key's states: at most one per delivery, plus one stored."""
    return f"OVER (PARTITION BY {identifier(key)} ORDER BY valid_from NULLS FIRST)"


def _all_states(
    stored: DataFrame, lines: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    candidates = _candidate_states(lines, stored.columns, key, order_by)
    states = _stored_states(stored).unionByName(candidates, allowMissingColumns=True)
    return _deduplicate_states(states, key, order_by)


def _stored_states(stored: DataFrame) -> DataFrame:
    return stored.selectExpr("*", f"{_NO_DELIVERY} AS valid_from")


def _as_states(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    return lines.selectExpr(*map(identifier, columns), "delivery_id AS valid_from")


def _candidate_states(
    lines: DataFrame, columns: Sequence[str], key: str, order_by: Sequence[str]
) -> DataFrame:
    """Convert lines to states with their ``order_by`` columns, deduplicating hot keys early."""
    if not fits_broadcast(lines) and (hot_keys := find_hot_keys(lines, [key])):
        deduplicated = deduplicate_keep_last(
            lines.filter(hot_keys.condition), [key, "delivery_id"], order_by
        )
        lines = lines.filter(f"NOT {hot_keys.condition}").union(deduplicated)
    return _as_states(lines, [*columns, *order_by])


def _deduplicate_states(
    states: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Keep the stored rows and the last line for each key and delivery.

    The output is partitioned and sorted as ``_state_window`` requires, so both share one shuffle.
    """
    sort_columns = ", ".join(["valid_from", *map(identifier, order_by)])
    next_valid_from = f"lead(valid_from) OVER (PARTITION BY {identifier(key)} ORDER BY {sort_columns})"
    flagged = states.selectExpr("*", f"{next_valid_from} = valid_from AS _is_beaten")
    return flagged.filter("_is_beaten IS NOT TRUE").drop("_is_beaten", *order_by)
