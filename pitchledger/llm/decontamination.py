"""Detect documents that contain exact or near matches of benchmark passages.

The benchmark is the query set. It is indexed in blocks of bounded size, and each block is matched
against all documents within their existing partitions. This avoids shuffling q-grams and prevents
frequent ones from becoming hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pitchledger.llm.by_text import join_by_text, text_digest
from pitchledger.llm.columns import (
    document_text,
    apply_in_batches,
    pack_rows,
    unpack_rows,
)
from pitchledger.llm.qgram_index import MatchRule, PassageIndex
from pitchledger.operators.joins import union_all
from pitchledger.workspace import materialize

BLOCK_CHARS = 1_000_000
# Short texts are searched together, in groups of about this many characters.
GROUP_CHARS = 400_000

_LEAKS_TYPE = "array<struct<item_id: long, start: long, end: long, edits: long, coverage: double>>"
_LEAK_ARROW_TYPE = pa.struct(
    [
        *((name, pa.int64()) for name in ("item_id", "start", "end", "edits")),
        ("coverage", "double"),
    ]
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a ``leaks`` array with one entry per ``benchmark`` item (item_id, text) the text matches.

    Matching ignores case, punctuation and whitespace. Each entry contains:

    - ``item_id``: the matched benchmark item.
    - ``start``, ``end``: code point offsets spanning all of the item's matched passages, accurate
      to within the allowed edit distance.
    - ``edits``: the minimum edit distance among the matched passages.
    - ``coverage``: the fraction of the item's passages that matched.

    Duplicate items count once, items without text are ignored, and a null ``item_id`` is reported
    as null. Uncontaminated, empty and null texts get an empty array.

    Each index holds at most ``block_chars`` characters, plus one item. Larger benchmarks are split
    into blocks without affecting the result: each additional block rescans the texts and
    materializes only its matches.

    Returns exactly one row per input row, including duplicates and rows with nulls, so empty input
    produces empty output. An existing ``leaks`` column is replaced.
    """
    return unpack_rows(_with_leaks(docs, benchmark, rule, block_chars), "leaks")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the documents for which ``find_leaks`` reports no leaks."""
    return unpack_rows(
        _with_leaks(docs, benchmark, rule, block_chars).where("size(leaks) = 0")
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("long"), document_text().alias("text")
    )
    leak_cols = (
        _search_benchmark_block(block, rule)
        for block in _chunk_by_chars(items.toLocalIterator(), block_chars)
    )
    first_leak_col = next(leak_cols, F.array().cast(_LEAKS_TYPE))
    # Wrap in a generator (explode) so a downstream filter does not search each text a second time.
    rows = pack_rows(
        docs, leaks=F.explode(F.array(F.sort_array(F.array_distinct(first_leak_col))))
    )
    extra_leak_dfs = [
        materialize(
            docs.select(text_digest(), F.explode(leak_col).alias("leak")), "block-leaks"
        )
        for leak_col in leak_cols
    ]
    return (
        _merge_leaks(rows, docs, union_all(extra_leak_dfs)) if extra_leak_dfs else rows
    )


def _merge_leaks(rows: DataFrame, docs: DataFrame, extra_leaks: DataFrame) -> DataFrame:
    """Merge ``extra_leaks`` (digest, leak) into ``leaks``. A text has at most one leak per item."""
    leaks_by_digest = materialize(
        extra_leaks.groupBy("digest").agg(F.collect_set("leak").alias("more")), "leaks"
    )
    joined = join_by_text(rows, docs, leaks_by_digest)
    return joined.selectExpr(
        "doc", "sort_array(array_union(leaks, nvl(more, leaks))) AS leaks"
    )


def _search_benchmark_block(block: Sequence[tuple], rule: MatchRule) -> Column:
    """Return a column of the leaks found in ``text`` for a block of (item_id, text) pairs."""
    item_ids, texts = zip(*block)
    search_batch = partial(_find_leaks_in_batch, PassageIndex(texts, rule), item_ids)
    return apply_in_batches(search_batch, _LEAKS_TYPE, document_text())


def _chunk_by_chars(
    rows: Iterable[Row | tuple], target_chars: int
) -> Iterator[list[tuple]]:
    """Yield chunks of consecutive (key, text) pairs, each ending once it hits ``target_chars``."""
    chunk, chunk_chars = [], 0
    for key, text in rows:
        chunk.append((key, text))
        chunk_chars += len(text) + 1
        if chunk_chars >= target_chars:
            yield chunk
            chunk, chunk_chars = [], 0
    if chunk:
        yield chunk


def _find_leaks_in_batch(
    index: PassageIndex, item_ids: Sequence[int], texts: pa.Array
) -> pa.Array:
    leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
    for group in _chunk_by_chars(
        enumerate(text.as_py() for text in texts), GROUP_CHARS
    ):
        row_indices, group_texts = zip(*group)
        for text_idx, item_idx, *leak_fields in _find_leaks_in_group(
            index, group_texts
        ):
            leaks[row_indices[text_idx]].append((item_ids[item_idx], *leak_fields))
    return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))


def _find_leaks_in_group(index: PassageIndex, texts: Sequence[str]) -> Iterator[tuple]:
    """Search the concatenated texts once; yield (text_idx, item_idx, start, end, edits, coverage)."""
    padding = np.zeros(index.reach, np.uint32)
    normalized_texts, offsets = zip(*map(index.fold, texts))
    codes = np.concatenate(
        [padding, *(part for text in normalized_texts for part in (text, padding))]
    )
    text_starts = np.cumsum(
        [index.reach, *(len(text) + index.reach for text in normalized_texts)]
    )
    matches = list(index.search(codes))
    if not matches:
        return
    item_idx, passage_idx, end, edits = np.concatenate(matches, axis=1)
    start = end - index.lengths[item_idx]
    text_idx = np.searchsorted(text_starts, (start + end) // 2, "right") - 1
    matches_pdf = pd.DataFrame(
        {"start": start, "end": end, "edits": edits, "passage": passage_idx}
    )
    summary = matches_pdf.groupby([text_idx, item_idx]).agg(
        {"start": "min", "end": "max", "edits": "min", "passage": "nunique"}
    )
    for (text_idx, item_idx), start, end, edits, num_matched in summary.itertuples():
        first, last = offsets[text_idx].take(
            [start, end - 1] - text_starts[text_idx], mode="clip"
        )
        yield text_idx, item_idx, first, last + 1, edits, num_matched / index.passage_counts[
            item_idx
        ]
