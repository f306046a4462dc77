"""Near-duplicate document detection using SimHash over word shingles (Charikar, 2002)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.aggregates import named_columns
from pitchledger.llm.columns import (
    document_text,
    apply_in_batches,
    pack_rows,
    unpack_rows,
)
from pitchledger.llm.pigeonring import find_spanning_edges
from pitchledger.operators.graph import connected_components
from pitchledger.operators.skew import find_hot_keys, skew_aware_join
from pitchledger.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Long texts are shingled in chunks of about this size to bound task memory.
PIECE_BYTES = 2**20

_WHITESPACE_PATTERN = re.compile(rb"\s|\Z")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces, and is
    weighted by its frequency. A shorter text forms a single shingle. Text with no words gives zero.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return apply_in_batches(hash_batch, "long", text.cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id).

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    groups are the connected components. All texts without words therefore share a group.
    ``component_id`` is null only if every id in the group is null. Fingerprints are deduplicated
    before the search.

    Returns one row per input row, including duplicates and rows with nulls; empty input gives empty
    output. Null text is treated as empty, and other columns are ignored.
    """
    grouped = _with_canonical_keys(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    return grouped.selectExpr(
        "identity.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the lowest id (nulls last)."""
    fingerprints = _compute_fingerprints(docs, shingle_words)
    duplicate_keys = (
        _with_canonical_keys(fingerprints, max_distance)
        .groupBy("identity")
        .agg(*named_columns(is_keeper="any(identity = keeper)", rows="count(*)"))
        .filter("rows > 1 OR NOT is_keeper")
    )
    duplicate_keys = materialize(duplicate_keys.drop("rows"), "surplus-documents")
    packed_df = pack_rows(docs, identity=_row_key(), task=F.spark_partition_id())
    skew_options = {
        "spread_by": "task",
        "hot": find_hot_keys(fingerprints, ["identity"]),
    }
    deduped_df = skew_aware_join(
        packed_df, duplicate_keys, "identity", "left_anti", **skew_options
    ).select("doc")

    tied_keys = duplicate_keys.filter("is_keeper")
    if not tied_keys.isEmpty():
        tied_groups = skew_aware_join(
            packed_df, tied_keys, "identity", "left_semi", **skew_options
        ).groupBy("identity")
        deduped_df = deduped_df.union(
            tied_groups.agg(*named_columns(doc="min_by(doc, string(doc))")).select(
                "doc"
            )
        )
    return unpack_rows(deduped_df)


def _row_key() -> Column:
    """Build a key that distinguishes rows with null or duplicate ids and sorts by id, nulls last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("lacks_id"), doc_id, F.xxhash64("text").alias("digest")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints = docs.select(
        _row_key().alias("identity"),
        fingerprint(document_text(), shingle_words).alias("fingerprint"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    return materialize(fingerprints, "fingerprints")


def _with_canonical_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``keeper``, the canonical key (lowest ``identity``) of the row's near-duplicate group."""
    distinct_df = fingerprints.groupBy("fingerprint").agg(
        *named_columns(first="min(identity)")
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")
    edges = materialize(
        find_spanning_edges(distinct_df, max_distance), "fingerprint-links"
    )
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    components = connected_components(nodes, edges).selectExpr(
        "node AS fingerprint", "component"
    )
    labelled_df = distinct_df.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    labelled_df = materialize(labelled_df, "fingerprint-groups")
    canonical_keys = labelled_df.groupBy("component").agg(
        *named_columns(keeper="min(first)")
    )
    key_lookup = skew_aware_join(
        labelled_df, canonical_keys, "component", spread_by="fingerprint"
    )
    return skew_aware_join(
        fingerprints,
        key_lookup.select("fingerprint", "keeper"),
        "fingerprint",
        spread_by="row_id",
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.int32)
        )
        shingle_count += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "little", signed=True
    )


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles in chunks, intentionally using ASCII-only ``bytes.lower`` and ``bytes.split``."""
    words: list[bytes] = []
    start, is_short = 0, True
    while start < len(text):
        end = _WHITESPACE_PATTERN.search(text, start + PIECE_BYTES).end()
        words = (
            words[max(0, len(words) - shingle_words + 1) :]
            + text[start:end].lower().split()
        )
        start = end
        is_short = is_short and len(words) < shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if is_short and words:
        yield iter([b" ".join(words)])
