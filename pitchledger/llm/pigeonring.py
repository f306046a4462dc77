"""Hamming distance similarity join on 64-bit fingerprints, using the pigeonring principle.

Split the bits into m segments that form a ring. If two fingerprints differ in at most d bits, there
is a starting segment from which every chain of l consecutive segments differs in at most l * d / m
bits (Qin and Xiao, 2018). With d = 3 and m = 8, the distance budgets are 0, 0, 1, 1, 1, 2, 2, 3.

The chain's prefix serves as a join key: of its first five segments, only one of the last three may
differ. A *probe* is one choice of starting segment and differing segment, so 24 probes with 32-bit
keys find every matching pair. Candidate pairs that share a key are filtered on the rest of the
chain, and only those within every budget get the full Hamming distance check.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.columns import long_array, deterministic_uniform
from pitchledger.operators.joins import union_all
from pitchledger.operators.skew import skew_aware_join
from pitchledger.workspace import materialize

BUCKET_SIZE = 2048
# Expected number of rows sampled from a bucket of the target size during skew detection.
SAMPLES_PER_BUCKET = 32


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (source, target) that span each connected component of matching fingerprints.

    Distinct fingerprints match if they differ in at most ``max_distance`` bits. Rather than emit
    all pairs, a bucket links each member to its component's root, giving fewer edges than members.

    Buckets with more than about ``bucket_size`` members are split instead of searched. Their
    members share the key bits, so they are probed again with a ring over the remaining bits, which
    distributes them across tasks without losing matches. The remaining bits halve each time, so
    this terminates after a few iterations.
    """
    members = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("agreed"))
    fixed_masks, edges = [0], []
    while fixed_masks:
        probes = Probes(fixed_masks, max_distance)
        probed, bucket, key_mask = _explode_probes(members, fixed_masks, probes)
        splittable = probed.filter(
            F.bit_count(F.bitwise_not(key_mask)) >= probes.segments
        )
        skewed_buckets = _find_skewed_buckets(splittable, bucket, key_mask, bucket_size)
        fixed_masks = sorted(
            row.agreed for row in skewed_buckets.select("agreed").distinct().collect()
        )
        if fixed_masks:
            keyed = probed.withColumn("bucket", bucket)
            flagged = skew_aware_join(
                keyed, skewed_buckets, "bucket", "left", spread_by="fingerprint"
            )
            members = (
                flagged.filter("agreed IS NOT NULL")
                .select("fingerprint", "agreed")
                .distinct()
            )
            members = materialize(members, "crowded-fingerprints")
            probed = flagged.filter("agreed IS NULL").select(*probed.columns)
        partitioned = probed.repartition(bucket).withColumn("bucket", bucket)
        sorted_by_bucket = partitioned.sortWithinPartitions("bucket")
        edges.append(
            sorted_by_bucket.mapInArrow(probes.link_buckets, "source long, target long")
        )
    return union_all(edges)


def _explode_probes(
    members: DataFrame, fixed_masks: Sequence[int], probes: Probes
) -> tuple[DataFrame, Column, Column]:
    """Return one row per fingerprint and ``probe``, plus the bucket and key mask expressions."""
    ring = F.array_position(long_array(fixed_masks), F.col("agreed")).cast("int")
    probe_ids = F.sequence((ring - 1) * probes.per_ring, ring * probes.per_ring - 1)
    key_mask = long_array(probes.key_masks.view(np.int64).tolist())[F.col("probe")]
    bucket = F.xxhash64("probe", F.col("fingerprint").bitwiseAND(key_mask))
    return (
        members.select("fingerprint", F.explode(probe_ids).alias("probe")),
        bucket,
        key_mask,
    )


def _find_skewed_buckets(
    probed: DataFrame, bucket: Column, key_mask: Column, bucket_size: int
) -> DataFrame:
    """Return (bucket, agreed) for oversized buckets. Sampling error only affects performance."""
    fraction = min(1.0, SAMPLES_PER_BUCKET / bucket_size)
    sample = probed.filter(deterministic_uniform("fingerprint") < fraction)
    sizes = sample.groupBy(bucket.alias("bucket"), key_mask.alias("agreed")).count()
    return materialize(
        sizes.filter(F.col("count") > fraction * bucket_size).drop("count"), "crowded"
    )


class Probes:
    """Pigeonring probes, with one ring for each mask of bits already known to match."""

    def __init__(self, fixed_masks: Sequence[int], max_distance: int):
        if not 0 <= max_distance < 32:
            raise ValueError("The distance must be from 0 to 31 bits")
        self.max_distance = max_distance
        self.segments = 2 * (max_distance + 1)
        self.budgets = [
            n * max_distance // self.segments for n in range(1, self.segments + 1)
        ]
        prefix_len = sum(budget <= 1 for budget in self.budgets)
        skippable_steps = [
            step for step in range(prefix_len) if self.budgets[step] == 1
        ] or [None]
        self.per_ring = self.segments * len(skippable_steps)

        key_masks, chain_masks = [], []
        for fixed_mask in (mask % 2**64 for mask in fixed_masks):
            free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
            boundaries = [
                len(free_bits) * n // self.segments for n in range(self.segments + 1)
            ]
            ring = [
                sum(free_bits[low:high])
                for low, high in zip(boundaries, boundaries[1:])
            ]
            for start in range(self.segments):
                chain = ring[start:] + ring[:start]
                for skipped in skippable_steps:
                    key_masks.append(
                        fixed_mask
                        + sum(chain[n] for n in range(prefix_len) if n != skipped)
                    )
                    chain_masks.append(list(accumulate(chain)))
        self.key_masks = np.array(key_masks, np.uint64)
        self._chain_masks = np.array(chain_masks, np.uint64)
        self._unkeyed_steps = range(prefix_len - 1, self.segments - 1)

    def link_buckets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Link each fingerprint to the root of its connected component within its bucket."""
        for table in _rebatch_by_bucket(batches):
            bucket, probe, fingerprints = (
                table[c].to_numpy() for c in ("bucket", "probe", "fingerprint")
            )
            bucket_end = np.searchsorted(bucket, bucket, "right")
            left = root = np.arange(len(bucket))
            for offset in count(1):
                left = left[left + offset < bucket_end[left]]
                if not len(left):
                    break
                candidates = left[root[left] != root[left + offset]]
                diff_bits = (
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                ).view(np.uint64)
                matches = candidates[self.within_budgets(diff_bits, probe[candidates])]
                root = _union_components(root, matches, matches + offset)
            non_roots = np.flatnonzero(fingerprints != fingerprints[root])
            yield pa.record_batch(
                {
                    "source": fingerprints[non_roots],
                    "target": fingerprints[root[non_roots]],
                }
            )

    def within_budgets(self, diff_bits: np.ndarray, probe: np.ndarray) -> np.ndarray:
        """Return the indices of pairs that pass the chain filter and the full Hamming check."""
        candidates = np.arange(len(diff_bits))
        for step in self._unkeyed_steps:
            chain_diff = (
                diff_bits[candidates] & self._chain_masks[probe[candidates], step]
            )
            candidates = candidates[np.bitwise_count(chain_diff) <= self.budgets[step]]
        return candidates[np.bitwise_count(diff_bits[candidates]) <= self.max_distance]


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by bucket so that no bucket crosses a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        bucket = table["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(bucket, bucket[-1]))
        pending = table.slice(last_bucket_start).to_batches()
        yield table.slice(0, last_bucket_start)
    if pending:
        yield pa.Table.from_batches(pending)


def _union_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left`` and ``right`` pairwise and return the lowest index in each row's component."""
    while np.any(root[left] != root[right]):
        root_pairs = np.sort([root[left], root[right]], axis=0)
        root = root.copy()
        np.minimum.at(root, root_pairs[1], root_pairs[0])
        while np.any(root != root[root]):
            root = root[root]
    return root
