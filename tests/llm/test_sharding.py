from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from pitchledger.llm import jobs
from pitchledger.llm.feistel import FeistelPermutation
from pitchledger.llm.sharding import assign_shards, row_number_at, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents_from_texts
from tests.support.frames import row_multiset, settings


def expected_shard_positions(row_count: int, num_shards: int) -> Counter:
    return row_multiset(
        [
            (position % num_shards, position // num_shards)
            for position in range(row_count)
        ]
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-1)
    indices = np.arange(size)
    positions = permutation.apply(indices)
    assert sorted(positions) == list(indices) == list(permutation.invert(positions))
    with pytest.raises(ValueError):
        permutation.apply(np.array([size]))


def test_permutation_is_uncorrelated_and_depends_on_seed():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(indices), seed).apply(indices) for seed in (1, 2)
    )
    correlations = np.corrcoef([indices, first, np.roll(first, 1), second])
    assert np.abs(correlations - np.eye(4)).max() < 0.03
    large_permutation = FeistelPermutation(2**62 + 1, seed=1)
    assert list(large_permutation.invert(large_permutation.apply(indices))) == list(
        indices
    )


def test_shard_assignment_is_invertible_and_independent_of_partitioning(spark):
    docs = documents_from_texts(spark, [f"text {n}" for n in range(500)])
    sharded_rows = assign_shards(docs, 7).collect()
    assert all(
        row.doc_id == row_number_at(row.shard, row.slot, 500, 7) for row in sharded_rows
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert row_multiset(assign_shards(docs.repartition(11), 7)) == row_multiset(
            sharded_rows
        )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    sharded_df = assign_shards(
        documents_from_texts(spark, [f"text {n}" for n in range(90)]), 3
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(3):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert len(part_files) > 1 and slots == list(range(30))
    assert row_multiset(
        spark.read.parquet(str(tmp_path / "shards"))[sharded_df.columns]
    ) == row_multiset(sharded_df)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    sharded_df = assign_shards(odd_docs, 5)
    assert row_multiset(sharded_df["doc_id", "text"]) == row_multiset(
        [row[:2] for row in EDGE_CASE_ROWS]
    )
    assert row_multiset(sharded_df["shard", "slot"]) == expected_shard_positions(
        len(EDGE_CASE_ROWS), 5
    )
    assert assign_shards(no_docs, 5).count() == 0


def test_job_lists_every_record(spark, sample_corpus):
    layout_df = jobs.shard_layout(spark, sample_corpus)
    docs = jobs.read_table(spark, sample_corpus, "documents").collect()
    records = [
        (r.doc_id, len(r.text.encode()) + 8, zlib.crc32(r.text.encode())) for r in docs
    ]
    assert row_multiset(layout_df["doc_id", "size", "text_crc32"]) == row_multiset(
        records
    )
    assert row_multiset(layout_df["shard", "slot"]) == expected_shard_positions(
        len(docs), 24
    )
