from __future__ import annotations

from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from pitchledger.sources import key_spans
from pitchledger.sources import store as store_module
from pitchledger.sources.store import TableStore
from pitchledger.workspace import LoopState, materialize, scratch_scope
from tests.support.frames import row_multiset, make_df


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_table_can_be_overwritten_by_query_that_reads_it(spark, store):
    original_df = store.replace(numbers=spark.range(3)).read("numbers")
    store.replace(numbers=original_df.selectExpr("id + 10 AS id"))
    assert ids(store.read("numbers")) == [10, 11, 12]
    assert ids(original_df) == ids(store.read("numbers", version=1)) == [0, 1, 2]


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    initial_commit = store.replace(first=spark.range(1), second=spark.range(1)).latest()
    failing_df = spark.range(1).selectExpr("if(id = 0, raise_error('no'), id) AS id")
    with pytest.raises(PySparkException):
        store.replace(first=spark.range(5), second=failing_df)
    assert store.latest() == initial_commit
    assert len(store.unused_folders()) == 2


def test_transaction_rejects_already_committed_position(spark, store):
    for position in (0, 1):
        with store.transaction(position) as txn:
            txn.append("log", spark.range(position, position + 1))
    with pytest.raises(ValueError, match="already includes"), store.transaction(1):
        pass
    assert ids(store.read("log")) == [0, 1]


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as txn:
        txn.replace("numbers", spark.range(1))
        TableStore(spark, store.folder.location).replace(numbers=spark.range(2))
    assert ids(store.read("numbers")) == [0, 1]


def test_latest_returns_most_recent_commit(store):
    for version in range(10):
        assert store.latest().version == version
        store.replace()


def test_split_writes_table_for_empty_partition(spark, store):
    with store.transaction() as txn:
        df = spark.range(2).selectExpr("id", "'good' AS part")
        txn.split(df, "part", {"good": "id bigint", "bad": "id bigint"})
    assert (ids(store.read("good")), ids(store.read("bad"))) == ([0, 1], [])
    assert spark.read.parquet(*store.latest().tables["bad"].folders).columns == ["id"]


@pytest.mark.parametrize("table_rows", [3, 50_000])
def test_patch_compaction_preserves_upserts_and_deletes(
    spark, store, monkeypatch, table_rows
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    monkeypatch.setattr(store_module, "SMALL_BYTES", 0)
    store.replace(totals=spark.range(table_rows).selectExpr("id", "1L AS value"))
    initial_folders = store.latest().tables["totals"].folders
    for patch in (
        [(0, 5), (None, 5)],
        [(1, 0), (2, 0)],
        [(0, 6), (2, 7)],
        [(None, 8), (-1, 9)],
    ):
        with store.transaction() as txn:
            patch_df = make_df(spark, "id bigint, value bigint", patch)
            txn.merge("totals", patch_df, ["id"], delete_if="value = 0")

    table_files = store.latest().tables["totals"]
    assert len(table_files.patches) < 3
    assert (table_files.folders == initial_folders) == (table_rows > 3)
    merged_df = store.read("totals").filter("id IS NULL OR id < 3")
    assert row_multiset(merged_df) == row_multiset([(0, 6), (2, 7), (None, 8), (-1, 9)])
    keys_df = make_df(spark, "id bigint", [(1,), (2,), (None,)])
    assert row_multiset(store.read("totals", only=keys_df)) == row_multiset(
        [(2, 7), (None, 8)]
    )


@pytest.mark.parametrize("max_blocks", [4, 8192])
def test_read_by_key_finds_sparse_and_boundary_keys(
    spark, store, monkeypatch, max_blocks
):
    monkeypatch.setattr(store_module, "ROWS_PER_RANGE", 20)
    monkeypatch.setattr(key_spans, "MAX_BLOCKS", max_blocks)
    keys = [
        (key,) for key in (None, -(2**63), 2**63 - 1, *(n**9 for n in range(-60, 60)))
    ]
    with store.transaction() as txn:
        txn.replace_in_ranges("numbers", make_df(spark, "id bigint", keys), ["id"])
    assert row_multiset(store.read("numbers")) == row_multiset(keys)
    for lookup_keys in ([], keys[:1], keys[1:3], keys[::2]):
        assert row_multiset(
            store.read("numbers", only=make_df(spark, "id bigint", lookup_keys))
        ) == row_multiset(lookup_keys)


def test_revision_is_atomic(spark, store):
    initial_commit = store.replace(numbers=spark.range(1)).latest()
    reader = TableStore(spark, store.replace(numbers=spark.range(9)).folder.location)
    for should_fail in (True, False):
        with suppress(OSError), store.revising(initial_commit):
            for _ in range(2):
                store.replace(numbers=store.read("numbers").selectExpr("id + 1 AS id"))
            assert reader.latest().version == 2
            if should_fail:
                raise OSError("stopped for the test")
    assert (reader.latest().version, ids(reader.read("numbers"))) == (3, [2])


def test_repeated_appends_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 4)
    for row_id in range(7):
        with store.transaction() as txn:
            txn.append("log", spark.range(row_id, row_id + 1, numPartitions=1))
    assert len(store.latest().tables["log"].folders) < 4
    assert ids(store.read("log")) == list(range(7))


def test_retention_removes_only_folders_written_by_same_store_instance(
    spark, store, tmp_path
):
    spark.range(1).write.parquet(str(tmp_path / "opening"))
    with store.transaction() as txn:
        txn.declare("numbers", "id bigint", starting_from=str(tmp_path / "opening"))
    [existing_folder] = (
        store.replace(numbers=spark.range(2)).latest().tables["numbers"].folders
    )

    reopened_store = TableStore(spark, store.folder.location, retained_commits=2)
    for row_count in (3, 4, 5):
        reopened_store.replace(numbers=spark.range(row_count))
    assert len(list((tmp_path / "store/tables/numbers").iterdir())) == 3
    assert reopened_store.unused_folders() == [existing_folder]
    assert (tmp_path / "opening").exists()


def test_table_name_cannot_be_a_path(spark, store):
    with pytest.raises(ValueError, match="table name"):
        store.replace(**{"../elsewhere": spark.range(1)})


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(1), "numbers").inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1), "numbers")
    with scratch_scope():
        scoped_df = materialize(outer_df, "numbers")
    assert ids(outer_df) == [0]
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in scoped_df.inputFiles()
    )


def test_loop_state_retains_only_latest_iteration(spark):
    state = LoopState("numbers")
    initial_df = state.advance(spark.range(1))
    assert ids(state.advance(initial_df.selectExpr("id + 1 AS id"))) == [1]
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in initial_df.inputFiles()
    )
