from __future__ import annotations

import pytest

from pitchledger.cli import main
from pitchledger.sources.store import TableStore
from tests.support.frames import row_multiset
from tests.support.small_league import FIRST_DELIVERY, SECOND_DELIVERY, write_files


def test_refresh_publishes_latest_tables_to_stable_paths(spark, tmp_path):
    publish_dir = tmp_path / "site"
    inbox_arg = f"--inbox={tmp_path}/inbox"
    path_args = [inbox_arg, f"--store={tmp_path}/store", f"--output={tmp_path}/out"]
    write_files(publish_dir, {"notes.txt": "not ours"})
    for delivery_id, (files, player_count) in enumerate(
        [(FIRST_DELIVERY, 6), (SECOND_DELIVERY, 7)]
    ):
        write_files(tmp_path / f"inbox/{delivery_id}", files)
        main(["mark", inbox_arg, str(delivery_id)], spark)
        main(["refresh", *path_args, f"--publish={publish_dir}"], spark)
        assert (
            spark.read.parquet(str(publish_dir / "final_view")).count() == player_count
        )
        assert (
            spark.read.csv(str(publish_dir / "final_view.csv"), header=True).count()
            == player_count
        )
        assert (
            spark.read.parquet(str(publish_dir / "cleaned_player_stats")).count() == 6
        )
    assert (
        len(list(publish_dir.iterdir())) == 8 and (publish_dir / "notes.txt").exists()
    )


def test_job_rejects_unsupported_option(spark):
    with pytest.raises(SystemExit, match="top_scorers does not take --as-of"):
        main(["run", "top_scorers", "--data", "a", "--as-of", "2025-01-01"], spark)


def test_runs_job_by_name(spark, dirty_folder, tmp_path):
    path_args = ["--data", dirty_folder, "--results", str(tmp_path)]
    main(["run", "stored_table_sizes", *path_args], spark)
    assert ("teams", 8) in row_multiset(
        TableStore(spark, str(tmp_path)).read("stored_table_sizes")
    )


def test_refresh_requires_input_source(spark):
    with pytest.raises(SystemExit, match="--inbox or --data"):
        main(["refresh", "--store", "a", "--output", "b"], spark)
