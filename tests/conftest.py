from __future__ import annotations

import os
from pathlib import Path

import pytest

from pitchledger.session import build_session
from tests.support.dirty_league import generate_dirty_league
from tests.support.frames import large_table_paths, write_folder

# JIT compilation dominates run time on small inputs, so use only the fast C1 tier.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("SPARK_SUBMIT_OPTS", FAST_STARTUP_JVM_OPTIONS)
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "4g")
    session = build_session("local[*]", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    # Use a zone with historical DST transitions at midnight to expose time zone dependencies.
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_tables() -> dict[str, list[tuple]]:
    return generate_dirty_league(seed=7)


@pytest.fixture(scope="session")
def dirty_folder(tmp_path_factory, dirty_tables) -> str:
    return write_folder(tmp_path_factory.mktemp("dirty"), **dirty_tables)


@pytest.fixture
def as_if_large(spark):
    with large_table_paths(spark):
        yield
