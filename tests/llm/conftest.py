from __future__ import annotations

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture
def odd_docs(spark):
    """Documents with nulls, duplicates, empty and very long texts, and conflicting column names."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def sample_corpus(data_root) -> str:
    return str(data_root / "sf0.01")
