from __future__ import annotations

import random
import re

import numpy as np
import pytest

from pitchledger.llm import decontamination, jobs, qgram_index
from pitchledger.llm.decontamination import drop_contaminated, find_leaks
from pitchledger.llm.qgram_index import MatchRule
from pitchledger.workspace import materialize
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_ROWS,
    documents_from_texts,
    generate_text,
)
from tests.support.frames import row_multiset, make_df, collect_rows, physical_plan


def normalise_text(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def substring_edit_distance(passage: str, text: str) -> int:
    """Compute the substring edit distance using the full matrix, without filtering or banding."""
    chars = np.array(list(text), "U1")
    columns = np.arange(len(text) + 1)
    cost = np.zeros(len(text) + 1, int)
    for char in passage:
        next_cost = np.append(
            cost[0] + 1, np.minimum(cost[1:] + 1, cost[:-1] + (chars != char))
        )
        cost = np.minimum.accumulate(next_cost - columns) + columns
    return int(cost.min())


def expected_leak(item: str, text: str) -> tuple | None:
    item, text = normalise_text(item), normalise_text(text)
    length = min(len(item), 50)
    starts = {*range(0, len(item) - length, 5), len(item) - length}
    distances = [
        substring_edit_distance(item[start : start + length], text) for start in starts
    ]
    matches = [distance for distance in distances if distance <= length * 8 // 100]
    return (min(matches), len(matches) / len(starts)) if matches else None


def add_typos(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply random single-character deletions, substitutions and insertions to the text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("block_chars, stretch_size", [(10**6, 2**20), (150, 64)])
def test_leaks_match_brute_force_alignment(
    spark, monkeypatch, block_chars, stretch_size
):
    monkeypatch.setattr(qgram_index, "STRETCH_SIZE", stretch_size)
    rng = random.Random(5)
    items = [
        *(generate_text(f"item {n}", size) for n, size in enumerate((4, 6, 9, 14))),
        "ha" * 30,
    ]
    texts = [
        " ".join(
            [
                generate_text(n, 10)[: rng.choice([0, 60])],
                add_typos(rng.choice(items)[rng.choice([0, 0, 3, 9]) :], n % 9, rng),
                generate_text(-n, 10)[: rng.choice([0, 60])],
            ]
        )
        for n in range(120)
    ]
    expected = [
        (doc_id, item_id, *leak)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (leak := expected_leak(item, text))
    ]
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    leaks_df = find_leaks(
        documents_from_texts(spark, texts), benchmark_df, block_chars=block_chars
    )
    actual_df = leaks_df.selectExpr("doc_id", "inline(leaks)").drop("start", "end")
    assert (
        row_multiset(actual_df) == row_multiset(expected) and 30 < len(expected) < 110
    )


def test_span_ignores_case_and_punctuation_and_does_not_cross_documents(spark):
    item = "Quelle été la première ville, où naquit ce célèbre compositeur allemand"
    reformatted_item = item.upper().replace(" ", " ## ")
    texts = [f"😀 ... intro:  {reformatted_item}!! outro", item[:36], item[36:]]
    docs_df = (
        documents_from_texts(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    )
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(7, item)])
    leaks = dict(find_leaks(docs_df, benchmark_df)["doc_id", "leaks"].collect())
    (leak,) = leaks[0]
    assert texts[0][leak.start : leak.end] == reformatted_item
    assert (leak.item_id, leak.edits, leak.coverage, leaks[1], leaks[2]) == (
        7,
        0,
        1,
        [],
        [],
    )


def test_rejects_rule_that_violates_qgram_lemma_bound():
    with pytest.raises(ValueError, match="q-gram"):
        MatchRule(gram_chars=12)


def test_handles_edge_cases(spark, odd_docs, no_docs):
    duplicate_item = (1, generate_text(3, 40))
    suffix_item = (None, EDGE_CASE_ROWS[12][1][-200:])
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [duplicate_item, duplicate_item, suffix_item, (2, None), (3, "one")],
    )
    leaks_df = find_leaks(odd_docs, benchmark_df)
    assert leaks_df.count() == len(EDGE_CASE_ROWS)
    assert row_multiset(
        leaks_df.selectExpr("doc_id", "explode(leaks.item_id)")
    ) == row_multiset([(None, 1), (None, 1), (8, None)])
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert (
        clean_df.dtypes == odd_docs.dtypes
        and clean_df.count() == len(EDGE_CASE_ROWS) - 3
    )
    for empty_items in ([], [(2, None)]):
        unchanged_df = drop_contaminated(
            odd_docs, make_df(spark, BENCHMARK_SCHEMA, empty_items)
        )
        assert unchanged_df.count() == len(EDGE_CASE_ROWS)
    assert find_leaks(no_docs, benchmark_df).count() == 0


def test_additional_blocks_materialize_only_matches(
    spark, monkeypatch, odd_docs, as_if_large
):
    materialized_dfs = []

    def materialize_spy(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    items = [
        (1, generate_text(3, 40)),
        (None, generate_text(1, 40)),
        (1, generate_text(3, 40)),
        (2, generate_text(3, 20)),
    ]
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)
    single_block_df, multi_block_df = (
        find_leaks(odd_docs, benchmark_df, block_chars=n) for n in (10**6, 1)
    )
    assert multi_block_df.dtypes == single_block_df.dtypes
    columns = ("doc_id", "string(leaks)")
    assert row_multiset(multi_block_df.selectExpr(*columns)) == row_multiset(
        single_block_df.selectExpr(*columns)
    )
    assert sorted(df.count() for df in materialized_dfs) == [2, 2, 2, 3]
    assert (
        drop_contaminated(odd_docs.limit(0), benchmark_df, block_chars=1).count() == 0
    )


def test_drops_all_contaminated_duplicates_in_skewed_corpus(spark, as_if_large):
    leaked = generate_text("leaked", 10)
    clean = generate_text("clean", 10)
    docs_df = documents_from_texts(
        spark, [(leaked, clean, str(n))[n % 3] for n in range(6000)]
    )
    benchmark_df = make_df(
        spark, BENCHMARK_SCHEMA, [(1, generate_text("absent", 10)), (2, leaked)]
    ).orderBy("item_id")
    result_df = drop_contaminated(docs_df, benchmark_df, block_chars=1)
    assert "_salt" in physical_plan(result_df)
    assert row_multiset(result_df.select("doc_id")) == row_multiset(
        (n,) for n in range(6000) if n % 3
    )


def test_job_detects_leaked_items_in_single_pass(spark, sample_corpus):
    docs_df, benchmark_df = (
        jobs.read_table(spark, sample_corpus, n) for n in ("documents", "benchmark")
    )
    items = [normalise_text(row.text) for row in benchmark_df.collect()]
    texts = {
        doc_id: normalise_text(text)
        for doc_id, text in collect_rows(docs_df["doc_id", "text"])
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert row_multiset(
        jobs.benchmark_leaks(spark, sample_corpus)["doc_id", "contaminated"]
    ) == row_multiset(expected)
    plan = physical_plan(drop_contaminated(docs_df, benchmark_df))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
