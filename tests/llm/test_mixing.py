from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from pitchledger.llm import jobs
from pitchledger.llm.columns import deterministic_uniform
from pitchledger.llm.mixing import assign_cyclic_weights, sample_mix, mix_sources
from tests.llm.corpus import EDGE_CASE_ROWS, documents, words
from tests.support.frames import row_multiset, make_df, large_table_paths

WEIGHTS_SCHEMA = "source string, weight double"


def expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def sum_by_source(rows, value_fn) -> dict:
    totals = defaultdict(int)
    for row in rows:
        totals[row.source] += value_fn(row)
    return totals


def test_targets_are_capped_redistributed_and_met_regardless_of_partitioning(spark):
    rng = random.Random(3)
    counts = {
        "Zeta": 900,
        "alpha": 3,
        "beta": 60,
        "é": 300,
        "～": 200,
        "😀": 150,
        None: 200,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    sizes = (int(rng.lognormvariate(3.5, 1)) for _ in sources)
    rows = [
        (n, "w " * size, "en", source)
        for n, (source, size) in enumerate(zip(sources, sizes))
    ]
    docs_df = documents(spark, rows)
    weights_df = assign_cyclic_weights(docs_df, (1, 2, 3))
    mixed = mix_sources(docs_df, weights_df).collect()

    targets = expected_targets(sum_by_source(mixed, lambda row: len(words(row.text))))
    assert {row.source: row.target for row in mixed} == pytest.approx(targets)
    assert sum_by_source(mixed, lambda row: row.size * row.copies) == pytest.approx(
        targets, rel=0.02
    )
    assert all(
        0 <= row.copies - int(row.target / row.source_size) <= 1 for row in mixed
    )
    assert {row.copies for row in mixed if row.source in ("alpha", "beta")} == {3}
    with large_table_paths(spark):
        assert row_multiset(
            mix_sources(docs_df.repartition(7), weights_df)
        ) == row_multiset(mixed)


def test_fixed_size_sample_selects_lowest_pareto_ranks(spark):
    # One document with inclusion probability 1, plus a stratum of 40 documents that has
    # 1,000 words and a sampling target of 500.
    sizes = [1000, *([23, 27] * 20)]
    docs_df = documents(
        spark, [(n, "w " * size, "en", "web") for n, size in enumerate(sizes)]
    )
    weights_df = make_df(spark, WEIGHTS_SCHEMA, [("web", 1.0)])
    mixed_df = mix_sources(
        docs_df, weights_df, budget_share=1.75, size_exponent=1, seed=5
    )
    rows = (
        mixed_df.withColumn("draw", deterministic_uniform("doc_id", "text", seed=5))
        .orderBy("doc_id")
        .collect()
    )

    scale = 500 / sum(size**2 for size in sizes[1:])

    def pareto_rank(row) -> float:
        return row.draw / (1 - row.draw) / (scale * row.size / (1 - scale * row.size))

    sampled = sorted(rows[1:], key=pareto_rank)[: round(scale * 1000)]
    assert {row.doc_id for row in rows if row.copies == 2} == {
        0,
        *(r.doc_id for r in sampled),
    }
    assert {row.copies for row in rows} == {1, 2}


def test_oversized_budget_respects_max_copies_and_drops_unweighted_source(spark):
    docs_df = documents(
        spark, [(1, "a b", "en", "web"), (2, "c", "en", "news"), (3, "d", "en", "x")]
    )
    weights_df = make_df(
        spark, WEIGHTS_SCHEMA, [("web", 1.0), ("news", 5.0), ("absent", 9.0)]
    )
    sampled_df = sample_mix(docs_df, weights_df, budget_share=10, max_copies=2)
    assert Counter(row.doc_id for row in sampled_df.collect()) == {1: 2, 2: 2}


def test_invalid_weights_are_treated_as_missing(spark):
    weights = [1.0, float("nan"), float("inf"), -1.0, None]
    docs_df = documents(
        spark, [(n, "a b", "en", str(weight)) for n, weight in enumerate(weights)]
    )
    sampled_df = sample_mix(
        docs_df,
        make_df(spark, WEIGHTS_SCHEMA, [(str(weight), weight) for weight in weights]),
    )
    assert Counter(row.doc_id for row in sampled_df.collect()) == {0: 3}


def test_handles_edge_cases(odd_docs, no_docs):
    weights_df = assign_cyclic_weights(odd_docs, (1, 2, 3))
    mixed = mix_sources(odd_docs, weights_df).collect()
    assert row_multiset([(row.doc_id, row.size) for row in mixed]) == row_multiset(
        [(row[0], len(words(row[1]))) for row in EDGE_CASE_ROWS]
    )
    targets = expected_targets(sum_by_source(mixed, lambda row: row.size))
    assert {row.source: row.target for row in mixed} == pytest.approx(targets)
    sampled_df = sample_mix(odd_docs, weights_df)
    assert sampled_df.dtypes == odd_docs.dtypes and sampled_df.count() == sum(
        row.copies for row in mixed
    )
    assert mix_sources(no_docs, assign_cyclic_weights(no_docs, (1, 2))).count() == 0


def test_job_meets_source_targets(spark, sample_corpus):
    rows = jobs.source_mix(spark, sample_corpus).collect()
    targets = expected_targets(sum_by_source(rows, lambda row: row.size))
    assert sum_by_source(rows, lambda row: row.taken) == pytest.approx(
        targets, rel=0.05
    )
