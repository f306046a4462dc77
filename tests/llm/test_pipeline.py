from __future__ import annotations

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from pitchledger.llm import jobs
from pitchledger.workspace import materialize
from tests.llm.corpus import BENCHMARK_SCHEMA, documents, generate_text
from tests.support.frames import row_multiset, make_df

BENCHMARK_ITEM = generate_text("item", 20)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    make_df(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder):
    clean = {n: generate_text(n, 48) for n in range(8)}
    rows = [
        (n, f"Home | News | Help\n{clean[n]}", "en", "a" if n < 6 else "b")
        for n in clean
    ]
    spam = "spam " * 50
    duplicate = clean[0].upper()
    leaked = f"{generate_text('leak', 40)} {BENCHMARK_ITEM}"
    rows += [
        (10 + n, text, "en", "b") for n, text in enumerate((spam, duplicate, leaked))
    ]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")

    result = corpus_pipeline.run(spark, folder).collect()
    assert all(
        row.text == clean[row.doc_id] and row.n_chars == len(row.text) for row in result
    )
    assert Counter(row.source for row in result) == {"a": 3, "b": 5}
    assert sorted((row.shard, row.slot) for row in result) == [
        (shard, 0) for shard in range(8)
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, folder, odd_docs, no_docs, name, stage
):
    result_df = materialize(
        stage(spark, materialize(odd_docs, "input"), folder), "output"
    )
    assert result_df.count() > 0
    assert name == "sharding" or result_df.dtypes == odd_docs.dtypes
    assert materialize(stage(spark, no_docs, folder), "output").count() == 0


@pytest.mark.parametrize(
    "job, table, column, folds, fold",
    [
        (jobs.toxicity_scores, "labels", "toxic", 3, 1),
        (jobs.quality_scores, "labels", "quality", 3, 1),
        (jobs.document_languages, "documents", "lang", 4, 2),
    ],
)
def test_held_out_labels_do_not_affect_scores(
    spark, data_root, tmp_path, job, table, column, folds, fold
):
    corpus_dir = str(data_root / "sf0.001")
    for name in ("documents", "labels"):
        df = jobs.read_table(spark, corpus_dir, name)
        if name == table:
            wrong_label = "'xx'" if column == "lang" else f"1 - {column}"
            label_expr = (
                f"if(crc32(string(doc_id)) % {folds} = {fold}, {wrong_label}, {column})"
            )
            df = df.selectExpr(f"* EXCEPT ({column})", f"{label_expr} AS {column}")
        df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    result = job(spark, corpus_dir).collect()
    assert row_multiset(job(spark, str(tmp_path))) == row_multiset(result)
    assert all(
        r.held_out == (zlib.crc32(b"%d" % r.doc_id) % folds == fold) for r in result
    )
