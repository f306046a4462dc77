from __future__ import annotations

import random
from collections import Counter

import duckdb

from pitchledger.llm import jobs
from pitchledger.llm.quality_rules import (
    QualityRules,
    clean_documents,
    evaluate_quality,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents_from_texts, generate_text, words
from tests.support.frames import row_multiset, collect_rows, physical_plan

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "b\n", "\n", "#\t", "😀\x0b"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    metrics_df = evaluate_quality(documents_from_texts(spark, texts)).select(
        "text", *METRIC_COLUMNS
    )
    assert row_multiset(metrics_df) == row_multiset(
        [(text, *expected_metrics(text)) for text in texts]
    )


def test_line_rules_remove_matching_lines_and_keep_prose(spark):
    essay = (
        generate_text(1, 23)
        + " The privacy policy is discussed here. "
        + generate_text(2, 23)
    )
    lines = {
        "Home | News | Sport | Contact": False,
        "« Next page »": False,
        generate_text(3, 20): True,
        "": True,
        "We use cookies to count visitors.": False,
        essay: True,
        "a heading without a stop": False,
        "BUY!! NOW!! CHEAP$$$ deal.": False,
        'She said "it is over."': True,
        "これは文です。": True,
    }
    result = evaluate_quality(documents_from_texts(spark, ["\n".join(lines)])).first()
    assert result.clean_text == "\n".join(
        line for line, is_kept in lines.items() if is_kept
    )
    counts = (
        result.n_navigation_lines,
        result.n_boilerplate_lines,
        result.n_punctuation_lines,
    )
    assert counts == (2, 1, 2) and result.kept


def test_rejects_document_exceeding_max_lost_share(spark):
    valid_line = generate_text(1, 12)
    texts = [f"{valid_line}\n{'x' * (len(valid_line) + extra)}" for extra in (0, 1)]
    cleaned_df = clean_documents(documents_from_texts(spark, texts))
    assert collect_rows(cleaned_df) == [(0, valid_line, "en", "web", len(valid_line))]
    lenient_rules = QualityRules(
        max_lost_share=0.9, navigation_phrases=(), boilerplate_phrases=()
    )
    assert (
        clean_documents(documents_from_texts(spark, texts), lenient_rules).count() == 2
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    evaluated_df = evaluate_quality(odd_docs)
    expected = [(row[0], *expected_metrics(row[1])) for row in EDGE_CASE_ROWS]
    assert row_multiset(
        evaluated_df.select("doc_id", *METRIC_COLUMNS, "kept")
    ) == row_multiset([(*row, not row[-1]) for row in expected])
    cleaned_df = clean_documents(odd_docs)
    assert cleaned_df.dtypes == odd_docs.dtypes
    assert cleaned_df.count() == sum(not row[-1] for row in expected)
    assert evaluate_quality(no_docs).count() == 0


def test_job_matches_reference_sql_without_shuffles_or_python_udfs(
    spark, sample_corpus
):
    result_df = jobs.quality_verdicts(spark, sample_corpus)
    assert not any(
        node in physical_plan(result_df) for node in ("Exchange", "Python", "Arrow")
    )
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_corpus}/documents.parquet").create_view(
        "documents"
    )
    query = jobs.QUALITY_VERDICTS_SQL.read_text("utf-8")
    assert row_multiset(result_df) == row_multiset(connection.sql(query).fetchall())
