from __future__ import annotations

import numpy as np
import pytest

from pitchledger.llm import gru, jobs
from pitchledger.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    documents_from_texts,
    generate_text,
)
from tests.support.frames import row_multiset

# Two synthetic languages that share an alphabet and differ only in character order.
SYLLABLES = {"abc": ["abc", "def"], "cba": ["cba", "fed"]}
FAST_TRAINING = TrainingConfig(steps=60, windows_per_step=8)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40, SYLLABLES[lang]), lang)
        for n in range(20)
        for lang in SYLLABLES
    ]
    return fit_language_model(documents(spark, rows), FAST_TRAINING)


@pytest.fixture
def weights():
    initial_weights = gru.init_weights(
        units=3, labels=3, random=np.random.default_rng(0)
    )
    return gru.Weights(*(array.astype(float) for array in initial_weights))


def test_backpropagation_matches_finite_differences(weights):
    windows = np.array([[1, 2, 3, 1, 2], [3, 3, 2, gru.PADDING, gru.PADDING]], np.uint8)
    labels = np.array([2, 0])
    rng = np.random.default_rng(1)
    _, gradient = gru.loss_and_gradient(weights, windows, labels)
    for name, array in weights._asdict().items():
        step = 1e-6 * rng.normal(size=array.shape)
        loss_plus, loss_minus = (
            gru.loss_and_gradient(
                weights._replace(**{name: perturbed}), windows, labels
            )[0]
            for perturbed in (array + step, array - step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (getattr(gradient, name) * step).sum(), rel=1e-5
        )


def test_prediction_uses_bidirectional_context_and_ignores_padding(weights):
    def predict_middle(*window: int) -> np.ndarray:
        return gru.predict_probabilities(weights, np.array([window], np.uint8))[1, :, 0]

    assert predict_middle(1, 2, 3, gru.PADDING, gru.PADDING) == pytest.approx(
        predict_middle(1, 2, 3)
    )
    assert predict_middle(9, 2, 3) != pytest.approx(predict_middle(1, 2, 3))
    assert predict_middle(1, 2, 9) != pytest.approx(predict_middle(1, 2, 3))


def test_model_learns_byte_sequences_and_pools_over_full_text(spark, model):
    abc_text, cba_text = (
        generate_text(99, 3000, syllables) for syllables in SYLLABLES.values()
    )
    docs_df = documents_from_texts(spark, [abc_text, cba_text, abc_text + cba_text * 3])
    rows = identify_languages(docs_df, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows] == ["abc", "cba", "cba"]
    assert [row.lang_share for row in rows] == pytest.approx([1, 1, 0.75], abs=0.03)
    assert [row.score for row in rows] == pytest.approx([1, 1, 0.75], abs=0.05)


def test_training_samples_rare_language_and_ignores_doc_ids(spark, as_if_large):
    rows = [(n, generate_text(n, 9), "rare" if n < 3 else "common") for n in range(600)]
    config = TrainingConfig(max_documents=10, steps=2)
    first_model = fit_language_model(documents(spark, rows), config)
    second_model = fit_language_model(
        documents(spark, [(7, *row[1:]) for row in rows[::-1]]), config
    )
    assert first_model.languages == ("common", "rare")
    assert all(map(np.array_equal, first_model.weights, second_model.weights))


def test_handles_edge_cases(spark, odd_docs, no_docs, model):
    edge_case_model = fit_language_model(odd_docs, TrainingConfig(steps=3))
    rows = identify_languages(odd_docs, edge_case_model)[
        "doc_id", "text", "lang_pred", "score"
    ].collect()
    assert row_multiset([row[:2] for row in rows]) == row_multiset(
        [row[:2] for row in EDGE_CASE_ROWS]
    )
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("de", "en") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert (
        identify_languages(documents_from_texts(spark, ["12 + 30 😀"]), model)
        .first()
        .lang_pred
        == "und"
    )
    untrained_result_df = identify_languages(
        documents_from_texts(spark, ["words"]), fit_language_model(no_docs)
    )
    assert untrained_result_df.first().lang_pred == "und"
    assert identify_languages(no_docs, model).count() == 0


def test_job_identifies_language_of_held_out_documents(spark, sample_corpus):
    docs_df = jobs.read_table(spark, sample_corpus, "documents")
    held_out_df = (
        jobs.document_languages(spark, sample_corpus)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    recall_df = (
        held_out_df.selectExpr("lang", "int(lang = lang_pred) AS hit")
        .groupBy("lang")
        .avg("hit")
    )
    assert min(recall for _, recall in recall_df.collect()) > 0.95
