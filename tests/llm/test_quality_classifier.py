from __future__ import annotations

import numpy as np
import pytest

from pitchledger.llm import jobs
from pitchledger.llm.quality_classifier import (
    MIN_VARIANCE,
    FEATURE_NAMES,
    QUANTIZATION_STEP,
    fit_discriminant,
    score_quality,
    with_statistics,
)
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    documents_from_texts,
    generate_text,
)
from tests.support.frames import row_multiset, make_df


def test_computes_features_for_short_text(spark):
    (values,) = with_statistics(documents_from_texts(spark, ["Go go go!\nGo go go!"]))[
        ["statistics"]
    ].first()
    features = dict(zip(FEATURE_NAMES, np.array(values) * QUANTIZATION_STEP))
    assert np.expm1([features["words"], features["words_per_line"]]) == pytest.approx(
        [6, 3], rel=0.01
    )
    ratios = {
        "repeated_words": 1 / 2,
        "repeated_lines": 1 / 2,
        "capitals": 2 / 19,
        "digits": 0,
    }
    assert {name: np.sin(features[name]) ** 2 for name in ratios} == pytest.approx(
        ratios, abs=1e-3
    )


def test_scores_match_inverse_covariance_formula(spark, as_if_large):
    labels = np.arange(90) % 3 > 0
    features_df = with_statistics(
        documents_from_texts(spark, [generate_text(n, 20 + n) for n in range(90)])
    )
    model = fit_discriminant(
        features_df, make_df(spark, LABELS_SCHEMA, list(enumerate(map(int, labels))))
    )
    rows = score_quality(features_df, model).orderBy("doc_id").collect()

    features = np.array([row.statistics for row in rows]) * QUANTIZATION_STEP
    features /= np.sqrt(np.maximum(features.var(0), MIN_VARIANCE))
    samples_by_class = [features[~labels], features[labels]]
    covariances = [np.cov(samples.T, bias=True) for samples in samples_by_class]
    pooled_cov = (30 * covariances[0] + 60 * covariances[1]) / 90
    densities = []
    for samples, covariance in zip(samples_by_class, covariances):
        blended_cov = 0.9 * covariance + 0.1 * pooled_cov
        ridge = 0.1 * np.trace(blended_cov) / len(blended_cov) + MIN_VARIANCE
        shrunk_cov = 0.9 * blended_cov + ridge * np.eye(len(blended_cov))
        centred = features - samples.mean(0)
        distances = np.einsum(
            "ni,ij,nj->n", centred, np.linalg.inv(shrunk_cov), centred
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    assert [row.score for row in rows] == pytest.approx(densities[1] / sum(densities))


def test_handles_edge_cases(spark, odd_docs, no_docs):
    features_df = with_statistics(odd_docs)
    model = fit_discriminant(
        features_df,
        make_df(spark, LABELS_SCHEMA, [(1, 1), (4, 0), (None, 0), (9, None)]),
    )
    rows = score_quality(features_df, model)["doc_id", "text", "score"].collect()
    assert row_multiset([row[:2] for row in rows]) == row_multiset(
        [row[:2] for row in EDGE_CASE_ROWS]
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id: round(row.score) for row in rows if row.doc_id in (2, 5)} == {
        2: 1,
        5: 0,
    }
    assert score_quality(with_statistics(no_docs), model).count() == 0


@pytest.mark.parametrize("labels, prior", [([], 1 / 2), ([(2, 1), (3, 1)], 3 / 4)])
def test_score_falls_back_to_prior_when_class_is_missing(
    spark, odd_docs, labels, prior
):
    features_df = with_statistics(odd_docs)
    scored_df = score_quality(
        features_df,
        fit_discriminant(features_df, make_df(spark, LABELS_SCHEMA, labels)),
    )
    assert set(row_multiset(scored_df[["score"]])) == {(prior,)}


def test_job_classifies_held_out_documents(spark, sample_corpus):
    labels_df = jobs.read_table(spark, sample_corpus, "labels")
    held_out_df = (
        jobs.quality_scores(spark, sample_corpus)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion = row_multiset(held_out_df["quality", "predicted"])
    assert (
        confusion[0, 1] <= 0.05 * confusion[0, 0]
        and confusion[1, 0] <= 0.05 * confusion[1, 1]
    )
