from __future__ import annotations

import math
import random
from collections import Counter
from statistics import fmean

import pytest

from pitchledger.llm import jobs
from pitchledger.llm.kneser_ney import Smoothing
from pitchledger.llm.labels import get_binary_labels, bounded_sample
from pitchledger.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    documents_from_texts,
    generate_text,
)
from tests.support.frames import row_multiset, make_df, physical_plan, watching_writes

# Nonsense words used as placeholders for insults.
INSULTS = ("grobnik", "snarfle")


class ReferenceBigramModel:
    """Interpolated Kneser-Ney bigram model with class counts pruned to ``discriminative_words``."""

    def __init__(
        self, class_texts: list[str], all_texts: list[str], discriminative_words
    ):
        self.bigrams = self._count(class_texts)
        self.telling = discriminative_words
        self.continuations = Counter(word for _, word in self.bigrams)
        self.shared = Counter(word for _, word in self._count(all_texts))

    @staticmethod
    def pairs(text: str) -> list[tuple]:
        return list(zip([None, *text.split()], text.split()))

    def _count(self, texts: list[str]) -> Counter:
        return Counter(bigram for text in texts for bigram in set(self.pairs(text)))

    def probability(self, context: str | None, word: str) -> float:
        next_word_counts = {
            w: count for (v, w), count in self.bigrams.items() if v == context
        }
        prob = 1 / (len(self.shared) + 1)
        for counts in filter(None, (self.shared, self.continuations, next_word_counts)):
            vocab = counts if counts is self.shared else self.telling
            total = sum(counts.values())
            discounted_probs = {
                w: (count - 0.75) / total for w, count in counts.items() if w in vocab
            }
            prob = (
                discounted_probs.get(word, 0)
                + (1 - sum(discounted_probs.values())) * prob
            )
        return prob

    def log_likelihood_per_word(self, text: str) -> float:
        return fmean(math.log(self.probability(*bigram)) for bigram in self.pairs(text))


def toxic_labels(spark, values):
    return make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, None, value) for doc_id, value in enumerate(values)],
    )


def make_labelled_corpus(spark):
    texts = [
        generate_text(n, 30).replace(". ", " GROBNIK! " if n < 8 else ". ")
        for n in range(40)
    ]
    return documents_from_texts(spark, texts), toxic_labels(spark, [1] * 8 + [0] * 32)


@pytest.mark.parametrize("is_pruned", [False, True])
def test_log_ratios_match_reference_models(spark, as_if_large, is_pruned):
    rng = random.Random(7)
    common_words = list("abcdefghijklmnop")
    non_toxic = [" ".join(rng.choices(common_words, k=12)) for _ in range(60)]
    toxic = [
        " ".join(rng.choices([*common_words, *INSULTS * 3], k=12)) for _ in range(15)
    ]
    unlabelled = ["a unseen b grobnik", "unseen", "snarfle snarfle"]
    discriminative_words = INSULTS if is_pruned else [*common_words, *INSULTS]
    reference_models = [
        ReferenceBigramModel(texts, non_toxic + toxic, discriminative_words)
        for texts in (toxic, non_toxic)
    ]
    total_prob = sum(
        reference_models[0].probability("a", word)
        for word in [*common_words, *INSULTS, "unseen"]
    )
    assert total_prob == pytest.approx(1)

    docs = documents_from_texts(spark, non_toxic + toxic + unlabelled)
    smoothing = Smoothing(min_bigram_count=1, rate_ratio=4 if is_pruned else 1e-9)
    model = fit_toxicity_model(
        docs, toxic_labels(spark, [0] * 60 + [1] * 15), smoothing=smoothing
    )
    for row in score_toxicity(docs, model, terms_per_pass=150).collect():
        toxic_log_prob, non_toxic_log_prob = (
            ref.log_likelihood_per_word(row.text) for ref in reference_models
        )
        assert row.log_ratio == pytest.approx(toxic_log_prob - non_toxic_log_prob)


def test_invalid_labels_are_ignored_and_sample_is_bounded(spark):
    labels = [
        (1, 0, 1),
        (1, 1, 1),
        (2, 1, 0),
        (2, 1, 1),
        (3, 1, None),
        (None, 1, 1),
        (4, 1, 7),
    ]
    assert row_multiset(
        get_binary_labels(make_df(spark, LABELS_SCHEMA, labels), "toxic")
    ) == row_multiset([(1, 1)])
    sample_df = bounded_sample(spark.range(5000), "id", 200)
    assert 150 < sample_df.count() <= 200
    assert row_multiset(sample_df) == row_multiset(
        bounded_sample(spark.range(5000, numPartitions=3), "id", 200)
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("double", [0.0, 1.0, 0.9, 1.5, float("nan"), 1e30]),
        ("string", ["0", "1", "unsure", ""]),
        ("boolean", [False, True, None]),
    ],
)
def test_labels_must_be_exactly_zero_or_one(spark, kind, values):
    labels_df = make_df(spark, f"doc_id bigint, toxic {kind}", list(enumerate(values)))
    assert row_multiset(get_binary_labels(labels_df, "toxic")) == row_multiset(
        [(0, 0), (1, 1)]
    )


def test_multi_pass_scoring_writes_no_text_and_salts_duplicates(
    spark, odd_docs, as_if_large
):
    model = fit_toxicity_model(
        *make_labelled_corpus(spark), smoothing=Smoothing(min_bigram_count=1)
    )
    duplicate_docs = documents_from_texts(spark, ["so grobnik"] * 50)
    docs = odd_docs.unionByName(duplicate_docs, allowMissingColumns=True)
    written_schemas = []
    with watching_writes(lambda df: written_schemas.append(df.schema.simpleString())):
        multi_pass_df = score_toxicity(
            docs, model, terms_per_pass=-(-model.terms.count() // 3)
        )
    assert written_schemas and not any("text" in schema for schema in written_schemas)
    assert "_salt" in physical_plan(multi_pass_df)
    single_pass_df = score_toxicity(docs, model)
    columns = ["doc_id", "log_ratio", "score"]
    assert multi_pass_df.dtypes == single_pass_df.dtypes and row_multiset(
        multi_pass_df[columns]
    ) == row_multiset(single_pass_df[columns])


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    model = fit_toxicity_model(*make_labelled_corpus(spark))
    scored_rows = score_toxicity(odd_docs, model)[
        "doc_id", "text", "log_ratio", "score"
    ].collect()
    assert row_multiset([row[:2] for row in scored_rows]) == row_multiset(
        [row[:2] for row in EDGE_CASE_ROWS]
    )
    assert all(row.score < 0.5 for row in scored_rows)
    assert {row[2:] for row in scored_rows if not (row.text or "").strip()} == {
        (None, 0)
    }
    toxic_suffix_docs = documents_from_texts(
        spark, [generate_text(50, 2000) + " so Grobnik" * 300]
    )
    assert score_toxicity(toxic_suffix_docs, model).first().score > 0.7
    assert score_toxicity(no_docs, model).count() == 0


@pytest.mark.parametrize("values", [[], [1] * 10])
def test_scores_are_neutral_when_a_class_is_missing(spark, odd_docs, values):
    model = fit_toxicity_model(odd_docs, toxic_labels(spark, values))
    assert {
        row.score for row in score_toxicity(odd_docs, model)[["score"]].collect()
    } == {0, 0.5}


def test_job_detects_held_out_toxic_documents(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    held_out_df = jobs.toxicity_scores(spark, corpus_dir).filter("held_out")
    labels_df = jobs.read_table(spark, corpus_dir, "labels")
    confusion_matrix = row_multiset(
        held_out_df.join(labels_df, "doc_id")["toxic", "predicted"]
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
