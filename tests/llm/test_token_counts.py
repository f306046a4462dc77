from __future__ import annotations

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
import tokenizers

from pitchledger.llm import jobs, vocabularies
from pitchledger.llm.token_counts import TokenLedger
from pitchledger.llm.vocabularies import Vocabulary
from pitchledger.sources.store import TableStore
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support.frames import row_multiset, make_df

CHANGES_SCHEMA = "change string, doc_id bigint, text string, lang string, source string"


@pytest.fixture(scope="module")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder of vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def ranks(tokenizer_dir) -> Vocabulary:
    return Vocabulary.read(tokenizer_dir / "byte_bpe_50k.tiktoken")


def expected_token_counts(rows, *vocabs: Vocabulary):
    totals = defaultdict(lambda: np.zeros(3, int))
    for vocab in vocabs:
        count_tokens = vocab.counter()
        version = vocab.version
        for _, text, lang, source, *_ in rows:
            totals[source, lang, version] += (
                1,
                count_tokens(text or ""),
                len((text or "").encode()),
            )
    return row_multiset([(*group_key, *sums) for group_key, sums in totals.items()])


def test_tiktoken_and_json_counts_match_tokenizers_library(tokenizer_dir, ranks):
    text = "It's  <|endoftext|> für 日本\n\n" + generate_text(1, 200)
    tokenizer = tokenizers.Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    json_vocab = Vocabulary.read(tokenizer_dir / "byte_bpe_50k.json")
    assert (
        ranks.counter()(text)
        == json_vocab.counter()(text)
        == len(tokenizer.encode(text).ids)
    )
    assert ranks.counter()(" " * 2_000_000 + "x") == 2_000_001


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunking_does_not_change_token_count(tokenizer_dir, monkeypatch, name):
    count_tokens = Vocabulary.read(tokenizer_dir / name).counter()
    text = generate_text(2, 500).replace("a ", "a  ")
    unchunked_count = count_tokens(text)
    monkeypatch.setattr(vocabularies, "PIECE_CHARS", 70)
    assert count_tokens(text) == unchunked_count


def test_incremental_totals_match_full_recount_after_each_batch(spark, ranks):
    rng, current_rows = random.Random(6), []
    ledger = TokenLedger(TableStore(spark), [ranks])
    for batch_id in (3, 1, 2):
        batch = [
            (
                rng.choice(["insert", "revise", "delete"]),
                rng.choice([None, *range(15)]),
                rng.choice([None, generate_text(rng.random(), 20)]),
                rng.choice(["en", None]),
                rng.choice(["web", "news", "books", None]),
            )
            for _ in range(20)
        ]
        stale_ids = {doc_id for change, doc_id, *_ in batch if change != "insert"}
        current_rows = [row for row in current_rows if row[0] not in stale_ids]
        current_rows += [row for change, *row in batch if change != "delete"]
        assert ledger.apply(make_df(spark, CHANGES_SCHEMA, batch), batch_id)
        assert row_multiset(ledger.totals()) == expected_token_counts(
            current_rows, ranks
        )
    ledger.apply(
        make_df(spark, CHANGES_SCHEMA, [("delete", row[0]) for row in current_rows]),
        "last",
    )
    assert ledger.totals().count() == 0


def test_batch_is_applied_exactly_once_across_failures_and_replays(
    spark, ranks, tmp_path
):
    def fail_before_commit(table_name: str) -> None:
        if table_name == "token_totals":
            raise OSError("stopped before the commit")

    row = (1, "some words", "en", "web")
    batch_df = make_df(spark, CHANGES_SCHEMA, [("insert", *row)])
    with pytest.raises(OSError):
        TokenLedger(
            TableStore(spark, str(tmp_path), after_write=fail_before_commit), [ranks]
        ).apply(batch_df, 1)
    ledger = TokenLedger(TableStore(spark, str(tmp_path)), [ranks])
    with pytest.raises(Exception, match="Not a known change"):
        ledger.apply(make_df(spark, CHANGES_SCHEMA, [(None, *row)]), 1)
    assert ledger.apply(batch_df, 1)
    assert not TokenLedger(TableStore(spark, str(tmp_path)), [ranks]).apply(batch_df, 1)
    assert row_multiset(ledger.totals()) == expected_token_counts([row], ranks)


def test_handles_edge_cases_and_multiple_tokenizer_versions(
    spark, odd_docs, no_docs, ranks, tokenizer_dir
):
    store = TableStore(spark)
    sentencepiece_vocab = Vocabulary.read(tokenizer_dir / "piece_bpe_32k.model")
    batches = [(no_docs, ranks), (odd_docs, ranks), (odd_docs, sentencepiece_vocab)]
    for batch_id, (docs, vocab) in enumerate(batches):
        TokenLedger(store, [vocab]).apply(
            docs.selectExpr("*", "'insert' AS change"), batch_id
        )
    assert row_multiset(store.read("token_totals")) == expected_token_counts(
        EDGE_CASE_ROWS, ranks, sentencepiece_vocab
    )


def test_job_matches_full_recount(spark, sample_corpus, tokenizer_dir):
    vocabs = [Vocabulary.read(tokenizer_dir / name) for name in jobs.VOCABULARY_FILES]
    docs = jobs.read_table(spark, sample_corpus, "documents").collect()
    assert row_multiset(
        jobs.token_totals(spark, sample_corpus)
    ) == expected_token_counts(docs, *vocabs)
