"""Maintain corpus token totals incrementally, without re-tokenizing unchanged documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.literals import literal
from pitchledger.llm.columns import limit_arrow_batch_size, document_text
from pitchledger.llm.vocabularies import Vocabulary
from pitchledger.sources.store import TableStore, Transaction
from pitchledger.workspace import materialize, scratch_scope

INSERT = "insert"
REVISE = "revise"
DELETE = "delete"

_GROUP_KEYS = ["source", "lang", "tokenizer"]
_MEASURES = ["documents", "tokens", "bytes"]
_TOTALS_SCHEMA = ", ".join(
    [*(f"{n} string" for n in _GROUP_KEYS), *(f"{n} bigint" for n in _MEASURES)]
)
_TABLES = {
    "token_journal": f"doc_id bigint, {_TOTALS_SCHEMA}, batch_id string",
    "token_totals": _TOTALS_SCHEMA,
    "token_batches": "batch_id string",
}


def count_tokens(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return (doc_id, source, lang, bytes, tokenizer, tokens) for each row and vocabulary."""
    limit_arrow_batch_size(docs.sparkSession)
    text = document_text()
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.octet_length(text).cast("long").alias("bytes"),
        text.alias("text"),
    )
    vocab_by_version = {vocabulary.version: vocabulary for vocabulary in vocabularies}
    schema = "doc_id long, source string, lang string, bytes long, tokenizer string, tokens long"
    return input_df.mapInArrow(partial(_count_batches, vocab_by_version), schema)


class TokenLedger:
    """Document, token and byte counts by source, language and tokenizer version, in a table store.

    Each change is appended to ``token_journal`` as signed deltas: positive counts for new text, and
    reversals of the recorded counts for a deleted or replaced document. The deltas are summed and
    merged into ``token_totals``. Both writes are committed atomically with the batch id.

    To backfill counts for a new vocabulary alongside the existing ones, insert the corpus through a
    ledger configured with only the new vocabulary.
    """

    def __init__(self, store: TableStore, vocabularies: Sequence[Vocabulary]):
        self._store = store
        self._vocabularies = vocabularies
        if not _TABLES.keys() <= store.latest().tables.keys():
            with store.transaction() as txn:
                for name, schema in _TABLES.items():
                    txn.declare(name, schema)

    def totals(self) -> DataFrame:
        """Return one row per non-empty group. A null source or language is a valid group key."""
        return self._store.read("token_totals")

    def apply(self, batch_df: DataFrame, batch_id: int | str) -> bool:
        """Apply a batch of documents with a ``change`` column. Return False if already applied.

        * 'insert' adds the row even if its id already exists, so a duplicate row counts twice.
        * 'delete' reverses all counts that earlier batches recorded for the id; it needs only the id.
        * 'revise' does both (an upsert). An unknown id has nothing to reverse.

        Null is a valid id, and null or empty text counts as a document with zero tokens. Other
        columns are ignored. An empty batch leaves the totals unchanged. Any other change type fails
        the batch, and nothing is committed.

        Batch ids may arrive in any order, and this method can be passed to ``foreachBatch``.
        """
        batch_id_expr = f"{literal(str(batch_id))} AS batch_id"
        applied_batches = self._store.read("token_batches")
        if not applied_batches.filter(F.col("batch_id") == str(batch_id)).isEmpty():
            return False
        with scratch_scope(), self._store.transaction() as txn:
            entries = self._signed_entries(txn, batch_df).sortWithinPartitions("doc_id")
            entries = materialize(entries, "token-entries")
            txn.append("token_journal", entries.selectExpr("*", batch_id_expr))
            txn.append(
                "token_batches", batch_df.sparkSession.sql(f"SELECT {batch_id_expr}")
            )
            deltas = _sum_measures(entries, _GROUP_KEYS)
            current_totals = txn.read("token_totals", only=deltas.select(*_GROUP_KEYS))
            updated_totals = _sum_measures(
                current_totals.unionByName(deltas), _GROUP_KEYS
            )
            txn.merge(
                "token_totals", updated_totals, _GROUP_KEYS, delete_if="documents = 0"
            )
        return True

    def _signed_entries(self, txn: Transaction, batch_df: DataFrame) -> DataFrame:
        unknown_change_error = F.raise_error(
            F.format_string("Not a known change: %s", "change")
        )
        change_type = F.when(
            F.col("change").isin(INSERT, REVISE, DELETE), F.col("change")
        )
        change_type = change_type.otherwise(unknown_change_error)
        new_counts = count_tokens(
            batch_df.filter(change_type != DELETE), self._vocabularies
        )
        ids_to_reverse = batch_df.filter(change_type != INSERT).select(
            F.col("doc_id").cast("long")
        )
        current_counts = _sum_measures(
            txn.read("token_journal", only=ids_to_reverse), ["doc_id", *_GROUP_KEYS]
        )
        reversals = current_counts.filter("documents != 0").withColumns(
            {n: -F.col(n) for n in _MEASURES}
        )
        return reversals.unionByName(new_counts.withColumn("documents", F.lit(1)))


def _sum_measures(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    return entries.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _MEASURES))


def _count_batches(
    vocabularies: dict[str, Vocabulary], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counters = {
        version: vocabulary.counter() for version, vocabulary in vocabularies.items()
    }
    for batch in batches:
        for version, counter in counters.items():
            token_counts = pa.array(
                [counter(text.as_py()) for text in batch["text"]], pa.int64()
            )
            output_batch = batch.drop_columns(["text"])
            output_batch = output_batch.append_column(
                "tokenizer", pa.repeat(version, len(batch))
            )
            yield output_batch.append_column("tokens", token_counts)
