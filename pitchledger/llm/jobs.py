"""Entry points. Each job takes a SparkSession and a corpus folder, and returns a DataFrame.

A *corpus folder* contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic) and ``benchmark`` (item_id, text), each named ``<name>.parquet``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.llm.columns import document_text
from pitchledger.llm.decontamination import find_leaks
from pitchledger.llm.labels import is_held_out
from pitchledger.llm.language_id import fit_language_model, identify_languages
from pitchledger.llm.mixing import assign_cyclic_weights, mix_sources
from pitchledger.llm.quality_classifier import (
    fit_discriminant,
    score_quality,
    with_statistics,
)
from pitchledger.llm.quality_rules import LINE_RULES, evaluate_quality
from pitchledger.llm.secret_scan import BASE_DETECTORS, scan_secrets
from pitchledger.llm.sharding import assign_shards
from pitchledger.llm.simhash import group_near_duplicates
from pitchledger.llm.token_counts import INSERT, TokenLedger
from pitchledger.llm.toxicity import fit_toxicity_model, score_toxicity
from pitchledger.llm.vocabularies import Vocabulary
from pitchledger.sources.store import TableStore
from pitchledger.workspace import materialize

VOCABULARY_FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 24
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
# DuckDB reference query for ``quality_verdicts``, independent of the Spark plan.
QUALITY_VERDICTS_SQL = Path(__file__).with_name("quality_verdicts.sql")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def open_token_ledger(
    spark: SparkSession,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
    vocab_files: Sequence[str] = VOCABULARY_FILES,
) -> TokenLedger:
    """Open the ledger in ``store_dir``. ``tokenizer_dir`` defaults to the TOKENIZER_DIR env var."""
    vocab_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    vocabularies = [Vocabulary.read(vocab_dir / name) for name in vocab_files]
    return TokenLedger(TableStore(spark, store_dir), vocabularies)


def token_totals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Idempotently add the folder's documents to a token ledger and return its totals."""
    ledger = open_token_ledger(spark, store_dir, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    ledger.apply(docs.withColumn("change", F.lit(INSERT)), batch_id=str(data_dir))
    return ledger.totals()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's copy count and sampled word count in a mix the size of the corpus.

    Sources are assigned weights 1, 2 and 3 round-robin, and upsampling is capped at three epochs.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and highest-coverage leak."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    top_leak = "array_max(transform(leaks, leak -> struct(leak.coverage, leak))).leak AS largest"
    return (
        find_leaks(docs, read_table(spark, data_dir, "benchmark"))
        .selectExpr("doc_id", "bigint(size(leaks)) AS n_items", top_leak)
        .selectExpr(
            "doc_id",
            "n_items > 0 AS contaminated",
            "n_items",
            "nvl(largest.coverage, 0) AS coverage",
            "largest.* EXCEPT (coverage)",
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        "lost_share",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by base kind and verdict.

    The source is treated as the owner and each document as a repository. A span covers the full
    match, including the name that the secret is assigned to. ``base_sha256`` is a digest of the
    spans of the three base kinds, for comparing scans.
    """
    docs = read_table(spark, data_dir, "documents")
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(spans, ",")

    def count_findings(field: str, value: str) -> Column:
        return F.size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    return scan_secrets(docs, owner="source", repository="doc_id").select(
        "doc_id",
        *(count_findings("kind", kind) for kind in base_kinds),
        F.sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "shared", "example", "weak")
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels by id for evaluation."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = is_held_out(folds=3, fold=1)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        *_score_columns(held_out, TOXICITY_THRESHOLD), "log_ratio"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the ids for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=4, fold=2)
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_share"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels by id for evaluation."""
    docs = with_statistics(read_table(spark, data_dir, "documents"))
    features = materialize(docs.select("doc_id", "statistics"), "document-statistics")
    held_out = is_held_out(folds=3, fold=1)
    model = fit_discriminant(
        features, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(features, model).select(
        *_score_columns(held_out, QUALITY_THRESHOLD)
    )


def shard_layout(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Build a manifest of shuffled shards with each document's position, record size and checksum.

    A record is the UTF-8 text (empty if null) plus an 8-byte length field. ``law`` is 'rows'
    because shards are balanced by row count. Adding a shard would redistribute all rows, so
    ``grown_shard`` is null.
    """
    encoded = document_text().cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(encoded).cast("long") + 8).alias("size"),
        F.crc32(encoded).alias("text_crc32"),
    )
    return assign_shards(records, shards).selectExpr(
        *records.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "row_number",
    )


def _score_columns(held_out: Column, threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [F.col("doc_id"), held_out.alias("held_out"), F.col("score"), predicted]
