"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Every stage
but the last preserves its input columns, regardless of their names; the last replaces any existing
``row_number``, ``shard`` or ``slot``. Text is processed in full; empty input yields empty output.

    spark-submit corpus_pipeline.py <corpus directory> <new output directory>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from pitchledger.llm.decontamination import drop_contaminated
from pitchledger.llm.jobs import SHARDS, SOURCE_WEIGHTS, read_table
from pitchledger.llm.mixing import assign_cyclic_weights, sample_mix
from pitchledger.llm.quality_rules import clean_documents
from pitchledger.llm.sharding import assign_shards, write_shards
from pitchledger.llm.simhash import drop_near_duplicates
from pitchledger.session import build_session
from pitchledger.workspace import LoopState, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules.

    Documents with null or empty text are dropped. Duplicate rows get the same result.
    """
    return clean_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of SimHash fingerprints linked by Hamming distance <= 3.

    The lowest id is kept, with nulls last. Exact duplicate rows are deduplicated too, and all
    documents with no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``.

    Documents with null or empty text are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, with source weights cycling through 1, 2 and 3.

    A null source sorts last. Duplicate rows are sampled equally often, and a document with no
    words is sampled once per full pass over its source.
    """
    return sample_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and a ``slot`` to every row, including each copy of a document.

    Rows with nulls or empty text are included.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each result is checkpointed as Parquet in the shared scratch directory, so losing an executor
    only recomputes part of one stage. A stage's temporary tables and input are then deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    state = LoopState("corpus-stage")
    for _, stage in STAGES:
        with scratch_scope():
            docs = state.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into shuffled training shards."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards", help="new folder that gets one subfolder per shard")
    options = parser.parse_args()
    write_shards(run(build_session(), options.corpus), options.shards)


if __name__ == "__main__":
    main()
