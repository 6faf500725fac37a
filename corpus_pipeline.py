"""Build a training stream from raw documents: filter toxic text, deduplicate, decontaminate, then mix the sources.

    spark-submit corpus_pipeline.py SOURCE_DIR OUTPUT_DIR

``SOURCE_DIR`` contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Each stage takes the
session, the previous stage's output, and that directory. Null and empty texts are neither toxic nor contaminated;
they are deduplicated to a single row, which contributes no words to the mix. Duplicate rows are reduced to one.
Extra columns pass through, and empty input produces an empty stream.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wardmill.llm.corpus import read_table
from wardmill.llm.decontamination import decontaminate
from wardmill.llm.jobs import train_toxicity_lexicon
from wardmill.llm.mixing import assign_round_robin_weights, plan_mix
from wardmill.llm.simhash import drop_near_duplicates
from wardmill.llm.toxicity import drop_toxic
from wardmill.session import build_session
from wardmill.sources.scratch import materialize


def without_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more, using a lexicon trained on the labels."""
    return drop_toxic(docs, train_toxicity_lexicon(docs, sf_dir), threshold=0.3)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (SimHash of three-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop whole documents that share a 10-gram with a benchmark item, since nearby text may contain the answer."""
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), window=10, max_coverage=0.0
    )


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with round-robin weights 1, 2, 3 into ``Mix.texts`` chunks, preserving the total word count."""
    chunks = plan_mix(
        docs, assign_round_robin_weights(docs, (1, 2, 3)), share=1.0, max_epochs=3
    ).texts()
    return chunks.withColumn("n_chars", length("text").cast("long"))


STAGES = [
    ("toxicity", without_toxic_texts),
    ("simhash_near_dedup", without_near_copies),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("source_mixing", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source_dir")
    parser.add_argument("output_dir")
    options = parser.parse_args()
    run(build_session(), options.source_dir).write.parquet(options.output_dir)
