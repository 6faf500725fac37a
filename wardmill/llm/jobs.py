"""Jobs that run each operator with its production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lower, lpad, sha2, size

from wardmill.llm import (
    chat,
    decontamination,
    html_extraction,
    mixing,
    neighbours,
    simhash,
    suffix_tree,
    warc,
)
from wardmill.llm.corpus import in_fold, read_table
from wardmill.llm.token_counts import length_histogram
from wardmill.llm.toxicity import Lexicon, fit_lexicon, toxicity_scores
from wardmill.llm.vocabularies import Vocabulary
from wardmill.sources.scratch import create_scratch_folder

# The index of the fold held out from training, and the total number of folds.
_LANGUAGE_MODEL_TEST_FOLD = 2, 7
_TOXICITY_TEST_FOLD = 2, 4


def run_chat_formatting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format conversations as training texts with loss masks."""
    return chat.format_chats(read_table(spark, source_dir, "conversations"))


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, source_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def run_page_archiving(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write pages to WARC files, read them back with verification, and return the page inventory."""
    target = target or create_scratch_folder(spark)
    warc.write_archives(
        read_table(spark, source_dir, "pages"), target, revisit_bytes=1000
    )
    return warc.page_inventory(warc.read_archives(spark, target, payloads=False))


def run_token_counts(
    spark: SparkSession, source_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Compute a histogram of document lengths in tokens, with totals, quantiles and truncated totals."""
    return length_histogram(
        read_table(spark, source_dir, "documents"), Vocabulary.load(vocabulary)
    )


def run_benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.compute_benchmark_overlap(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def run_language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with a suffix tree trained on six of the seven folds."""
    docs = read_table(spark, source_dir, "documents")
    held_out = in_fold(*_LANGUAGE_MODEL_TEST_FOLD)
    scores = suffix_tree.score_documents(
        docs, suffix_tree.train_suffix_tree(docs.filter(~held_out))
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def run_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix with round-robin source weights 1, 2, 3."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    return mixing.plan_mix(
        docs,
        mixing.assign_round_robin_weights(docs, (1, 2, 3)),
        share=1.0,
        max_epochs=3,
    ).usage()


def run_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's main text using a block classifier fitted to the crawl."""
    pages = read_table(spark, source_dir, "pages")
    return html_extraction.extract_main_text(
        pages, html_extraction.fit_block_classifier(pages)
    )


def run_nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter(col("vec_id") % 20 == 0),
        k=20,
    )


def train_toxicity_lexicon(docs: DataFrame, source_dir: str) -> Lexicon:
    """Train a toxicity lexicon on three of the four label folds. The fourth is held out for evaluation."""
    return fit_lexicon(
        docs,
        read_table(docs.sparkSession, source_dir, "labels").filter(
            ~in_fold(*_TOXICITY_TEST_FOLD)
        ),
    )


def run_toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents for toxicity with a lexicon fitted on the training folds."""
    docs = read_table(spark, source_dir, "documents")
    scores = toxicity_scores(
        docs, train_toxicity_lexicon(docs, source_dir), threshold=0.3
    )
    return scores.select(
        "doc_id", in_fold(*_TOXICITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )
