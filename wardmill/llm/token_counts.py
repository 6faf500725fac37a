"""Exact token counts for a corpus, stored as a histogram of document lengths.

The corpus is tokenized once. A corpus of T tokens has at most sqrt(2T) + 1 distinct lengths, so the histogram is
small. Its suffix sums give totals, quantiles and the tokens retained at any context limit without another pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    when,
)

from wardmill.llm.corpus import to_utf8_bytes
from wardmill.llm.tasks import make_row_udf
from wardmill.llm.vocabularies import Vocabulary
from wardmill.operators.ordered import with_running_aggregates
from wardmill.sources.scratch import materialize


def token_lengths(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the full text's ``n_tokens`` for each row. Invalid UTF-8 is decoded as U+FFFD."""
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(
        Vocabulary(vocabulary.kind, vocabulary.content)
    )
    count_udf = make_row_udf(
        docs.sparkSession,
        lambda text: vocabulary_bc.value.count(text.decode(errors="replace")),
        "bigint",
    )
    return docs.select("doc_id", count_udf(to_utf8_bytes("text")).alias("n_tokens"))


def length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per distinct length ``n_tokens``, with its document count ``n_docs`` and these columns.

    - ``docs_at_least``, ``tokens_at_least``: document and token counts for documents of at least this length.
    - ``truncated_tokens``: the corpus token count if every document is truncated to this length.
    - ``quantile``: the fraction of documents of at most this length.
    - ``next_length``: the next larger length in the corpus, or null.
    - ``total_docs``, ``total_tokens``: corpus-wide totals.

    Null and empty texts have length 0. Every row is counted regardless of its id, including duplicates. Other
    columns are ignored, and empty input produces empty output.
    """
    length = col("n_tokens")
    doc_count = col("n_docs")
    counts = materialize(
        token_lengths(docs, vocabulary).groupBy(length).agg(count("*").alias("n_docs"))
    )
    cumulative_counts = with_running_aggregates(
        counts.withColumn("longest_first", -length),
        [],
        ["longest_first"],
        sums={"docs_at_least": doc_count, "tokens_at_least": doc_count * length},
        totals={"total_docs": doc_count, "total_tokens": doc_count * length},
        previous={"next_length": length},
    )
    return cumulative_counts.select(
        length,
        doc_count,
        "docs_at_least",
        "tokens_at_least",
        expr("total_tokens - tokens_at_least + docs_at_least * n_tokens").alias(
            "truncated_tokens"
        ),
        expr("(total_docs - docs_at_least + n_docs) / total_docs").alias("quantile"),
        "next_length",
        "total_docs",
        "total_tokens",
    )


def truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` when truncating at each ``context_limit``.

    Each limit is computed from the histogram row with the largest length not exceeding it, falling back to the row
    with the smallest length.
    """
    limit = col("context_limit")
    length = col("n_tokens")
    is_shortest = col("docs_at_least") == col("total_docs")
    matching_limits = F.filter(
        lit(sorted(set(limits))).cast("array<bigint>"),
        lambda candidate: (is_shortest | (length <= candidate))
        & coalesce(candidate < col("next_length"), lit(True)),
    )
    docs_within_limit = when(length <= limit, col("n_docs")).otherwise(0)
    docs_truncated = col("docs_at_least") - docs_within_limit
    tokens_lost = (
        col("tokens_at_least") - docs_within_limit * length - docs_truncated * limit
    )
    return histogram.withColumn("context_limit", explode(matching_limits)).select(
        limit,
        docs_truncated.alias("docs_cut"),
        (col("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` that covers each requested fraction of documents (``share``, from 0 to 1)."""
    total_docs = col("total_docs")
    shorter_docs = total_docs - col("docs_at_least")
    probability_array = lit([Decimal(str(p)) for p in sorted(set(probabilities))]).cast(
        "array<decimal(16, 15)>"
    )
    matching_probabilities = F.filter(
        probability_array,
        lambda p: greatest(ceil(p * total_docs), lit(1)).between(
            shorter_docs + 1, shorter_docs + col("n_docs")
        ),
    )
    return histogram.select(
        explode(matching_probabilities.cast("array<double>")).alias("share"), "n_tokens"
    )
