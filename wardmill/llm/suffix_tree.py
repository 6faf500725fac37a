"""Language-model scoring with a probabilistic suffix tree over words.

See Ron, Singer and Tishby, "The Power of Amnesia", Machine Learning 25, 1996. The tree grows by one word of
history per pass over the corpus. Frequent contexts become candidates, and a candidate is retained if its next-token
distribution diverges from its parent's. A token is scored in the state of its longest retained suffix s, where ::

    P(w | root) = (c(w) + 1) / (N + V + 1)
    P(w | s)    = max(c(s, w) - 1, 0) / c(s) + backoff(s) * P(w | parent of s)

and ``backoff`` is the probability mass freed by discounting. In log space this is a sum along the path from the root
to s: each context adds its log backoff, and each stored (context, token) pair adds its ``lift``.

The contexts and pairs, including the vocabulary, are stored in full and grow with the corpus, so they remain
distributed tables. The most frequent entries are also broadcast, which scores most tokens map-side and removes hot
keys from the shuffle that scores the rest. Bloom filters drop most non-matching keys before each shuffle.
Per-token records are shuffled in packed batches, one hash range at a time for a large corpus.
Words, contexts, pairs and scored rows are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    log,
    log10,
    log2,
    monotonically_increasing_id,
    when,
    xxhash64,
    zeroifnull,
)

from wardmill.llm.context_tree import (
    END,
    ROOT,
    Chunk,
    iter_chunks,
    extended,
    extend_context_column,
    iter_context_hashes,
)
from wardmill.llm.corpus import to_utf8_bytes
from wardmill.llm.key_filter import BloomFilter
from wardmill.llm.packs import (
    PACKS_SCHEMA,
    RecordType,
    repartition_by_shard,
    coalesce_batches,
    shard_count,
    unpack_records,
)
from wardmill.llm.tasks import Batches, iter_rows, map_partitions
from wardmill.operators.lookup import lookup, sparse_lookup
from wardmill.operators.skew import input_bytes, task_count
from wardmill.session import temporary_settings
from wardmill.sources.scratch import materialize, create_scratch_folder, scratch_scope

# Number of tokens a task pre-aggregates before emitting partial counts. Pairs are aggregated one hash bucket at a time
# to keep the hash table and the output batch small.
_COUNT_BATCH_TOKENS = 1 << 21
_COUNT_SPLITS = 16

# Each _PASS_BYTES of shuffle data adds another pass over the corpus, up to a maximum number of passes.
_PASS_BYTES = 1 << 28
_MAX_PASSES = 4

# Approximate maximum number of terms held in memory by the task that resolves a shard's lookups.
_TERMS_PER_SHARD = 1 << 20

# Number of chunks whose partial sums and cache misses a scoring task emits together.
_PACKED_CHUNKS = 32

_SPARK_CONF = {
    # Delete shuffle files as soon as a step finishes. Otherwise they accumulate until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Text and pack rows are large, so full-size batches would make every task grow and copy large buffers.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    # Use a shuffled hash join to avoid sorting the pairs when the partitions are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
}

_COUNT_RECORDS = RecordType(
    pa.schema(dict.fromkeys(("context", "symbol", "count"), pa.int64())),
    keys=2,
    hash_of=extended,
)

# Each shard is sorted by kind, so its terms are read before its lookup requests.
_SCORE_FIELDS = dict.fromkeys(("base_score", "score"), pa.float64())
_TERM_RECORDS = RecordType(pa.schema({"key": pa.int64(), **_SCORE_FIELDS}), kind=0)
_LOOKUP_RECORDS = RecordType(
    pa.schema(dict.fromkeys(("key", "row"), pa.int64())), kind=1
)
_SUM_RECORDS = RecordType(
    pa.schema(
        {
            **dict.fromkeys(("row", "copies", "n_tokens", "n_known"), pa.int64()),
            **_SCORE_FIELDS,
        }
    ),
    kind=2,
)


class _ShufflePass(NamedTuple):
    """One pass of a multi-pass shuffle. Each pass covers its own hash range to reduce peak shuffle disk usage."""

    number: int = 0
    passes: int = 1

    @property
    def bounds(self) -> tuple[int, int]:
        """Inclusive lower and upper bounds of this pass's hash range."""
        start, stop = (
            (pass_index << 64) // self.passes - (1 << 63)
            for pass_index in (self.number, self.number + 1)
        )
        return start, stop - 1

    def takes(self, hashes: np.ndarray) -> np.ndarray:
        lower, upper = self.bounds
        return (hashes >= lower) & (hashes <= upper)


_SINGLE_PASS = _ShufflePass()


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained model: ``contexts`` has one row per state, and ``pairs`` one per learned (state, next symbol) pair."""

    contexts: DataFrame
    pairs: DataFrame

    def save(self, folder: str) -> None:
        self.contexts.write.parquet(f"{folder}/contexts")
        self.pairs.write.parquet(f"{folder}/pairs")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SuffixTreeModel:
        model = cls(
            spark.read.parquet(f"{folder}/contexts"),
            spark.read.parquet(f"{folder}/pairs"),
        )
        if "newest" not in model.contexts.columns:
            raise ValueError(
                f"the model in {folder} hashes words in another way and must be trained again"
            )
        return model


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), to_utf8_bytes("text").alias("text"))


def train_suffix_tree(
    docs: DataFrame,
    *,
    max_depth: int = 3,
    min_count: int = 20,
    min_divergence: float = 0.05,
) -> SuffixTreeModel:
    """Train a model on every document's words, as tokenized by ``encode_texts``, plus one end token per document.

    A context of up to ``max_depth`` words is a candidate if it precedes at least ``min_count`` tokens, regardless of
    corpus size. It is retained if the Kullback-Leibler divergence of its smoothed distribution from its parent's is
    at least ``min_divergence`` nats, or if it is an ancestor of a retained context.

    Null text is treated as empty and contributes only an end token. Duplicate rows are all counted, and other columns
    are ignored. Empty input produces a root-only model, in which every token has probability 1 / (0 + 0 + 1).
    """
    spark = docs.sparkSession
    folder = create_scratch_folder(spark)
    with scratch_scope(), temporary_settings(spark, _SPARK_CONF):
        _save_pruned(
            _build_levels(_select_texts(docs), max_depth, min_count),
            min_divergence,
            folder,
        )
    return SuffixTreeModel.load(spark, folder)


@dataclass(frozen=True)
class _Level:
    """The candidate contexts at one depth, each with its ``parent``, ``total`` and ``backoff``, and their pairs."""

    nodes: DataFrame
    pairs: DataFrame


def _build_levels(texts: DataFrame, max_depth: int, min_count: int) -> list[_Level]:
    """Build the tree levels top-down. Each frequent pair at one level becomes a context at the next."""
    context, parent, symbol, count = map(col, ("context", "parent", "symbol", "count"))
    unigrams = _count_next_symbols(
        texts, 0, None, at_least=1, passes=1, tasks=task_count(texts)
    )
    unigrams = unigrams.withColumn("parent", lit(None).cast("long"))
    n_tokens, vocab_size = unigrams.agg(
        coalesce(F.sum(count), lit(0)), F.count("*")
    ).first()
    normalizer = n_tokens + vocab_size + 1
    root = texts.sparkSession.range(1, numPartitions=1).select(
        lit(ROOT).cast("long").alias("context"),
        lit(None).cast("long").alias("parent"),
        lit(None).cast("long").alias("newest"),
        lit(n_tokens).cast("long").alias("total"),
        lit(1 / normalizer).alias("backoff"),
    )
    levels = [
        _Level(
            root,
            unigrams.withColumns(
                {"probability": (count + 1) / normalizer, "lift": log10(count + 1)}
            ),
        )
    ]

    for depth in range(1, max_depth + 1):
        frequent_pairs = levels[-1].pairs.where(
            (count >= min_count) & ((symbol != END) | (context == ROOT))
        )
        nodes = frequent_pairs.select(
            extend_context_column(context, symbol).alias("context"),
            coalesce(extend_context_column(parent, symbol), lit(ROOT)).alias("parent"),
            symbol.alias("newest"),
            count.alias("total"),
        )
        nodes = materialize(nodes)
        (n_occurrences,) = nodes.agg(F.sum("total")).first()
        if not n_occurrences:
            break
        # A count record's size is mostly its two hashes. For a large corpus, each pass covers at most half the tokens.
        passes = min(
            math.ceil(2 * n_occurrences / n_tokens),
            1 + 16 * n_occurrences // _PASS_BYTES,
        )
        tasks = math.ceil(n_occurrences / passes / _COUNT_BATCH_TOKENS)
        folder = create_scratch_folder(texts.sparkSession)
        with scratch_scope():
            context_filter = BloomFilter.of(nodes, "context")
            pair_counts = _count_next_symbols(
                texts, depth, context_filter, at_least=2, passes=passes, tasks=tasks
            )
            levels.append(
                _build_smoothed_level(pair_counts, nodes, levels[-1].pairs, folder)
            )
    return levels


def _count_next_symbols(
    texts: DataFrame,
    depth: int,
    wanted: BloomFilter | None,
    *,
    at_least: int,
    passes: int,
    tasks: int,
) -> DataFrame:
    """Count how often each ``symbol`` follows each ``context`` at this depth that passes the optional Bloom filter."""
    spark = texts.sparkSession
    shards = shard_count(tasks)
    counts_by_pass = []
    broadcast_filter = spark.sparkContext.broadcast(wanted)
    for pass_index in range(passes):
        partial_counts = map_partitions(
            texts,
            partial(
                _pack_partial_counts,
                broadcast_filter,
                depth,
                _ShufflePass(pass_index, passes),
                shards,
            ),
            PACKS_SCHEMA,
        )
        counts_by_pass.append(
            materialize(
                _COUNT_RECORDS.totals(partial_counts, shards).where(
                    col("count") >= at_least
                )
            )
        )
    return reduce(DataFrame.unionByName, counts_by_pass)


def _pack_partial_counts(
    wanted: Broadcast,
    depth: int,
    this_pass: _ShufflePass,
    shards: int,
    batches: Batches,
) -> Batches:
    return _COUNT_RECORDS.packed(
        shards, _count_next_symbols_in_partition(wanted, depth, batches, this_pass)
    )


def _count_next_symbols_in_partition(
    wanted: Broadcast,
    depth: int,
    batches: Batches,
    this_pass: _ShufflePass = _SINGLE_PASS,
) -> Batches:
    def flush_bucket(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        contexts, symbols = map(np.concatenate, zip(*pairs))
        pairs.clear()
        return _COUNT_RECORDS.summed(
            _COUNT_RECORDS.of(contexts, symbols, np.ones_like(symbols))
        )

    buckets = [[] for _ in range(_COUNT_SPLITS)]
    n_buffered = 0
    for _, _, symbols in iter_chunks(iter_rows(batches)):
        *_, contexts = iter_context_hashes(symbols, depth)
        keys = extended(contexts, symbols)
        positions = np.flatnonzero(this_pass.takes(keys))
        if wanted.value:
            positions = positions[wanted.value.may_hold(contexts[positions])]
        bucket_ids = keys[positions].astype(np.uint8) % _COUNT_SPLITS
        bounds = np.bincount(bucket_ids, minlength=_COUNT_SPLITS).cumsum()
        for bucket, bucket_positions in zip(
            buckets, np.split(positions[bucket_ids.argsort(kind="stable")], bounds)
        ):
            if len(bucket_positions):
                bucket.append((contexts[bucket_positions], symbols[bucket_positions]))
        if (n_buffered := n_buffered + len(positions)) >= _COUNT_BATCH_TOKENS:
            yield from map(flush_bucket, filter(None, buckets))
            n_buffered = 0
    yield from map(flush_bucket, filter(None, buckets))


def _checkpoint_to_parquet(df: DataFrame, location: str) -> DataFrame:
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def _build_smoothed_level(
    pair_counts: DataFrame, nodes: DataFrame, parent_pairs: DataFrame, folder: str
) -> _Level:
    """Add each pair's ``probability`` and ``lift``, the log10 ratio of that probability to the backoff-only estimate.

    The inner join with ``nodes`` drops Bloom filter false positives. The inputs to both columns are checkpointed to
    ``folder`` instead of the results, because they repeat across pairs and so compress better.
    """
    discounted_totals = pair_counts.groupBy("context").agg(
        F.sum(col("count") - 1).alias("kept")
    )
    backoff = 1 - zeroifnull("kept") / col("total")
    nodes = nodes.join(discounted_totals, "context", "left").select(
        *nodes.columns, backoff.alias("backoff")
    )
    nodes = _checkpoint_to_parquet(nodes, f"{folder}/nodes")
    parent_probs = parent_pairs.select(
        col("context").alias("parent"), "symbol", col("probability").alias("inherited")
    )
    joined = lookup(
        pair_counts, nodes.drop("newest"), "context", how="inner", spread_by="symbol"
    )
    joined = _checkpoint_to_parquet(
        joined.join(parent_probs, ["parent", "symbol"]), f"{folder}/pairs"
    )
    backoff_prob = col("backoff") * col("inherited")
    probability = (col("count") - 1) / col("total") + backoff_prob
    lift = log10(probability / backoff_prob)
    pairs = joined.select(
        *pair_counts.columns,
        "parent",
        probability.alias("probability"),
        lift.alias("lift"),
    )
    return _Level(nodes, pairs)


def _save_pruned(levels: list[_Level], min_divergence: float, folder: str) -> None:
    """Prune the tree bottom-up and save it, retaining contexts that meet ``min_divergence`` and their ancestors."""
    states = []
    required_parents = levels[0].nodes.select("context").limit(0)
    for depth, level in reversed(list(enumerate(levels))):
        candidates = level.nodes
        divergence = lit(math.inf)
        pairs = level.pairs.drop("parent", "probability")
        if depth:
            expected_lift = level.pairs.groupBy("context").agg(
                F.sum(col("probability") * col("lift")).alias("lifted")
            )
            divergence = log("backoff") + math.log(10) * zeroifnull("lifted")
            parent_flags = required_parents.withColumn("needed", lit(True))
            candidates = candidates.join(expected_lift, "context", "left").join(
                parent_flags, "context", "left"
            )
            candidates = candidates.where(
                (divergence >= min_divergence) | col("needed")
            )
        retained = candidates.select(
            "context",
            "parent",
            lit(depth).alias("depth"),
            col("total").alias("count"),
            log10("backoff").alias("log_backoff"),
            divergence.alias("divergence"),
            "newest",
        )
        states.append(materialize(retained))
        required_parents = states[-1].select(col("parent").alias("context")).distinct()
        if depth:
            pruned_contexts = materialize(
                level.nodes.select("context").join(states[-1], "context", "left_anti")
            )
            pairs = sparse_lookup(
                pairs, pruned_contexts, "context", how="left_anti", spread_by="symbol"
            )
        pairs.write.parquet(f"{folder}/pairs", mode="append")
    reduce(DataFrame.unionByName, states).write.parquet(f"{folder}/contexts")


@dataclass(frozen=True)
class _TermTable:
    """A task's in-memory lookup table for a subset of the model's terms."""

    keys: pd.Index
    base_score: np.ndarray
    score: np.ndarray

    @classmethod
    def of(cls, batches: Iterable[pa.RecordBatch]) -> _TermTable:
        aggregated = _TERM_RECORDS.summed(
            pa.concat_batches([_TERM_RECORDS.of([], [], []), *batches])
        )
        keys, *scores = (column.to_numpy() for column in aggregated.columns)
        return cls(pd.Index(keys), *scores)

    def answer(
        self, keys: np.ndarray, doc_indices: np.ndarray, n_docs: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Look up the keys and return per-document sums (known words and both scores) and the indices of misses."""
        indexer = self.keys.get_indexer(keys)
        hits = np.flatnonzero(indexer >= 0)
        doc_indices = doc_indices[hits]
        term_indices = indexer[hits]
        base_scores = self.base_score[term_indices]
        sum_by_doc = partial(np.bincount, doc_indices, minlength=n_docs)
        n_known = sum_by_doc(base_scores > 0).astype(np.int64)
        return [
            n_known,
            sum_by_doc(base_scores),
            sum_by_doc(self.score[term_indices]),
        ], np.flatnonzero(indexer < 0)


@dataclass(frozen=True)
class _TermCache:
    """Model data broadcast to every task: the most frequent terms and a Bloom filter of all term keys."""

    depth: int
    frequent: _TermTable
    all_keys: BloomFilter


def _build_terms(model: SuffixTreeModel) -> DataFrame:
    """Return each n-gram's per-occurrence contribution to both scores, with its ``key`` and last symbol (``newest``).

    An n-gram contributes its lift as a pair, and the next token's log backoff as a state. Its ``count`` is the same
    in both roles. Each text has one start and one end, so the end token contributes the first token's backoff.
    """
    context = col("context")
    unigram_lift = when(context == ROOT, col("lift")).otherwise(0.0)
    lifts = model.pairs.select(
        extend_context_column(context, col("symbol")),
        "symbol",
        "count",
        unigram_lift,
        "lift",
    )
    backoffs = model.contexts.where(context != ROOT).select(
        context, "newest", "count", lit(0.0), "log_backoff"
    )
    return lifts.union(backoffs).toDF("key", "newest", "count", *_SCORE_FIELDS)


def _split_terms(terms: DataFrame, at_most: int) -> tuple[DataFrame, DataFrame, int]:
    """Return (frequent terms, rare terms, rare term count), using a histogram to cap frequent terms at ``at_most``."""
    count = col("count")
    histogram = terms.groupBy(floor(8 * log2(count))).agg(F.max(count), F.count("*"))
    threshold, cumulative_size, n_rare = 0, 0, 0
    for _, bin_max, bin_size in sorted(histogram.collect(), reverse=True):
        if (cumulative_size := cumulative_size + bin_size) > at_most:
            threshold = max(threshold, bin_max)
            n_rare = n_rare + bin_size
    return terms.where(count > threshold), terms.where(count <= threshold), n_rare


def score_documents(
    docs: DataFrame, model: SuffixTreeModel, *, cached_pairs: int = 1_000_000
) -> DataFrame:
    """Compute each text's log10 probability under the full tree (``score``) and the root alone (``base_score``).

    Also returns ``doc_id``, ``n_tokens`` (including the end token), ``n_known`` (tokens seen in training), the model's
    ``train_tokens`` and ``perplexity``. At most ``cached_pairs`` pairs and states are broadcast; this limit does not
    affect results. Null and empty texts are scored as a single end token. Each input row produces one output row
    regardless of its ID, so empty input produces empty output. Other columns are ignored. As in training, the input
    is scanned multiple times.
    """
    spark = docs.sparkSession
    terms = _build_terms(model)
    with temporary_settings(spark, _SPARK_CONF):
        root = model.contexts.where(col("context") == ROOT).first()
        (depth,) = model.contexts.agg(F.max("depth")).first()
        frequent_terms, rare_terms, n_rare = _split_terms(terms, cached_pairs)
        cached_terms = _TermTable.of(
            frequent_terms.select(_TERM_RECORDS.schema.names)
            .toArrow()
            .cast(_TERM_RECORDS.schema)
            .to_batches()
        )
        broadcast_cache = spark.sparkContext.broadcast(
            _TermCache(depth, cached_terms, BloomFilter.of(terms, "key"))
        )

        # Key rows by content hash, since their position may change between passes. Duplicates add to the same sums.
        texts = _select_texts(docs).withColumn("row", xxhash64("doc_id", "text"))
        ids = materialize(
            texts.select("doc_id", "row", monotonically_increasing_id().alias("place"))
        )
        sums = _compute_row_sums(
            texts.select("row", "text"), broadcast_cache, rare_terms, n_rare
        )
    n_tokens, n_known = (expr(f"{name} div copies") for name in ("n_tokens", "n_known"))
    base_score, score = (
        n_tokens * root.log_backoff + col(name) / col("copies")
        for name in _SCORE_FIELDS
    )
    return lookup(ids, sums, "row", spread_by="place").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        lit(root["count"]).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _compute_row_sums(
    texts: DataFrame, cache: Broadcast, rare_terms: DataFrame, n_rare: int
) -> DataFrame:
    """Sum the terms for each row, shuffling cache misses to the shards that hold the rare terms.

    Each pass merges its partial sums into the running totals, so the last pass produces the final sums.
    """
    # For a large corpus, the cache misses take about twice as much space as the stored texts.
    passes = min(
        _MAX_PASSES if n_rare else 1, 1 + 2 * input_bytes(texts) // _PASS_BYTES
    )
    shards = shard_count(
        math.ceil(max(n_rare / _TERMS_PER_SHARD, task_count(texts)) / passes)
    )

    def score_pass(this_pass: _ShufflePass) -> DataFrame:
        terms = rare_terms.where(col("newest").between(*this_pass.bounds)).select(
            _TERM_RECORDS.schema.names
        )
        terms = map_partitions(
            terms.coalesce(shards), partial(_pack_terms, shards), PACKS_SCHEMA
        )
        cache_results = map_partitions(
            texts, partial(_score_from_cache, cache, this_pass, shards), PACKS_SCHEMA
        )
        copartitioned = repartition_by_shard(
            terms.union(cache_results), shards
        ).sortWithinPartitions("kind")
        return map_partitions(
            copartitioned, partial(_score_from_shard, shards), PACKS_SCHEMA
        )

    def merge_sums(acc: DataFrame, partial_sums: DataFrame) -> DataFrame:
        return partial_sums.union(materialize(_SUM_RECORDS.subtotals(acc, shards)))

    folder = create_scratch_folder(texts.sparkSession)
    with scratch_scope():
        sums = reduce(
            merge_sums,
            (
                score_pass(_ShufflePass(pass_index, passes))
                for pass_index in range(passes)
            ),
        )
        return _checkpoint_to_parquet(
            _SUM_RECORDS.totals(sums, shards), f"{folder}/sums"
        )


def _pack_terms(shards: int, batches: Batches) -> Batches:
    return _TERM_RECORDS.packed(shards, coalesce_batches(batches))


def _iter_candidate_keys(
    cache: _TermCache, this_pass: _ShufflePass, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the end positions and keys of candidate n-grams whose last symbol is in this pass.

    An n-gram can have a term only if its suffix (the n-gram without its first symbol) also has one.
    """
    positions = np.flatnonzero(this_pass.takes(symbols))
    yield positions, symbols[positions]
    for depth in range(1, cache.depth + 1):
        keys = reduce(
            extended,
            (
                symbols.take(positions - offset, mode="wrap")
                for offset in range(depth, -1, -1)
            ),
        )
        candidate_indices = np.flatnonzero(cache.all_keys.may_hold(keys))
        positions = positions[candidate_indices]
        yield positions, keys[candidate_indices]


def _score_from_cache(
    shared: Broadcast, this_pass: _ShufflePass, shards: int, batches: Batches
) -> Batches:
    """Yield packs of per-row partial sums from the broadcast cache, and of shard lookup requests for cache misses."""
    chunk_results = (
        _score_chunk(shared.value, this_pass, chunk)
        for chunk in iter_chunks(iter_rows(batches))
    )
    while group := list(islice(chunk_results, _PACKED_CHUNKS)):
        for record_type, records in zip((_SUM_RECORDS, _LOOKUP_RECORDS), zip(*group)):
            yield from record_type.packed(shards, coalesce_batches(records))


def _score_chunk(
    cache: _TermCache, this_pass: _ShufflePass, chunk: Chunk
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the chunk's partial sums and lookup requests. Rows and tokens are counted only in the first pass."""
    positions, keys = map(
        np.concatenate, zip(*_iter_candidate_keys(cache, this_pass, chunk.symbols))
    )
    row_ids = np.array(chunk.doc_ids, np.int64)
    doc_indices = np.repeat(np.arange(len(row_ids)), chunk.sizes)[positions]
    sums, misses = cache.frequent.answer(keys, doc_indices, len(row_ids))
    misses = misses[doc_indices[misses].argsort(kind="stable")]
    row_counts = np.full_like(row_ids, this_pass.number == 0)
    return _SUM_RECORDS.of(
        row_ids, row_counts, row_counts * chunk.sizes, *sums
    ), _LOOKUP_RECORDS.of(keys[misses], row_ids[doc_indices[misses]])


def _score_from_shard(shards: int, packs: Batches) -> Batches:
    """Resolve a shard's lookups and pack their sums along with those from the cache. Only terms are kept in memory."""

    def iter_partial_sums() -> Batches:
        terms = _TermTable.of([])
        for record_type, batches in unpack_records(
            packs, _TERM_RECORDS, _LOOKUP_RECORDS, _SUM_RECORDS
        ):
            if record_type is _TERM_RECORDS:
                terms = _TermTable.of(batches)
            elif record_type is _LOOKUP_RECORDS:
                yield from (
                    _resolve_lookups(terms, requests)
                    for requests in coalesce_batches(batches)
                )
            else:
                yield from batches

    return _SUM_RECORDS.packed(shards, coalesce_batches(iter_partial_sums()))


def _resolve_lookups(terms: _TermTable, requests: pa.RecordBatch) -> pa.RecordBatch:
    doc_indices, row_ids = pd.factorize(requests["row"].to_numpy())
    sums, _ = terms.answer(requests["key"].to_numpy(), doc_indices, len(row_ids))
    return _SUM_RECORDS.of(
        row_ids, np.zeros_like(row_ids), np.zeros_like(row_ids), *sums
    ).filter(np.any(sums, axis=0))
