"""Detect and remove benchmark contamination in training documents.

Benchmark items are indexed in a generalised suffix automaton that each task streams its documents through, so the
corpus is not shuffled. Words are ASCII-lowercased runs of digits, letters and non-ASCII characters, so matching
ignores punctuation and layout.

Each broadcast shard holds at most ``shard_words`` words, or a single longer item. Every additional shard costs one
more pass over the corpus. The few matches from those passes are joined back in, so sharding does not affect the result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, isnotnull, lit, sha2

from wardmill.llm.corpus import unique_column_name, to_utf8_bytes
from wardmill.llm.suffix_automaton import SuffixAutomaton
from wardmill.llm.tasks import make_row_udf
from wardmill.operators.lookup import lookup
from wardmill.sources.scratch import materialize

# An automaton of this size takes about 200 MB in each Python worker.
SHARD_WORDS = 250_000

# Replaces a removed passage. The ellipsis counts as a word, so the surrounding text cannot join into a new match.
REDACTION_MARKER = "[…]".encode()

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(bytes([byte])) else ord(" ")
    for byte in bytes(range(256)).lower()
)

_RANGES_TYPE = "array<struct<start: bigint, end: bigint>>"
_MATCHES_SCHEMA = f"longest bigint, ranges {_RANGES_TYPE}, items array<string>"
_OVERLAP_SCHEMA = f"n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>, spans {_RANGES_TYPE}, rest binary"


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            start = merged[-1][0]
            end = max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


@dataclass
class _BenchmarkShard:
    """Benchmark items broadcast as plain text. Each worker builds the automaton lazily."""

    items: list[tuple[str | None, bytes]]
    window: int

    @cached_property
    def automaton(self) -> SuffixAutomaton:
        return SuffixAutomaton(
            ((item_id, _tokenize(text)) for item_id, text in self.items), self.window
        )


def _iter_benchmark_shards(
    benchmark: DataFrame, window: int, shard_words: int
) -> Iterator[_BenchmarkShard]:
    """Split the benchmark into shards. Yields at least one shard, even for an empty benchmark."""
    shard = _BenchmarkShard([], window)
    total_words = 0
    for item_id, text in benchmark.select(
        col("item_id").cast("string"), to_utf8_bytes("text")
    ).toLocalIterator():
        num_words = len(_tokenize(text))
        if shard.items and total_words + num_words > shard_words:
            yield shard
            shard = _BenchmarkShard([], window)
            total_words = 0
        if num_words:
            shard.items.append((item_id, bytes(text)))
            total_words += num_words
    yield shard


def _find_matches(shard: Broadcast, text: bytes) -> tuple | None:
    longest, ranges, item_ids = shard.value.automaton.scan(_tokenize(text))
    return (longest, _merge_ranges(ranges), list(item_ids)) if ranges else None


def _compute_overlap(
    shard: Broadcast, text: bytes, earlier: list[dict] | None
) -> tuple:
    """Merge this shard's matches with those of earlier shards, returning overlap metrics and the redacted text."""
    words = _tokenize(text)
    longest, ranges, item_ids = shard.value.automaton.scan(words)
    for matches in earlier or ():
        longest = max(longest, matches["longest"])
        ranges += [(span["start"], span["end"]) for span in matches["ranges"]]
        item_ids.update(matches["items"])
    if not ranges:
        return len(words), 0, 0, [], [], None

    spans = _merge_ranges(ranges)
    word_offsets = [word.span() for word in _WORD.finditer(text.lower())]
    boundaries = [
        0,
        *(
            offset
            for start, end in spans
            for offset in (word_offsets[start][0], word_offsets[end - 1][1])
        ),
        len(text),
    ]
    redacted_text = REDACTION_MARKER.join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        len(words),
        sum(end - start for start, end in spans),
        longest,
        sorted(item_ids - {None}),
        spans,
        redacted_text,
    )


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, name: str, window: int, shard_words: int
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be positive")
    spark = docs.sparkSession
    digest_name = unique_column_name(docs, f"{name}_digest")
    digest = sha2(to_utf8_bytes("text"), 256).alias(digest_name)

    shards = map(
        spark.sparkContext.broadcast,
        _iter_benchmark_shards(benchmark, window, shard_words),
    )
    shard, shard_matches = next(shards), []
    for next_shard in shards:
        matched = docs.select(
            digest,
            make_row_udf(spark, partial(_find_matches, shard), _MATCHES_SCHEMA)(
                to_utf8_bytes("text")
            ).alias(name),
        )
        shard_matches.append(
            materialize(matched.filter(isnotnull(name)).dropDuplicates([digest_name]))
        )
        shard.destroy()
        shard = next_shard

    if shard_matches:
        earlier_matches = (
            reduce(DataFrame.union, shard_matches)
            .groupBy(digest_name)
            .agg(collect_list(name).alias(name))
        )
        joined = lookup(
            docs.withColumn(digest_name, digest),
            materialize(earlier_matches),
            digest_name,
            spread_by="doc_id",
        )
        docs = joined.drop(digest_name)
    else:
        docs = docs.withColumn(name, lit(None).cast("array<string>"))
    return docs.withColumn(
        name,
        make_row_udf(spark, partial(_compute_overlap, shard), _OVERLAP_SCHEMA)(
            to_utf8_bytes("text"), col(name)
        ),
    )


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Measure each document's n-gram overlap with a benchmark of ``item_id`` and ``text`` rows.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. A document word is a hit
    if it falls within a matching window. Returns ``doc_id``, ``n_words``, ``n_hit``, ``longest_match`` (the word count
    of the longest match ending in a window), ``item_ids`` (distinct, sorted strings) and ``spans`` (zero-based,
    end-exclusive ranges of hit words).

    Null texts have no words, and items without words match nothing. Items with a null id match but are not listed.
    Each input row produces one output row, regardless of its id; other columns are ignored. An empty benchmark
    produces no matches.
    """
    with_overlap = _with_overlap(
        docs.select("doc_id", "text"), benchmark, "overlap", window, shard_words
    )
    return with_overlap.select("doc_id", "overlap.*").drop("rest")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    max_coverage: float = 0.2,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Redact the spans found by ``compute_benchmark_overlap``, preserving all document columns.

    Each span is replaced with ``REDACTION_MARKER``. A document is dropped if its spans cover more than
    ``max_coverage`` of its words, so 0 keeps only uncontaminated documents. Those pass through unchanged, including
    null texts and duplicate rows. Columns derived from the text, such as its length, are not recomputed.
    """
    name = unique_column_name(docs, "overlap")
    overlap = col(name)
    with_overlap = _with_overlap(docs, benchmark, name, window, shard_words)
    filtered = with_overlap.filter(overlap.n_hit <= max_coverage * overlap.n_words)
    return filtered.withColumn(
        "text", coalesce(overlap.rest.cast("string"), "text")
    ).drop(name)
