"""Mix sources according to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. The training order is a
sequence of slots. Slot i is assigned to the source whose cumulative weight interval contains the i-th van der Corput
point, and a source's k-th slot holds its k-th block. The points cover every interval evenly, so any contiguous run
of n slots matches the target mix to within a few blocks, whereas random sampling would deviate by about sqrt(n).

Only built-in Spark functions are used. No step moves an entire source, or the full list of sources, into a single
partition. Results do not depend on input partitioning, so reruns are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    exists,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    nanvl,
    regexp_extract_all,
    reverse,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wardmill.llm.corpus import (
    WHITESPACE_CHARS,
    join_decisions,
    or_empty,
    row_key,
    unique_column_name,
    word_count,
)
from wardmill.operators.lookup import lookup
from wardmill.operators.ordered import with_row_numbers, with_running_aggregates
from wardmill.session import get_shuffle_partitions
from wardmill.sources.scratch import materialize

# Maximum number of points per join key in the binned range join of points to sources.
_CELL_POINTS = 4096

# Null-safe join key: unlike the raw column, the struct compares equal when the source is null.
_ORIGIN_EXPR = "struct(cast(source AS string) AS source) AS origin"


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("is_null", isnull("source"))
    cycle_index = ((col("number") - 1) % len(cycle)).cast("int")
    weight = get(lit([float(weight) for weight in cycle]), cycle_index)
    return with_row_numbers(sources, "number", ["is_null", "source"]).select(
        "source", weight.alias("weight")
    )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix of ``docs``; see ``plan_mix``."""

    docs: DataFrame
    _sizes: DataFrame
    _pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words used) and ``source`` per row."""
        words_taken = self._pieces.groupBy("row").agg(
            F.sum("piece.taken").alias("taken")
        )
        return self._sizes.join(words_taken, "row", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "origin.source",
        )

    def texts(self) -> DataFrame:
        """Return the training stream: one row per document segment in a block, with the document's columns.

        Read it ordered by ``slot`` and ``position``, the segment's word offset within its block. ``text`` contains
        ``taken`` words starting at document offset ``first_word``, with whitespace preserved, and ``epoch`` counts
        previous uses of the document. Input columns with these names are overwritten.
        """
        decisions = self._pieces.groupBy("key").agg(
            struct(
                first("size").alias("size"), collect_list("piece").alias("pieces")
            ).alias("decision")
        )
        plan_col, words_col, piece_col = (
            unique_column_name(self.docs, name) for name in ("plan", "words", "piece")
        )
        needs_split = exists(
            f"{plan_col}.pieces", lambda piece: piece.taken < col(f"{plan_col}.size")
        )
        words_with_whitespace = regexp_extract_all(
            or_empty("text"),
            lit(f"[{WHITESPACE_CHARS}]*+[^{WHITESPACE_CHARS}]++[{WHITESPACE_CHARS}]*+"),
            0,
        )
        planned_docs = join_decisions(self.docs, decisions, plan_col).withColumn(
            words_col, when(needs_split, words_with_whitespace)
        )
        excerpt = F.slice(
            words_col,
            (col(piece_col).first_word + 1).cast("int"),
            col(piece_col).taken.cast("int"),
        )
        return (
            planned_docs.withColumn(piece_col, explode(f"{plan_col}.pieces"))
            .withColumn("text", coalesce(array_join(excerpt, ""), "text"))
            .withColumns(
                {
                    name: col(piece_col)[name]
                    for name in self._pieces.schema["piece"].dataType.names
                }
            )
            .drop(plan_col, words_col, piece_col)
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of rows with ``doc_id``, ``source`` and ``text``, using the ``weight`` of each ``source``.

    A budget of ``share`` times the total word count is allocated to sources by weight. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed by weight among the other sources. Each
    source contributes its target rounded to a whole word, and uses all its documents before repeating any.

    Null is treated as a distinct source. Sources without a positive weight contribute nothing, and multiple weights
    for a source are summed. Null and empty texts have no words and are never sampled; long texts span multiple blocks.
    Every row is a separate document, regardless of its id or any duplicates. Empty input produces an empty mix.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "share must not be negative, and max_epochs and block_words must be positive"
        )
    doc_sizes = docs.select(
        row_key(docs).alias("key"), expr(_ORIGIN_EXPR), word_count("text").alias("size")
    )
    doc_sizes = materialize(doc_sizes.withColumn("row", monotonically_increasing_id()))
    targets = materialize(_compute_targets(doc_sizes, weights, share, max_epochs))
    sizes = lookup(doc_sizes, targets, "origin", how="inner", spread_by="row")
    pieces = _split_into_blocks(sizes, block_words, seed).join(
        _schedule_blocks(targets, block_words), ["origin", "block"]
    )
    piece = struct("slot", "position", "epoch", "first_word", "taken").alias("piece")
    return MixPlan(docs, sizes, pieces.select("row", "key", "size", piece))


def _compute_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute ``source_size``, ``target`` and ``quota`` (the target rounded to whole words) for each ``origin``.

    Uses water-filling: each target is ``level * weight``, up to its cap. With sources ordered by when they reach
    their cap, assuming that exactly a given prefix is capped yields a candidate level that exhausts the budget. No
    candidate exceeds the true level and the correct prefix attains it, so taking the maximum avoids iterating.
    """
    weight, cap = col("weight"), col("cap")
    source_weights = weights.groupBy(expr(_ORIGIN_EXPR)).agg(
        F.sum(weight.cast("double")).alias("weight")
    )
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
    )
    clamped_weight = greatest(nanvl(weight, lit(0.0)), lit(0.0))
    sources = sources.withColumns(
        {"weight": clamped_weight, "cap": col("source_size") * max_epochs}
    )
    running_totals = with_running_aggregates(
        materialize(
            sources.withColumn("haste", try_divide(weight, cap)).filter(cap > 0)
        ),
        [],
        ["haste", "origin"],
        sums={"open_weight": weight, "open_cap": cap},
        totals={"all_cap": cap, "all_size": col("source_size")},
    )
    remaining_budget = share * col("all_size") - (col("all_cap") - col("open_cap"))
    level = (
        running_totals.agg(F.max(try_divide(remaining_budget, "open_weight"))).first()[
            0
        ]
        or 0.0
    )
    target = least(cap.cast("double"), level * weight)
    return sources.select(
        "origin",
        "source_size",
        target.alias("target"),
        F.round(target).cast("long").alias("quota"),
    )


def _with_exclusive_prefix_sum(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], amount: Column
) -> DataFrame:
    """Add a ``before`` column with the sum of ``amount`` over the preceding rows in each group.

    Rows are ordered by ``place``, which is uniformly distributed from 0 to 1, and then by ``order_cols``. Equal-width
    buckets of ``place`` are summed in parallel, and only the bucket totals are combined.
    """
    bucket_keys = [*group_cols, "stretch"]
    num_buckets = 4 * get_shuffle_partitions(df.sparkSession)
    bucketed = df.withColumns(
        {"stretch": floor(col("place") * num_buckets), "amount": amount}
    )

    def sum_preceding(keys: Sequence[str], *order_by: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("amount").over(window) - col("amount")

    bucket_totals = bucketed.groupBy(*bucket_keys).agg(F.sum("amount").alias("amount"))
    with_offsets = bucketed.join(
        bucket_totals.select(
            *bucket_keys, sum_preceding(group_cols, "stretch").alias("carried")
        ),
        bucket_keys,
    )
    return with_offsets.select(
        *df.columns,
        (col("carried") + sum_preceding(bucket_keys, "place", *order_cols)).alias(
            "before"
        ),
    )


def _schedule_blocks(targets: DataFrame, block_words: int) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each ``origin``.

    The first 2^m van der Corput points, scaled by 2^m, are a permutation of the integers below 2^m. With weights
    measured in blocks, each source therefore gets exactly one slot per block. Slots whose point falls outside every
    source's interval stay empty.
    """
    spark = targets.sparkSession
    num_blocks = expr(f"(quota + {block_words - 1}) div {block_words}")
    cumulative = with_running_aggregates(
        targets.filter("quota > 0"), [], ["origin"], sums={"end": num_blocks}
    )
    intervals = materialize(
        cumulative.select("origin", (col("end") - num_blocks).alias("start"), "end")
    )
    total_blocks, num_sources = intervals.agg(
        coalesce(F.max("end"), lit(0)), count("*")
    ).first()

    num_bits = max(total_blocks - 1, 1).bit_length()
    bit_reversed = conv(reverse(lpad(F.bin("id"), num_bits, "0")), 2, 10).cast("long")
    points = spark.range(2**num_bits).select(
        col("id").alias("slot"), bit_reversed.alias("point")
    )

    bin_width = min(total_blocks // max(num_sources, 1) + 1, _CELL_POINTS)
    binned_intervals = intervals.withColumn(
        "cell",
        explode(expr(f"sequence(start div {bin_width}, (end - 1) div {bin_width})")),
    )
    binned_points = points.withColumn("cell", expr(f"point div {bin_width}"))
    matched = binned_points.join(materialize(binned_intervals), "cell").filter(
        "start <= point AND point < end"
    )
    slots = matched.select("origin", "slot", (col("slot") / 2**num_bits).alias("place"))
    return _with_exclusive_prefix_sum(slots, ["origin"], ["slot"], lit(1)).select(
        "origin", col("before").alias("block"), "slot"
    )


def _split_into_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Reshuffle each source per epoch, truncate it to its quota, and split documents at block boundaries."""
    epochs = explode(expr("sequence(0, int((quota - 1) div source_size))"))
    doc_epochs = sizes.filter("size > 0 AND quota > 0").withColumn("epoch", epochs)
    shuffled = doc_epochs.withColumn(
        "place", xxhash64(lit(seed), "epoch", "key") / 2.0**64 + 0.5
    )
    with_offsets = _with_exclusive_prefix_sum(
        shuffled, ["origin", "epoch"], ["key", "row"], col("size")
    )
    spans = with_offsets.withColumn(
        "start", expr("epoch * source_size + before")
    ).filter("start < quota")
    spans = spans.withColumn("end", expr("least(start + size, quota)"))

    blocks = explode(
        expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")
    )
    block_start = col("block") * block_words
    piece_start = greatest("start", block_start)
    return spans.withColumn("block", blocks).select(
        "origin",
        "block",
        "row",
        "key",
        "size",
        "epoch",
        (piece_start - block_start).alias("position"),
        (piece_start - col("start")).alias("first_word"),
        (least("end", block_start + block_words) - piece_start).alias("taken"),
    )
