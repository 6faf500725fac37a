from __future__ import annotations

import math
from collections import Counter

import pytest

from tests.llm.support import (
    create_df,
    random_text,
    uses_python_udf,
    split_on_whitespace,
    stored,
    with_clashing_columns,
)
from tests.support import rows, settings
from wardmill.llm.jobs import run_source_mix
from wardmill.llm.mixing import assign_round_robin_weights, plan_mix

DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights=None, share=1.0):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    active_weights = dict(
        weights
        or {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    )
    targets, budget = dict.fromkeys(sizes, 0), share * sum(sizes.values())
    while active_weights:
        quotas = {
            source: budget * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        if not (
            capped_sources := [
                source for source in quotas if quotas[source] > 3 * sizes[source]
            ]
        ):
            return targets | quotas
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            budget -= targets[source]
            del active_weights[source]
    return targets


def assert_meets_targets(usage, records, **target_kwargs):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in records:
        sizes[source] += len(split_on_whitespace(text))
    targets = reference_targets(sizes, **target_kwargs)
    usage_rows = usage.collect()
    expected_doc_sizes = Counter(
        (doc_id, len(split_on_whitespace(text))) for doc_id, text, _ in records
    )
    assert Counter((row.doc_id, row.size) for row in usage_rows) == expected_doc_sizes
    for row in usage_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = row.target / max(row.source_size, 1)
        assert (
            math.floor(epochs) * row.size
            <= row.taken
            <= min(math.ceil(epochs), 3) * row.size
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= 0.5 + 1e-6 for source in sizes
    )


EDGE_CASE_DOCS = [
    *[(n, random_text(n, 5 + n % 40), "big") for n in range(150)],
    *[
        (200, "tiny", "b"),
        (201, None, "Z"),
        (202, "", "é"),
        (203, "a\xa0b  c\n" * 400, None),
    ],
    *[
        (204, random_text(1, 300), "\U0001f600"),
        (205, random_text(2, 30_000), "\uff5e"),
    ],
    *[(206, random_text(3, 70), "twice")] * 2,
    (None, random_text(4, 90), "twice"),
]


def test_edge_case_sources_meet_capped_targets(spark, any_plan):
    docs = with_clashing_columns(
        create_df(spark, EDGE_CASE_DOCS, DOCS_WITH_SOURCE_SCHEMA)
    )
    mix = plan_mix(docs, assign_round_robin_weights(docs), block_words=64)
    assert_meets_targets(mix.usage(), EDGE_CASE_DOCS)
    assert not uses_python_udf(mix.usage()) and not uses_python_udf(mix.texts())

    words_by_doc = {
        doc_id: split_on_whitespace(text) for doc_id, text, _ in EDGE_CASE_DOCS
    }
    sampled_words = Counter()
    for chunk in mix.texts().collect():
        assert (
            split_on_whitespace(chunk.text)
            == words_by_doc[chunk.doc_id][chunk.first_word :][: chunk.taken]
        )
        assert chunk.plan == chunk.words == "mine"
        sampled_words[chunk.doc_id] += chunk.taken
    assert sampled_words == +Counter(
        dict(mix.usage().groupBy("doc_id").sum("taken").collect())
    )


def test_blocks_are_fixed_size_proportionally_interleaved_and_deterministic(spark):
    records = [(n, random_text(n, 5 + n % 50), "abc"[n % 3]) for n in range(600)]
    shares = {"a": 0.6, "b": 0.3, "c": 0.1}
    weights = create_df(spark, shares.items(), WEIGHTS_SCHEMA)
    columns = "slot", "position", "source", "taken", "doc_id"
    chunks = rows(
        plan_mix(
            create_df(spark, records, DOCS_WITH_SOURCE_SCHEMA), weights, block_words=32
        ).texts(),
        *columns,
    )

    block_sizes = Counter()
    for slot, position, source, num_words, _ in chunks:
        assert position == block_sizes[slot, source]
        block_sizes[slot, source] += num_words
    assert len({slot for slot, _ in block_sizes}) == len(block_sizes) > 500
    assert sum(size != 32 for size in block_sizes.values()) <= len(shares)
    blocks_per_source = Counter()
    for num_blocks, (_, source) in enumerate(block_sizes, 1):
        blocks_per_source[source] += 1
        assert all(
            abs(blocks_per_source[name] - num_blocks * share) < 4
            for name, share in shares.items()
        )

    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        rerun_mix = plan_mix(
            create_df(spark, records[::-1], DOCS_WITH_SOURCE_SCHEMA).repartition(2),
            weights,
            block_words=32,
        )
        assert rows(rerun_mix.texts(), *columns) == chunks


@pytest.mark.parametrize("share", [0.25, 50])
def test_excludes_unweighted_sources_and_enforces_epoch_cap(spark, share):
    weights = create_df(
        spark,
        [("big", 1.0), (None, 1.0), (None, 1.0), ("b", None), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    usage = plan_mix(
        create_df(spark, EDGE_CASE_DOCS, DOCS_WITH_SOURCE_SCHEMA), weights, share=share
    ).usage()
    assert_meets_targets(
        usage, EDGE_CASE_DOCS, weights={"big": 1, None: 2}, share=share
    )


@pytest.mark.parametrize("records", [[], [(1, None, None)]])
def test_corpus_without_words_returns_empty_mix(spark, records):
    docs = create_df(spark, records, DOCS_WITH_SOURCE_SCHEMA)
    mix = plan_mix(docs, assign_round_robin_weights(docs))
    assert_meets_targets(mix.usage(), records)
    assert rows(mix.texts()) == []


def test_sample_sources_meet_targets(spark, corpus_dir):
    assert_meets_targets(
        run_source_mix(spark, corpus_dir),
        stored(corpus_dir, "documents", "doc_id", "text", "source"),
    )
