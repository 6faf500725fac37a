from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import ascii_lower, create_df, random_text, with_clashing_columns
from tests.support import assert_matches_sql, rows
from wardmill.llm.decontamination import compute_benchmark_overlap, decontaminate
from wardmill.llm.equivalent_sql import BENCHMARK_OVERLAP
from wardmill.llm.jobs import run_benchmark_overlap
from wardmill.llm.suffix_automaton import SuffixAutomaton

BENCHMARK_SCHEMA = "item_id long, text string"
WORDS_STRATEGY = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


def reference_matches(words, items, window):
    positions, matched_ids = set(), set()
    for item_id, item_words in items:
        size = min(window, len(item_words))
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        ]
        for start in range(len(words) - size + 1):
            if words[start : start + size] in ngrams:
                positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return positions, matched_ids


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


@settings(deadline=None, max_examples=500)
@given(st.lists(WORDS_STRATEGY, max_size=5), WORDS_STRATEGY, st.integers(1, 5))
def test_automaton_finds_all_matching_ngrams(items, words, window):
    items = list(enumerate(items))
    _, spans, matched_ids = SuffixAutomaton(items, window).scan(words)
    assert (
        {pos for span in spans for pos in range(*span)},
        matched_ids,
    ) == reference_matches(words, items, window)


@pytest.mark.parametrize("shard_words", [1000, 25])
def test_overlap_matches_brute_force_for_any_shard_size(
    spark, as_if_large, shard_words
):
    rng = random.Random(3)

    def make_text(num_words):
        return "".join(
            rng.choice("aAbé7") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(num_words)
        )

    items = [
        *((n, make_text(n)) for n in range(2, 12)),
        (9, make_text(6)),
        (None, make_text(5)),
        (20, None),
        (21, "?!"),
    ]
    docs = [
        *((n, make_text(n)) for n in range(40)),
        (40, None),
        *[(41, make_text(30))] * 30,
        (None, make_text(20)),
    ]
    expected = []
    for doc_id, doc in docs:
        positions, matched_ids = reference_matches(
            split(doc), [(item_id, split(text)) for item_id, text in items], 4
        )
        expected.append(
            (
                doc_id,
                len(split(doc)),
                len(positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    input_dfs = with_clashing_columns(create_df(spark, docs)), with_clashing_columns(
        create_df(spark, items, BENCHMARK_SCHEMA)
    )
    overlap = compute_benchmark_overlap(*input_dfs, window=4, shard_words=shard_words)
    assert rows(overlap, "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_redacts_matching_spans_and_drops_documents_above_max_coverage(spark):
    items = create_df(
        spark,
        [(1, "What is two plus two?"), (2, "before it comes after")],
        BENCHMARK_SCHEMA,
    )
    long_text = random_text(1, 200_000)
    docs = with_clashing_columns(
        create_df(
            spark,
            [
                (1, "So: WHAT is two, plus two"),
                (2, f"{long_text} é before it what is two plus\ncomes after."),
                (3, "what is two"),
                (4, None),
            ],
        )
    )
    cleaned = decontaminate(docs, items, window=4, max_coverage=0.5)
    assert cleaned.columns == docs.columns
    redacted_text = f"{long_text} é before it […]\ncomes after."
    assert rows(cleaned, "doc_id", "text") == [
        (2, redacted_text),
        (3, "what is two"),
        (4, None),
    ]
    assert (
        compute_benchmark_overlap(cleaned, items, window=4)
        .filter("n_hit > 0")
        .isEmpty()
    )
    assert rows(decontaminate(docs, items, window=4, max_coverage=0), "doc_id") == [
        (3,),
        (4,),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        rows(
            compute_benchmark_overlap(
                create_df(spark, []), create_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
            )
        )
        == []
    )
    assert rows(
        decontaminate(
            create_df(spark, [(1, "a")]), create_df(spark, [], BENCHMARK_SCHEMA)
        )
    ) == [(1, "a")]


def test_job_matches_equivalent_sql(spark, corpus_dir):
    overlap = run_benchmark_overlap(spark, corpus_dir)
    assert not overlap.filter("contaminated").isEmpty()
    assert_matches_sql(overlap, BENCHMARK_OVERLAP, corpus_dir)
