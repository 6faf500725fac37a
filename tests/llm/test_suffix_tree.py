from __future__ import annotations

import math
import random
import time
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.support import (
    ascii_lower,
    create_df,
    random_text,
    split_on_whitespace,
    stored,
    with_clashing_columns,
)
from tests.shuffles import moved, list_shuffle_files, shuffles_of_writes
from tests.support import rows, settings
from wardmill.llm import context_tree, key_filter, suffix_tree
from wardmill.llm.jobs import run_language_model_scores
from wardmill.llm.suffix_tree import SuffixTreeModel, score_documents, train_suffix_tree

END, UNSEEN = "", "never seen"


def tokenize(text):
    return [*split_on_whitespace(ascii_lower(text)), END]


def iter_token_contexts(text, depth=3):
    """Yield each token with its preceding contexts of up to ``depth`` tokens, shortest first."""
    tokens = [END, *tokenize(text)]
    for index in range(1, len(tokens)):
        yield tokens[index], [
            tuple(tokens[index - size : index]) for size in range(min(depth, index) + 1)
        ]


class ReferenceSuffixTree:
    """Pure-Python reference model that evaluates each distribution over the full vocabulary."""

    def __init__(self, texts, min_count, min_divergence):
        self.followers = defaultdict(Counter)
        for token, suffixes in (
            step for text in texts for step in iter_token_contexts(text)
        ):
            for suffix in suffixes:
                self.followers[suffix][token] += 1
        self.alphabet = [*self.followers[()], UNSEEN]
        self.examined = [
            state
            for state, counts in self.followers.items()
            if state and counts.total() >= min_count
        ]
        divergent = [
            state for state in self.examined if self.divergence(state) >= min_divergence
        ]
        self.states = {
            state[start:] for state in divergent for start in range(len(state))
        } | {()}

    def probability(self, token, state):
        counts = self.followers[state]
        if not state:
            return (counts[token] + 1) / (counts.total() + len(counts) + 1)
        return (
            max(counts[token] - 1, 0) + len(counts) * self.probability(token, state[1:])
        ) / counts.total()

    def divergence(self, state):
        pairs = [
            (self.probability(token, state), self.probability(token, state[1:]))
            for token in self.alphabet
        ]
        assert sum(prob for prob, _ in pairs) == pytest.approx(1)
        return sum(prob * math.log(prob / parent_prob) for prob, parent_prob in pairs)

    def scores(self, text):
        steps = [
            (token, max(self.states.intersection(suffixes), key=len))
            for token, suffixes in iter_token_contexts(text)
        ]
        base_score = sum(math.log10(self.probability(token, ())) for token, _ in steps)
        score = sum(math.log10(self.probability(*step)) for step in steps)
        n_known = sum(token in self.followers[()] for token, _ in steps)
        return (
            len(steps),
            n_known,
            self.followers[()].total(),
            pytest.approx(base_score),
            pytest.approx(score),
        )


def chatter(seed):
    """Generate text from random words and two phrases whose last word depends on the first."""
    rng = random.Random(seed)
    parts = [
        "a",
        "b",
        "C",
        "é",
        "red hot stove",
        "ice hot tea",
        f"rare{rng.randrange(60)}",
    ]
    return "\t".join(rng.choices(parts, k=rng.randrange(30)))


def test_scores_match_reference_model_for_any_cache_size(spark, any_plan, tmp_path):
    train_texts = [*map(chatter, range(200)), None, "", *["same again"] * 30]
    docs = [
        (1, None),
        (2, ""),
        (3, "new " * 99),
        *[(4, chatter(0))] * 2,
        *((n, chatter(n)) for n in range(300, 330)),
    ]
    docs.append((None, "ice hot stove"))
    reference = ReferenceSuffixTree(train_texts, min_count=10, min_divergence=0.1)
    assert ("red", "hot") in reference.states and len(reference.states) < len(
        reference.examined
    )

    corpus_df = with_clashing_columns(create_df(spark, enumerate(train_texts)))
    train_suffix_tree(corpus_df, min_count=10, min_divergence=0.1).save(str(tmp_path))
    model = SuffixTreeModel.load(spark, str(tmp_path))
    assert model.contexts.count() == len(reference.states)
    for cached_pairs in (0, 50, 10**6):
        scores_df = score_documents(
            with_clashing_columns(create_df(spark, docs)),
            model,
            cached_pairs=cached_pairs,
        )
        assert rows(scores_df.drop("perplexity")) == [
            (doc_id, *reference.scores(text)) for doc_id, text in docs
        ]


def test_min_count_does_not_scale_with_corpus_size(spark):
    phrases = {"red hot iron stove": 20, "ice hot iron tea": 20, "too seldom said": 19}
    train_texts = [random_text(1, 300_000, vocabulary=3), *Counter(phrases).elements()]
    reference = ReferenceSuffixTree(train_texts, min_count=20, min_divergence=0.05)
    assert ("red", "hot", "iron") in reference.states and (
        "seldom",
    ) not in reference.states

    model = train_suffix_tree(create_df(spark, enumerate(train_texts)))
    assert model.contexts.count() == len(reference.states)
    scores_df = score_documents(create_df(spark, enumerate(phrases)), model)
    assert rows(scores_df.drop("perplexity")) == [
        (doc_id, *reference.scores(text)) for doc_id, text in enumerate(phrases)
    ]


def test_saturated_bloom_filters_and_multi_pass_join_preserve_scores(
    spark, monkeypatch
):
    monkeypatch.setattr(key_filter, "MAX_SLOTS", 1)
    monkeypatch.setattr(suffix_tree, "_PASS_BYTES", 1)
    train_texts = [*map(chatter, range(200)), ""]
    docs = [(0, ""), *((n, chatter(n)) for n in range(300, 330))]
    reference = ReferenceSuffixTree(train_texts, min_count=10, min_divergence=0.1)

    model = train_suffix_tree(
        create_df(spark, enumerate(train_texts)), min_count=10, min_divergence=0.1
    )
    assert model.contexts.count() == len(reference.states)
    scores_df = score_documents(create_df(spark, docs), model, cached_pairs=0)
    assert rows(scores_df.drop("perplexity")) == [
        (doc_id, *reference.scores(text)) for doc_id, text in docs
    ]


def test_long_text_is_not_truncated_in_training_or_scoring(spark):
    docs_df = create_df(spark, [(1, random_text(1, 600_000, vocabulary=3)), (2, "w0")])
    scores_df = score_documents(docs_df, train_suffix_tree(docs_df, max_depth=1))
    assert rows(scores_df, "n_tokens", "n_known", "train_tokens") == [
        (2, 2, 600_003),
        (600_001, 600_001, 600_003),
    ]


def test_handles_empty_training_and_scoring_corpora(spark):
    model = train_suffix_tree(create_df(spark, []))
    assert rows(score_documents(create_df(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0, 0.0, 0.0, 1.0)
    ]
    assert rows(score_documents(create_df(spark, []), model)) == []


def test_suffix_tree_outperforms_unigram_model_on_held_out_documents(spark, corpus_dir):
    scores = {
        row.doc_id: row
        for row in run_language_model_scores(spark, corpus_dir).collect()
    }
    texts = dict(stored(corpus_dir, "documents", "doc_id", "text"))
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if not scores[doc_id].held_out
        for token in tokenize(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in texts.items():
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokenize(text)
        )
        assert scores[doc_id].base_score == pytest.approx(base_score, rel=1e-11)

    held_out = [row for row in scores.values() if row.held_out]
    assert 0.1 < len(held_out) / len(scores) < 0.2
    assert sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out)


def test_task_counts_two_million_distinct_pairs_in_bounded_memory():
    # Synthetic data: use sequential integers as words so that almost every pair is unique.
    texts = [
        b" ".join(b"%d" % word for word in range(start, start + 1000))
        for start in range(0, 2_200_000, 1000)
    ]
    batch = pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})
    tracemalloc.start()
    try:
        count_batches = suffix_tree._count_next_symbols_in_partition(
            SimpleNamespace(value=None), 1, iter([batch])
        )
        total_count = sum(
            count_batch["count"].to_numpy().sum() for count_batch in count_batches
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert total_count == 1001 * len(texts)
    assert peak_bytes < 80 << 20


def test_cache_misses_do_not_shuffle_one_row_per_token(spark, as_if_large, monkeypatch):
    train_texts = [*map(chatter, range(200))]
    docs = [(n, " ".join(train_texts[n : n + 100])) for n in range(10)]
    reference = ReferenceSuffixTree(train_texts, min_count=10, min_divergence=0.1)
    model = train_suffix_tree(
        create_df(spark, enumerate(train_texts)), min_count=10, min_divergence=0.1
    )

    monkeypatch.setattr("wardmill.operators.skew.TASK_BYTES", 1024)
    with settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ), shuffles_of_writes() as shuffles:
        scores_df = score_documents(create_df(spark, docs), model, cached_pairs=0)
    assert rows(scores_df.drop("perplexity")) == [
        (doc_id, *reference.scores(text)) for doc_id, text in docs
    ]
    assert moved(shuffles) < sum(len(tokenize(text)) for _, text in docs) / 10


def test_multi_pass_scoring_writes_one_aggregate_row_per_document(spark, monkeypatch):
    train_texts, docs = [*map(chatter, range(200))], [
        (n, chatter(n)) for n in range(300, 330)
    ]
    docs = [docs[0], *docs, (None, None)]
    reference = ReferenceSuffixTree(train_texts, min_count=10, min_divergence=0.1)
    model = train_suffix_tree(
        create_df(spark, enumerate(train_texts)), min_count=10, min_divergence=0.1
    )
    original_write = DataFrameWriter.parquet
    row_counts = []

    def write_and_count_rows(writer, path):
        original_write(writer, path)
        if "n_known" in (written_df := spark.read.parquet(path)).columns:
            row_counts.append(written_df.count())

    monkeypatch.setattr(suffix_tree, "_PASS_BYTES", 1)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_rows)
    scores_df = score_documents(create_df(spark, docs), model, cached_pairs=0)
    assert rows(scores_df.drop("perplexity")) == [
        (doc_id, *reference.scores(text)) for doc_id, text in docs
    ]
    assert sum(row_counts) == len(set(docs))


def test_each_step_removes_shuffle_files_without_waiting_for_garbage_collection(
    spark, monkeypatch
):
    docs_df = create_df(spark, enumerate(map(chatter, range(50))))
    original_write = DataFrameWriter.parquet
    existing_files = list_shuffle_files(spark)
    original_conf = spark.conf.getAll

    def write_and_assert_cleanup(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        deadline = time.monotonic() + 20
        while (
            remaining_files := list_shuffle_files(spark) - existing_files
        ) and time.monotonic() < deadline:
            time.sleep(0.05)
        assert not remaining_files

    monkeypatch.setattr(suffix_tree, "_PASS_BYTES", 1)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_assert_cleanup)
    scores_df = score_documents(
        docs_df, train_suffix_tree(docs_df, max_depth=1), cached_pairs=0
    )
    assert spark.conf.getAll == original_conf
    assert scores_df.count() == 50
    repartitioned_df = docs_df.repartition(2)
    repartitioned_df.collect()
    assert list_shuffle_files(spark) - existing_files


def test_multi_partition_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark,
):
    keys_df = spark.range(200_000, numPartitions=5).selectExpr("xxhash64(id) AS key")
    bloom_filter = key_filter.BloomFilter.of(keys_df, "key")
    inserted_keys = keys_df.toArrow()["key"].to_numpy()
    assert bloom_filter.may_hold(inserted_keys).all()
    assert bloom_filter.may_hold(np.invert(inserted_keys)).mean() < 0.02


def test_tokens_map_one_to_one_to_symbols():
    # Synthetic data: words of varying length that differ in one character, including whitespace lookalikes.
    edge_case_chars = "xXy.Éé\x00\x08\x0e\x1f\x85\xa0"
    words = [
        "x" * before + char + "x" * after
        for before in range(70)
        for after in (0, 1, 9)
        for char in edge_case_chars
    ]
    texts = [
        "",
        *(separator.join(words) for separator in " \t\n\v\f\r"),
        " ",
        ". .",
        "",
    ]
    chunks = list(context_tree.iter_chunks(enumerate(text.encode() for text in texts)))
    assert [size for chunk in chunks for size in chunk.sizes] == [
        len(tokenize(text)) for text in texts
    ]

    symbols = [symbol for chunk in chunks for symbol in chunk.symbols]
    expected = [token for text in texts for token in tokenize(text)]
    assert (
        len(set(zip(expected, symbols, strict=True)))
        == len(set(expected))
        == len(set(symbols))
    )
