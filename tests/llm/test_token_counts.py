from __future__ import annotations

import math
import os
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.support import create_df, random_text, stored, with_clashing_columns
from tests.support import rows
from wardmill.llm.jobs import run_token_counts
from wardmill.llm.token_counts import (
    length_histogram,
    length_quantiles,
    token_lengths,
    truncation_totals,
)
from wardmill.llm.vocabularies import Vocabulary


def load_vocabulary(name):
    return Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/{name}")


@pytest.fixture(scope="module")
def count():
    """Return a reference token counter that loads the default vocabulary from a different file and library."""
    return load_vocabulary("byte_bpe_50k.json").count


def test_token_counts_are_exact_for_long_repeated_sequences(count):
    vocabulary = Vocabulary.load()
    texts = ["Hello world", "<|endoftext|> it's 🙂"]
    texts += [
        " " * 1_100_000 + "a",
        "the" * 20_000,
        f"{random_text(1, 50)} {'=' * 9000}\n",
    ]
    assert [vocabulary.count(text) for text in texts] == [count(text) for text in texts]
    assert vocabulary.count("Hello world") == 2


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_multi_50k.tiktoken"]
)
def test_other_vocabulary_formats_work_on_executors(spark, name):
    lengths = rows(
        token_lengths(
            create_df(spark, [(1, None), (2, "the cat")]), load_vocabulary(name)
        )
    )
    assert lengths == [(1, 0), (2, 2)]


def test_histogram_gives_exact_truncation_totals_and_quantiles(spark, any_plan, count):
    texts = (
        [random_text(n, 1 + n % 9) for n in range(40)]
        + ["same"] * 29
        + [random_text(0, 60_000)]
    )
    lengths = sorted(map(count, texts))
    docs_df = with_clashing_columns(
        create_df(spark, [(n % 50 or None, text) for n, text in enumerate(texts)])
    )
    histogram_df = length_histogram(docs_df, Vocabulary.load())

    limits = [*range(30), lengths[-1], 10**9]
    retained_tokens = [
        sum(min(length, limit) for length in lengths) for limit in limits
    ]
    assert rows(truncation_totals(histogram_df, limits)) == [
        (
            limit,
            sum(length > limit for length in lengths),
            n_tokens,
            sum(lengths) - n_tokens,
        )
        for limit, n_tokens in zip(limits, retained_tokens)
    ]
    quantiles = [0.0, 0.1, 0.5, 0.7, 0.99, 1.0]
    ranks = [max(math.ceil(Fraction(str(q)) * len(lengths)), 1) for q in quantiles]
    assert rows(length_quantiles(histogram_df, quantiles)) == [
        (q, lengths[n - 1]) for q, n in zip(quantiles, ranks)
    ]


def test_histogram_handles_empty_texts_and_tables(spark):
    assert rows(length_histogram(create_df(spark, []), Vocabulary.load())) == []
    histogram_df = length_histogram(
        create_df(spark, [(1, None), (2, "")]), Vocabulary.load()
    )
    assert rows(histogram_df) == [(0, 2, 2, 0, 0, 1.0, None, 2, 0)]


def test_histogram_matches_reference_on_sample_documents(spark, corpus_dir, count):
    lengths = [count(text) for (text,) in stored(corpus_dir, "documents", "text")]
    histogram = rows(
        run_token_counts(spark, corpus_dir),
        "n_tokens",
        "n_docs",
        "truncated_tokens",
        "total_tokens",
    )
    assert histogram == [
        (limit, n_docs, sum(min(length, limit) for length in lengths), sum(lengths))
        for limit, n_docs in sorted(Counter(lengths).items())
    ]
