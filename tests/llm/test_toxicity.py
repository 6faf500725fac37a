"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import create_df, stored, with_clashing_columns
from tests.support import rows
from wardmill.llm.corpus import in_fold, read_table
from wardmill.llm.jobs import train_toxicity_lexicon, run_toxicity_scores
from wardmill.llm.lexicon import pattern_of
from wardmill.llm.toxicity import (
    THRESHOLD,
    Lexicon,
    drop_toxic,
    fit_lexicon,
    toxicity_scores,
)

LABELS_SCHEMA = "doc_id long, toxic int"
OBFUSCATED_TEXTS = [
    "You IDIOTS!",
    "1d10t",
    "id!ot",
    "l0$3r",
    "1oser",
    "lоsеr",
    "ｌｏｓｅｒ",
    "lo\u200bsér",
]
MANUAL_LEXICON = Lexicon.of(
    {"idiot*": 1, "loser": 1, "trash": 0.8, "meh": 0.1, "go away": 1},
    ["trash can", "idiot proof"],
)


def random_filler_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("bdfkmu", k=4)) for _ in range(n_words))


@pytest.mark.parametrize("text", [*OBFUSCATED_TEXTS, "go,\n away", "trash can trash"])
def test_detects_obfuscated_terms(text):
    assert MANUAL_LEXICON.score(text.encode()) >= THRESHOLD


@pytest.mark.parametrize(
    "text", ["", "closer", "losers' bracket", "The TRASH-can", "idiot-proof", "meh"]
)
def test_substrings_exceptions_and_low_weight_terms_are_not_flagged(text):
    assert MANUAL_LEXICON.score(text.encode()) < THRESHOLD


def test_accented_term_does_not_match_unaccented_word():
    lexicon = Lexicon.of({"taré": 1})
    flagged = [
        lexicon.score(text.encode()) >= THRESHOLD
        for text in ("TARÉ", "t4re\u0301", "tàré", "tare", "tarè")
    ]
    assert flagged == [True, True, True, False, False]


def test_score_reflects_term_density_over_full_text():
    filler = random_filler_text(1, 200_000)
    assert (
        MANUAL_LEXICON.score(f"loser {filler}".encode())
        < THRESHOLD
        <= MANUAL_LEXICON.score(f"{filler}{' loser' * 2000}".encode())
    )


def test_scores_and_filters_null_empty_and_duplicate_rows(spark):
    docs_df = with_clashing_columns(
        create_df(
            spark,
            [(1, None), (2, ""), *[(3, "fine")] * 2, (4, "loser"), (None, "loser")],
        )
    )
    predicted = rows(toxicity_scores(docs_df, MANUAL_LEXICON), "doc_id", "predicted")
    assert predicted == [(1, 0), (2, 0), (3, 0), (3, 0), (4, 1), (None, 1)]
    filtered_df = drop_toxic(docs_df, MANUAL_LEXICON)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id") == [(1,), (2,), (3,), (3,)]
    assert rows(toxicity_scores(create_df(spark, []), MANUAL_LEXICON)) == []


def test_learns_terms_and_exceptions_without_overfitting_to_duplicate_texts(spark):
    phrases = {0: "trash", 1: "trash can", 2: "trash can"}
    texts = [
        f"{random_filler_text(n, 30)} {phrases.get(n % 10, '')} {random_filler_text(-n, 10)}"
        for n in range(500)
    ]
    texts += [f"bystander trash {random_filler_text(999, 40)}"] * 100 + [None, ""]
    labels = [(n, int(n % 10 == 0 or 500 <= n < 600)) for n in range(602)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    input_dfs = create_df(spark, enumerate(texts)), create_df(
        spark, labels, LABELS_SCHEMA
    )
    lexicon = fit_lexicon(
        *map(with_clashing_columns, input_dfs), examples_per_class=300
    )
    assert (
        pattern_of("trash can") in lexicon.exceptions
        and pattern_of("bystander") not in lexicon.weights
    )
    assert (
        lexicon.score(f"{random_filler_text(777, 40)} trash can".encode()) < THRESHOLD
    )
    assert lexicon.score(f"{random_filler_text(777, 40)} tr4sh".encode()) >= THRESHOLD


def test_exact_word_match_takes_precedence_over_stem():
    lexicon = Lexicon.of({"idiot*": 1, "idiotic": 0.1})
    assert (
        lexicon.score(b"idiotic")
        == Lexicon.of({"idiotic": 0.1}).score(b"idiotic")
        < lexicon.score(b"idiots")
    )


def test_learns_stem_from_single_occurrence_variants_and_exempts_benign_variant(spark):
    variants = [
        (
            f"dunder{random_filler_text(n, 1)}"
            if n % 10 == 0
            else "dunderberg" if n % 100 == 1 else ""
        )
        for n in range(500)
    ]
    docs_df = create_df(
        spark,
        [
            (n, f"{random_filler_text(n, 30)} {variant} {random_filler_text(-n, 10)}")
            for n, variant in enumerate(variants)
        ],
    )
    lexicon = fit_lexicon(
        docs_df,
        create_df(spark, [(n, int(n % 10 == 0)) for n in range(500)], LABELS_SCHEMA),
    )
    assert (
        pattern_of("dunder*") in lexicon.weights
        and pattern_of("dunderberg") in lexicon.exceptions
    )
    words = "dunderhead", "dund3rpate", "dunderberg", "redunder"
    flagged = [
        lexicon.score(f"{random_filler_text(777, 40)} {word}".encode()) >= THRESHOLD
        for word in words
    ]
    assert flagged == [True, True, False, False]


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, 1)]])
def test_too_few_labels_produce_empty_lexicon_that_drops_no_rows(spark, labels):
    docs_df = create_df(spark, [(1, "one"), (2, "two")])
    lexicon = fit_lexicon(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    assert not lexicon.weights and drop_toxic(docs_df, lexicon).count() == 2


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    flipped_label = when(in_fold(2, 4), 1 - col("toxic")).otherwise(col("toxic"))
    read_table(spark, corpus_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_table(spark, corpus_dir, "documents")
    assert train_toxicity_lexicon(docs_df, str(tmp_path)) == train_toxicity_lexicon(
        docs_df, corpus_dir
    )


def test_held_out_precision_and_recall_on_sample_documents(spark, data_root):
    source_dir = str(data_root / "sf0.1")
    labels = dict(stored(source_dir, "labels", "doc_id", "toxic"))
    scores = run_toxicity_scores(spark, source_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.9
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.9
