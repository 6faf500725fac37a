"""Pipeline tests on a synthetic corpus seeded with toxic text, duplicates and benchmark contamination."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.support import (
    create_df,
    random_text,
    split_on_whitespace,
    with_clashing_columns,
)
from tests.support import values
from wardmill.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
BENCHMARK_QUESTION = (
    "Which river runs through the town that stood under water for a week in May?"
)


def write_corpus(spark, sf_dir, texts, labels):
    records = [
        (doc_id, text, None, [None, "web", "books"][doc_id % 3])
        for doc_id, text in texts
    ]
    tables = {
        "documents": with_clashing_columns(create_df(spark, records, DOCUMENTS_SCHEMA)),
        "labels": create_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_df(
            spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{sf_dir}/{name}.parquet")
    return str(sf_dir)


def test_each_stage_removes_expected_documents(spark, any_plan, tmp_path):
    long_text = random_text(0, 30_000)
    toxic = [(n, f"{random_text(n, 40)} dimwit dimwit") for n in range(200, 212)] + [
        (299, f"d1mw1t {random_text(299, 30)} DIMWIT")
    ]
    duplicates = [(301, random_text(1, 40)), (302, f"{long_text} more"), (303, "")]
    contaminated = [(400, f"{random_text(400, 900)} {BENCHMARK_QUESTION.upper()}")]
    clean = [
        (0, long_text),
        *((n, random_text(n, 40)) for n in range(1, 100)),
        (100, None),
    ]
    labels = [(n, 0) for n in range(100)] + [(n, 1) for n in range(200, 212)]
    sf_dir = write_corpus(
        spark, tmp_path, toxic + duplicates + contaminated + clean + clean[5:6], labels
    )

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    expected_by_stage = [
        duplicates + contaminated + clean + clean[5:6],
        contaminated + clean,
        clean,
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        filtered_docs = materialize(stage(spark, docs, sf_dir))
        assert filtered_docs.dtypes == docs.dtypes
        assert values(filtered_docs, "doc_id") == sorted(
            doc_id for doc_id, _ in expected
        )
        docs = filtered_docs

    stream = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir).collect()
    assert {chunk.doc_id for chunk in stream} <= set(range(100))
    total_words = sum(len(split_on_whitespace(text)) for _, text in clean)
    assert sum(
        len(split_on_whitespace(chunk.text)) for chunk in stream
    ) == pytest.approx(total_words, abs=2)


def test_empty_input_returns_empty_stream(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
