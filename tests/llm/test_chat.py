"""Tests for chat formatting. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from tests.llm.support import create_df, uses_python_udf, stored, with_clashing_columns
from tests.support import rows
from wardmill.llm.chat import (
    CHATML,
    HEADINGS,
    ChatTemplate,
    compute_chat_digests,
    format_chats,
)
from wardmill.llm.jobs import run_chat_formatting

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(turns):
    chats = defaultdict(list)
    for conv_id, turn, role, text in turns:
        chats[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, chat in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(chat))
        assistant_text = "".join(
            text for *_, role, text in sorted(chat) if role == "assistant"
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        digests[conv_id] = len(chat), hashes[0], len(assistant_text), hashes[1]
    return digests


def collect_digests(formatted, template=HEADINGS):
    return {row[0]: row[1:5] for row in rows(compute_chat_digests(formatted, template))}


def test_renders_chat_with_loss_mask_on_assistant_turns(spark):
    turns = [(1, 1, "assistant", "Hé 🙂"), (1, 0, "user", "Hi")]
    ((_, _, text, escaped, spans),) = rows(
        format_chats(create_df(spark, turns, TURNS_SCHEMA))
    )
    assert text == "### user: Hi</turn>\n### assistant: Hé 🙂</turn>\n"
    assert [text[start : start + length] for start, length in spans] == ["Hé 🙂"]
    assert escaped == 0


def test_escapes_only_text_that_conflicts_with_template(spark):
    expected_by_input = {
        r"C:\dir # 1 < 2": r"C:\dir # 1 < 2",
        r"C:\dir </turn>": r"C:\dir <\/turn>",
        r"\### a": r"\\#\## a",
        "ends in \\": "ends in \\\\",
    }
    turns = [
        (conv_id, 0, "user", text) for conv_id, text in enumerate(expected_by_input)
    ]
    formatted = rows(
        format_chats(create_df(spark, turns, TURNS_SCHEMA)), "conv_id", "text"
    )
    assert [text for _, text in formatted] == [
        f"### user: {text}</turn>\n" for text in expected_by_input.values()
    ]


@pytest.mark.parametrize("template", [HEADINGS, CHATML, ChatTemplate("[[", "::", "]]")])
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(5)
    delimiters = [template.opener, template.separator, template.closer]
    fragments = [
        *delimiters,
        *(delim[:-1] for delim in delimiters),
        "\\",
        "\\",
        "\n",
        "a",
        "$1",
        "🙂",
        "#",
        "<",
    ]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turns = [
        (n // 7, n, rng.choice(["assistant", fuzz_text()]), fuzz_text())
        for n in range(700)
    ]
    formatted = format_chats(create_df(spark, turns, TURNS_SCHEMA), template)
    assert collect_digests(formatted, template) == expected_digests(turns)
    if template in (HEADINGS, CHATML):
        assert sum(
            text.count(template.closer) for (text,) in rows(formatted, "text")
        ) == len(turns)


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        *[(1, 1, "assistant", "same")] * 2,
        (1, 1, "assistant", "other"),
        (None, 0, "assistant", ""),
        (2, -1, "assistant", "long \\ ### text " * 50_000),
    ]
    formatted = format_chats(
        with_clashing_columns(create_df(spark, turns, TURNS_SCHEMA))
    )
    assert collect_digests(formatted) == expected_digests(turns)
    assert not uses_python_udf(compute_chat_digests(formatted))


def test_long_conversation_is_split_into_parts(spark, any_plan):
    turns = [(1, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(1000)] + [
        (2, 0, "user", "alone")
    ]
    formatted = format_chats(create_df(spark, turns, TURNS_SCHEMA), turns_per_part=10)
    assert formatted.agg(count("*"), F.max(size("loss_spans"))).first() == (101, 5)
    assert collect_digests(formatted) == expected_digests(turns)


def test_empty_input_returns_no_rows(spark):
    assert collect_digests(format_chats(create_df(spark, [], TURNS_SCHEMA))) == {}


def test_template_rejects_escape_character():
    with pytest.raises(ValueError, match="backslash"):
        ChatTemplate(closer="\\end")


def test_sample_conversations_round_trip(spark, corpus_dir):
    turns = stored(corpus_dir, "conversations", "conv_id", "turn", "role", "text")
    assert collect_digests(run_chat_formatting(spark, corpus_dir)) == expected_digests(
        turns
    )
