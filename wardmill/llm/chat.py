r"""Chat formatting with round-trip validation.

Each conversation is rendered as one training text, with a loss mask over the assistant's messages. The grammar is::

    conversation = { opener role separator text closer "\n" }

An unescaped control string in a role or text is a syntax error, which prevents a message from injecting another
turn. Control strings are escaped with a backslash after the first character, as in ``<\/turn>``, which also stops a
tokenizer from reading them as special tokens. A backslash acts as an escape only before another backslash or before
either of the first two characters of a control string.

Each turn is first rendered unescaped and parsed back. It is escaped only if the round trip fails, more aggressively
on each attempt, so ordinary backslashes in code and formulas reach the model unchanged. The implementation uses only
built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    floor,
    format_string,
    isnull,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from wardmill.llm.corpus import or_empty
from wardmill.operators.lookup import hint_build_side
from wardmill.sources.scratch import materialize

_ESCAPE = "\\"


def _to_regex_escapes(characters: Iterable[str]) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in characters)


def _literal_alternation(strings: Iterable[str]) -> str:
    """Build a Java regex that matches any of the given literal strings."""
    return f"(?:{'|'.join(map(_to_regex_escapes, sorted(set(strings))))})"


def _escape_control_strings(content: Column, strings: Iterable[str]) -> Column:
    """Insert a backslash before the second character of each match, or before a single-character match."""
    splits = (
        (string[:1], string[1:]) if len(string) > 1 else ("", string)
        for string in sorted(strings)
    )
    lookarounds = (
        f"(?<={_to_regex_escapes(prefix)})(?={_to_regex_escapes(suffix)})"
        for prefix, suffix in splits
    )
    return regexp_replace(content, "|".join(lookarounds), r"\\")


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit a turn."""

    opener: str = "### "
    separator: str = ": "
    closer: str = "</turn>"

    def __post_init__(self) -> None:
        if any(
            not control or _ESCAPE in control for control in self._barred_from_roles
        ):
            raise ValueError("control strings must not be empty or hold a backslash")

    @property
    def _barred_from_texts(self) -> tuple[str, ...]:
        return self.opener, self.closer

    @property
    def _barred_from_roles(self) -> tuple[str, ...]:
        return self.opener, self.closer, self.separator

    @property
    def _escapable(self) -> set[str]:
        return {_ESCAPE, *"".join(control[:2] for control in self._barred_from_roles)}

    def render(self, role: Column, text: Column) -> Column:
        return concat(
            lit(self.opener), role, lit(self.separator), text, lit(f"{self.closer}\n")
        )

    def unescape(self, content: Column) -> Column:
        unescaped = regexp_replace(
            content, rf"\\({_literal_alternation(self._escapable)})", "$1"
        )
        return when(content.contains(_ESCAPE), unescaped).otherwise(content)

    def parse(self, formatted: Column) -> Column:
        """Parse turns into structs of ``role`` and ``text``, stopping at the first syntax error.

        Runs in linear time: each turn is anchored to the end of the previous one and the regex never backtracks.
        """

        def build_field_pattern(reserved: Sequence[str]) -> str:
            plain_chars = f"[^{_to_regex_escapes(string[0] for string in (_ESCAPE, *reserved))}]++"
            return rf"((?:{plain_chars}|\\{_literal_alternation(self._escapable)}|(?!{_literal_alternation(reserved)}).)*+)"

        opener, separator, closer = (
            _literal_alternation([control])
            for control in (self.opener, self.separator, self.closer)
        )
        turn_pattern = rf"(?s)\G{opener}{build_field_pattern(self._barred_from_roles)}{separator}{build_field_pattern(self._barred_from_texts)}{closer}\n"
        return zip_with(
            regexp_extract_all(formatted, lit(turn_pattern), 1),
            regexp_extract_all(formatted, lit(turn_pattern), 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def protect(self, role: Column, text: Column) -> Column:
        """Return ``role``, ``text`` and ``level`` for the lowest escape level that round-trips.

        Level 0 escapes nothing, 1 escapes control strings, 2 also escapes backslashes, and 3 escapes every escapable
        character. Level 3 always round-trips.
        """

        def build_escape_variants(
            content: Column, reserved: Sequence[str]
        ) -> list[Column]:
            escape_sets = reserved, (*reserved, _ESCAPE), self._escapable
            return [
                content,
                *(_escape_control_strings(content, strings) for strings in escape_sets),
            ]

        expected = array(struct(role.alias("role"), text.alias("text")))
        candidates = zip(
            build_escape_variants(role, self._barred_from_roles),
            build_escape_variants(text, self._barred_from_texts),
        )
        return coalesce(
            *[
                when(
                    self.parse(self.render(escaped_role, escaped_text)) == expected,
                    struct(
                        escaped_role.alias("role"),
                        escaped_text.alias("text"),
                        lit(level).alias("level"),
                    ),
                )
                for level, (escaped_role, escaped_text) in enumerate(candidates)
            ]
        )


HEADINGS = ChatTemplate()
CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = HEADINGS,
    *,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training texts.

    Returns ``conv_id``, ``part``, ``text``, ``escaped_turns`` and ``loss_spans``. Each span gives the zero-based
    ``start`` and the ``length``, in code points, of a message from one of ``trained_roles``. Conversations are split
    into one row per ``turns_per_part`` turn numbers so that no task collects an unbounded conversation. Concatenating
    the parts in order gives the full text.

    Null roles and texts are treated as empty, and invalid UTF-8 is replaced with U+FFFD. Turns with a null number
    come last, in a null ``part``. Ties on turn number are broken by role and text, and duplicate rows are kept as
    repeated turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """
    partition_keys = ["conv_id", "part"]
    partitioned = turns.select(
        "conv_id",
        "turn",
        floor(col("turn") / turns_per_part).alias("part"),
        make_valid_utf8(or_empty("role")).alias("role"),
        make_valid_utf8(or_empty("text")).alias("text"),
    ).repartition(*partition_keys)
    escaped = col("safe")
    rendered = partitioned.withColumn(
        "safe", template.protect(col("role"), col("text"))
    ).withColumn("rendered", template.render(escaped.role, escaped.text))

    turn_window = Window.partitionBy(*partition_keys).orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    end_offset = F.sum(F.length("rendered")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    length = F.length(escaped.text).cast("long")
    span = struct(
        (col("end") - len(template.closer) - 1 - length).alias("start"),
        length.alias("length"),
    )
    turn = struct("end", "rendered", struct("role", "text").alias("source"))
    aggregated = (
        rendered.withColumn("end", end_offset)
        .groupBy(*partition_keys)
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            count_if(escaped.level > 0).alias("escaped_turns"),
            sort_array(
                collect_list(when(col("role").isin(*trained_roles), span))
            ).alias("loss_spans"),
        )
    )
    text = array_join("turns.rendered", "")
    validated_text = when(template.parse(text) == col("turns.source"), text).otherwise(
        raise_error(
            format_string("conversation %s does not parse back to its turns", "conv_id")
        )
    )
    return aggregated.select(
        *partition_keys, validated_text.alias("text"), "escaped_turns", "loss_spans"
    )


def compute_chat_digests(
    formatted: DataFrame, template: ChatTemplate = HEADINGS
) -> DataFrame:
    """Compute per-conversation counts and checksums of ``format_chats`` output, to reconcile it with the source.

    ``turns_sha256`` covers the role, a newline, the text and a newline for each of the ``n_turns`` parsed turns.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. Partial SHA-256 digests cannot be
    merged, so multi-part conversations are concatenated into one row. Single-part conversations shuffle only their
    digests.
    """
    text = col("text")
    loss_texts = transform(
        "loss_spans",
        lambda span: template.unescape(substr(text, span.start + 1, span.length)),
    )
    serialized_turns = transform(
        "parsed", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    keyed = formatted.withColumn("conversation", struct("conv_id"))
    multipart_conversations = materialize(
        keyed.groupBy("conversation").agg(count("*").alias("parts")).filter("parts > 1")
    )
    parts = (
        keyed.join(hint_build_side(multipart_conversations), "conversation", "left")
        .withColumn("parsed", template.parse(text))
        .withColumns(
            {
                "turns": array_join(serialized_turns, ""),
                "loss": array_join(loss_texts, ""),
            }
        )
    )

    def aggregate_digest(name: str) -> Column:
        single_part_digest = F.max(when(isnull("parts"), sha2(name, 256)))
        concatenated = expr(
            f"listagg(if(parts > 1, {name}, NULL)) WITHIN GROUP (ORDER BY part NULLS LAST)"
        )
        return coalesce(single_part_digest, sha2(concatenated, 256)).alias(
            f"{name}_sha256"
        )

    return parts.groupBy("conv_id").agg(
        F.sum(size("parsed")).alias("n_turns"),
        aggregate_digest("turns"),
        F.sum(F.length("loss")).alias("loss_chars"),
        aggregate_digest("loss"),
        F.sum(F.length(text)).alias("formatted_chars"),
    )
