"""Strict parsers for upstream text. Each returns null for malformed input instead of raising an error."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    regexp_replace,
    size,
    transform_values,
    translate,
    trim,
    upper,
    when,
)
from pyspark.sql.types import DecimalType

from wardmill.functions.columns import ColumnOrName, as_column

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Group 1 captures the text before the next JSON number, skipping over string literals. Group 2 captures the number.
_NEXT_JSON_NUMBER_PATTERN = (
    r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,\]}])"
)
# Randomly generated to avoid collisions with upstream data.
_SENTINEL = uuid.uuid4().hex


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def normalize_code(text: ColumnOrName) -> Column:
    return upper(trim_to_null(text))


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not ignore a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format. A plain cast would also accept '2024' or '2024-3-7'."""
    return when(is_full_match(text, _DATE_PATTERN), as_column(text).try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid timestamp in strict yyyy-MM-dd HH:mm:ss format."""
    return when(
        is_full_match(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"),
        as_column(text).try_cast("timestamp_ntz"),
    )


def parse_decimal(text: ColumnOrName, target_type: DecimalType) -> Column:
    """Parse a number in plain decimal notation that fits ``target_type`` without rounding."""
    fraction_pattern = (
        rf"(\.[0-9]{{1,{target_type.scale}}})?" if target_type.scale else ""
    )
    pattern = (
        rf"-?[0-9]{{1,{target_type.precision - target_type.scale}}}{fraction_pattern}"
    )
    return when(is_full_match(text, pattern), as_column(text).try_cast(target_type))


def parse_json_object(text: ColumnOrName) -> Column:
    """Parse a single JSON object into a string map, distinguishing explicit nulls from missing fields.

    Spark reformats numbers (1.50 becomes 1.5), so they are quoted and tagged before parsing. It also ignores anything
    after the first JSON value, so a sentinel is appended and must be parsed next to rule out trailing content.
    """
    tagged_json = regexp_replace(text, _NEXT_JSON_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"')
    json_array = concat(lit("["), tagged_json, lit(f',{{"{_SENTINEL}":null}}]'))
    parsed = from_json(json_array, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    is_single_object = (size(parsed) == 2) & map_contains_key(get(parsed, 1), _SENTINEL)
    tagged_number_pattern = f'"?{_SENTINEL}([^"]*)"?'
    fields = when(is_single_object, get(parsed, 0))
    return transform_values(
        fields, lambda _, value: regexp_replace(value, tagged_number_pattern, "$1")
    )


def to_identifier(text: ColumnOrName, fallback: str) -> Column:
    """Normalize text to lowercase ASCII letters, digits and single inner underscores, or ``fallback`` if empty."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = trim_to_null(regexp_replace(lowercased, "[^a-z0-9]+", " "))
    return coalesce(translate(words, " ", "_"), lit(fallback))
