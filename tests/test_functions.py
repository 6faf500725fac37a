from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as some
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType

from tests.support import create_df, rows, settings
from wardmill.functions import text
from wardmill.functions.columns import checked_cast
from wardmill.functions.labels import age_group, diagnosis_category, full_name
from wardmill.functions.money import MONEY, mean_cost


def assert_maps(spark, expression, expected):
    input_df = create_df(spark, value=list(expected))
    assert dict(input_df.select("value", expression).collect()) == expected


def test_age_group_upper_bounds_are_exclusive(spark):
    groups = {
        -1: "0-17",
        17: "0-17",
        18: "18-44",
        44: "18-44",
        45: "45-64",
        64: "45-64",
        65: "65+",
    }
    assert_maps(spark, age_group("value"), groups | {None: "65+"})
    assert_maps(spark, age_group("value", unknown_label="?"), groups | {None: "?"})


def test_full_name_treats_null_as_empty_string(spark):
    assert_maps(
        spark, full_name("value", lit("Vane")), {"Ada": "Ada Vane", None: " Vane"}
    )


def test_diagnosis_category_ignores_case_and_padding(spark):
    assert_maps(
        spark,
        diagnosis_category("value"),
        {" i21.0": "I21", "?": "?", " ": "Unknown", None: "Unknown"},
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2024",
        "2024-3-7",
        "2023-02-29",
        "0000-01-01",
        "2024-01-01\n",
        "2024-01-01 00:00",
        "２０２４-01-01",
    ]
    assert_maps(
        spark,
        text.parse_date("value"),
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_parse_timestamp_ignores_session_time_zone(spark):
    in_dst_gap = {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)}
    invalid = [
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
        "2025-01-01T10:00:00",
        "2025-01-01",
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_maps(
            spark, text.parse_timestamp("value"), in_dst_gap | dict.fromkeys(invalid)
        )


def test_parse_decimal_never_rounds(spark):
    valid = {"-007.5": Decimal("-7.50"), "9999999999.99": Decimal("9999999999.99")}
    invalid = ["1.005", "12345678901", "1e3", "+5", ".5", "5.", "1,000", "5\n"]
    assert_maps(
        spark, text.parse_decimal("value", MONEY), valid | dict.fromkeys(invalid)
    )


def test_parse_json_object_requires_exactly_one_object(spark):
    valid = {
        ' {"a": null, "b": 7, "c": "\\u00e9"}\n': {"a": None, "b": "7", "c": "é"},
        "{}": {},
    }
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        "{},{}",
        "{} x",
        "{}]",
        '{"a": ',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    assert_maps(spark, text.parse_json_object("value"), valid | dict.fromkeys(invalid))


def test_parse_json_object_preserves_number_literals_and_rejects_trailing_content(
    spark,
):
    expected = {
        "a": "12345678.0",
        "b": "1.50",
        "c": "-1e3",
        "d": "[1.50,true]",
        "e": 'say "1.50", 2}',
    }
    valid = {
        '{"a": 12345678.0, "b":1.50 , "c": -1e3, "d": [1.50, true], "e": "say \\"1.50\\", 2}"}': expected
    }
    invalid = [
        '{"mrn":"A"}]{}',
        '{"mrn":"A"},{}]{}',
        '{"a": 012}',
        '{"a": 1.}',
        '{"a": 1 2}',
        "{1: 2}",
        "7",
    ]
    assert_maps(spark, text.parse_json_object("value"), valid | dict.fromkeys(invalid))


def test_to_identifier_keeps_only_ascii_alphanumerics(spark):
    expected = {
        " Ear, Nose & 2 ": "ear_nose_2",
        "MÉD": "m_d",
        "\N{KELVIN SIGN}": "none",
        "": "none",
    }
    assert_maps(spark, text.to_identifier("value", "none"), expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_cast_raises_on_overflow_regardless_of_ansi_mode(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        cast_expr = checked_cast("value", DecimalType(2, 0), "small")
        assert_maps(spark, cast_expr, {99: 99, None: None})
        with pytest.raises(Exception, match="small holds a value that does not fit"):
            create_df(spark, value=[100]).select(cast_expr).collect()


def test_mean_cost_rounds_down_just_below_half_cent(spark):
    costs_df = spark.range(10_001).select(
        ((col("id") < 5_000).cast("int") / 100).cast(MONEY).alias("total_cost")
    )
    assert rows(costs_df.agg(mean_cost())) == [(Decimal("0.00"),)]


cents = some.integers(-3, 3) | some.integers(-(10**12) + 1, 10**12 - 1)


@search(max_examples=15, deadline=None, derandomize=True)
@given(some.lists(some.lists(cents, min_size=1, max_size=4), min_size=1, max_size=30))
def test_mean_cost_rounds_half_up_without_double_rounding(spark, groups):
    records = [
        (index, Decimal(cost).scaleb(-2))
        for index, costs in enumerate(groups)
        for cost in costs
    ]
    keys, costs = zip(*records, strict=True)
    means_df = (
        create_df(spark, key=keys, cost=costs)
        .groupBy("key")
        .agg(mean_cost(col("cost").cast(MONEY)))
    )
    expected = [
        (Decimal(sum(costs)) / len(costs)).quantize(1, ROUND_HALF_UP).scaleb(-2)
        for costs in groups
    ]
    assert rows(means_df) == list(enumerate(expected))
