"""Compare each operator with a brute-force reference, using both the small-input and large-input query plans."""

from __future__ import annotations

from collections import Counter, namedtuple
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    least,
    lit,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from tests.support import day, create_df, rows, settings
from wardmill.operators.components import component_roots
from wardmill.operators.crosstab import crosstab, dynamic_crosstab
from wardmill.operators.groups import first_per_key, last_per_key, with_group_totals
from wardmill.operators.lookup import lookup
from wardmill.operators.ordered import (
    repartition_by_range_like,
    with_row_numbers,
    with_running_aggregates,
)
from wardmill.operators.quantiles import exact_percentiles
from wardmill.operators.ranges import find_skewed_join_keys, range_join
from wardmill.operators.skew import find_heavy_keys
from wardmill.operators.temporal import asof_join
from wardmill.session import HEAVY_KEY_ROWS

Record = namedtuple("Record", "event_id key start end value")
SKEWED_KEY = 0


def make_records():
    rng = Random(1)
    keys = [SKEWED_KEY] * 80 + [None] * 25 + [rng.randrange(1, 30) for _ in range(120)]
    records = []
    for event_id, key in zip(
        rng.sample(range(-500, 500), len(keys)), keys, strict=True
    ):
        start = rng.randrange(-20, 40)
        end = rng.choice([None, start - 3, start, start + 1, start + 9])
        records.append(
            Record(
                event_id,
                key,
                day(start),
                day(end),
                rng.choice([None, None, -4, 0, 7, 9]),
            )
        )
    return sorted(records)


RECORDS = make_records()


def records_with_same_key(record):
    return [other for other in RECORDS if other.key == record.key]


@pytest.fixture
def records(spark, any_plan):
    return create_df(
        spark, **dict(zip(Record._fields, zip(*RECORDS, strict=True), strict=True))
    )


def largest_partition_share(df):
    sizes = [
        count
        for _, count in df.groupBy(spark_partition_id().alias("task")).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, records, how):
    lookup_df = spark.range(20).select(
        col("id").cast("int").alias("key"), (col("id") * 2).alias("twice")
    )
    joined_df = lookup(records, lookup_df, "key", how=how)
    assert rows(joined_df) == rows(
        records.join(lookup_df, "key", how), *joined_df.columns
    )


def test_first_and_last_per_key(records):
    for operator, reference_fn in ((first_per_key, min), (last_per_key, max)):
        expected = {
            reference_fn(
                records_with_same_key(record), key=lambda r: (r.start, r.event_id)
            )
            for record in RECORDS
        }
        assert rows(
            operator(records, "key", ["start", "event_id"]), *Record._fields
        ) == sorted(expected)


def test_group_totals_treat_null_as_a_key(records):
    totals_df = with_group_totals(
        records, ["key"], {"size": F.count("*"), "lowest": F.min("event_id")}
    )
    expected = [
        (
            record.event_id,
            len(records_with_same_key(record)),
            records_with_same_key(record)[0].event_id,
        )
        for record in RECORDS
    ]
    assert rows(totals_df, "event_id", "size", "lowest") == expected


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_carry_state_across_partitions(records, keys):
    def compute_expected(record):
        group = sorted(
            records_with_same_key(record) if keys else RECORDS,
            key=lambda r: (r.start, r.event_id),
        )
        preceding = [
            other.value
            for other in group[: group.index(record)]
            if other.value is not None
        ]
        total = sum(other.value or 0 for other in group)
        return (
            record.event_id,
            sum(preceding) + (record.value or 0),
            total,
            preceding[-1] if preceding else None,
        )

    value = col("value")
    result_df = with_running_aggregates(
        records,
        keys,
        ["start", "event_id"],
        sums={"sum": value},
        totals={"all": value},
        previous={"last": value},
    )
    assert rows(result_df, "event_id", "sum", "all", "last") == list(
        map(compute_expected, RECORDS)
    )


@pytest.mark.parametrize(("direction", "sign"), [("after", 1), ("before", -1)])
def test_asof_join_excludes_exact_matches_and_breaks_ties_by_lowest_id(
    records, direction, sign
):
    def compute_expected(record):
        candidates = (
            records_with_same_key(record)
            if record.end and record.key is not None
            else []
        )
        gaps = [
            ((candidate.start - record.end).days * sign, candidate.event_id)
            for candidate in candidates
        ]
        return (
            record.event_id,
            min((pair for pair in gaps if pair[0] > 0), default=(None, None))[1],
        )

    joined_df = asof_join(
        records,
        records,
        key="key",
        row_day="end",
        candidate_day="start",
        direction=direction,
        take={"found": col("event_id")},
    )
    assert rows(joined_df, "event_id", "found") == list(map(compute_expected, RECORDS))


def test_range_join_returns_each_pair_once(records):
    pairs_df = range_join(
        records,
        records.select(
            "key", col("event_id").alias("point_id"), col("start").alias("point")
        ),
        key="key",
        first_day="start",
        last_day="end",
        point_day="point",
        bin_days=4,
        crowded=find_skewed_join_keys(records, "key"),
    )
    assert rows(pairs_df, "event_id", "point_id") == [
        (interval.event_id, point.event_id)
        for interval in RECORDS
        for point in records_with_same_key(interval)
        if interval.key is not None
        and interval.end
        and interval.start <= point.start <= interval.end
    ]


def test_exact_percentiles_use_nearest_rank(records):
    non_null_records = [
        record for record in RECORDS if None not in (record.key, record.value)
    ]
    expected = []
    for key in sorted({record.key for record in non_null_records}):
        sorted_values = sorted(
            record.value for record in non_null_records if record.key == key
        )
        expected.append(
            (
                key,
                len(sorted_values),
                sorted_values[ceil(len(sorted_values) / 4) - 1],
                sorted_values[-1],
            )
        )
    assert (
        rows(exact_percentiles(records, "key", "value", {"low": 25, "top": 100}))
        == expected
    )


def test_ordered_row_numbers_do_not_depend_on_partitioning(records):
    expected = list(enumerate((record.event_id for record in RECORDS), start=1))
    for num_partitions in (1, 17):
        assert (
            rows(
                with_row_numbers(
                    records.repartition(num_partitions), "n", ["event_id"]
                ),
                "n",
                "event_id",
            )
            == expected
        )


def test_unordered_row_numbers_are_consecutive_with_empty_partitions(records):
    sparse_df = records.repartition(17, "value")
    assert rows(with_row_numbers(sparse_df, "n"), "n") == [
        (index + 1,) for index in range(len(RECORDS))
    ]


def test_crosstabs_fill_empty_cells_with_zero(spark):
    visits_df = create_df(
        spark, month=[1, 1, 1, 2], ward=["a", "a", None, "b"], patient=[7, 7, 7, 8]
    )
    pivot_columns = {"in_a": "a"}
    assert rows(crosstab(visits_df, "month", "ward", pivot_columns, total="n")) == [
        (1, 2, 1, 3),
        (2, 0, 1, 1),
    ]
    patient_counts_df = crosstab(
        visits_df, "month", "ward", pivot_columns, total="n", distinct="patient"
    )
    assert rows(patient_counts_df) == [(1, 1, 1, 1), (2, 0, 1, 1)]
    assert rows(
        dynamic_crosstab(visits_df.dropna(), "month", "ward"), "month", "a", "b"
    ) == [(1, 2, 0), (2, 0, 1)]


def test_connected_components_handle_long_chain_large_star_and_cycles(spark, any_plan):
    chain = Random(2).sample(range(100), 100)
    star = [(500, leaf) for leaf in range(480, 540)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *star,
        (901, 900),
        (900, 901),
        (999, 999),
    ]
    src, dst = zip(*edges, strict=True)
    roots = dict(
        rows(component_roots(create_df(spark, one=src, other=dst), "one", "other"))
    )
    assert Counter(roots.values()) == {0: 99, 480: 59, 900: 1}


class TestSkewHandling:
    @pytest.fixture
    def skewed(self, spark, as_if_large):
        key = when(col("id") % 3 == 0, SKEWED_KEY).otherwise(col("id"))
        start = date_add(lit(day(0)), (col("id") % 1000).cast("int"))
        with settings(
            spark, {HEAVY_KEY_ROWS: "1000", "spark.sql.shuffle.partitions": "20"}
        ):
            yield spark.range(30_000).select(
                col("id").alias("event_id"), key.alias("key"), start.alias("start")
            )

    def test_sampling_detects_skewed_key(self, skewed):
        heavy_keys = find_heavy_keys(skewed, ["key"])
        assert rows(
            skewed.filter(heavy_keys.contain(["key"])).select("key").distinct()
        ) == [(SKEWED_KEY,)]

    def test_lookup_balances_partitions(self, spark, skewed):
        lookup_df = spark.range(30_000).select(
            col("id").alias("key"), lit("x").alias("name")
        )
        assert largest_partition_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
        assert largest_partition_share(lookup(skewed, lookup_df, "key")) < 0.1

    def test_running_total_balances_partitions(self, skewed):
        ranked_df = with_running_aggregates(
            skewed, ["key"], ["event_id"], sums={"rank": lit(1)}
        )
        assert largest_partition_share(ranked_df.filter(col("rank") > 0)) < 0.1

    @pytest.mark.parametrize("days", [1000, 1])
    def test_range_join_balances_partitions_even_within_one_day(
        self, spark, skewed, days
    ):
        stays_df = skewed.filter("event_id < 3000").withColumn(
            "start", date_from_unix_date(unix_date("start") % days)
        )
        with settings(spark, {HEAVY_KEY_ROWS: "50"}):
            pairs_df = range_join(
                stays_df,
                stays_df.toDF("point_id", "key", "point"),
                key="key",
                first_day="start",
                last_day="start",
                point_day="point",
                bin_days=10_000,
                crowded=find_skewed_join_keys(stays_df, "key"),
            )
        assert pairs_df.count() == 2000 + 1000**2 // days
        assert largest_partition_share(pairs_df) < 0.1


def test_repartition_by_range_like_produces_ordered_balanced_partitions(spark):
    keys_df = spark.range(150_000).select(
        least(col("id") % 100, lit(60)).alias("patient_id"), "id"
    )
    sort_key = struct("patient_id", "id")
    partitioned_df = repartition_by_range_like(
        keys_df.withColumn("label", lit("x")), keys_df, keys_df.columns
    )
    ranges = rows(
        partitioned_df.groupBy(spark_partition_id()).agg(
            F.min(sort_key), F.max(sort_key), F.count("*")
        )
    )
    assert len(ranges) == 8 and max(size for *_, size in ranges) < 30_000
    assert all(
        previous[2] < current[1] for previous, current in zip(ranges, ranges[1:])
    )
