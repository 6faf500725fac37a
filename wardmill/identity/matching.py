"""Probabilistic record linkage of patient registrations, tolerating typos, name changes and missing fields.

Scoring follows Fellegi and Sunter, "A Theory for Record Linkage", JASA 1969: each field's agreement level is
weighted by its probability among matches (m) relative to non-matches (u). The u probabilities are estimated
from random pairs, and the m probabilities are learned from the unlabeled candidate pairs.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    get,
    isnull,
    lag,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    pmod,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from wardmill.functions.columns import all_of
from wardmill.functions.text import trim_to_null
from wardmill.operators.groups import with_group_totals
from wardmill.operators.lookup import lookup
from wardmill.operators.ranges import find_skewed_join_keys, expanding_join, tiled_join
from wardmill.session import run_concurrently
from wardmill.sources.inputs import Sources
from wardmill.sources.scratch import materialize

# The fields to compare, each with the maximum edit distance that is treated as a typo.
MAX_EDIT_DISTANCES = {
    "mrn": 1,
    "first_name": 2,
    "last_name": 2,
    "date_of_birth": 1,
    "gender": 0,
    "zip_code": 1,
}

AGREEMENT_LEVELS = ("same", "close", "different", "missing")
_SAME, _CLOSE, _DIFFERENT, _MISSING = range(len(AGREEMENT_LEVELS))

_NAMES_AND_ZIP = ("first_name", "last_name", "zip_code")
# A single typo leaves either the prefix or the suffix of this length unchanged.
_AFFIX_LENGTH = 2

# Placeholders entered at registration for unknown values, as lowercase alphanumerics. They are treated as missing.
PLACEHOLDER_VALUES = {
    "mrn": ("unknown", "none", "temp"),
    "first_name": ("unknown", "unidentified", "baby"),
    "last_name": ("unknown", "unidentified"),
    "date_of_birth": ("19000101",),
    "zip_code": ("00000", "99999"),
}
# An MRN with at least this many distinct birth dates is also treated as a placeholder.
PLACEHOLDER_BIRTH_DATE_THRESHOLD = 20

MATCH_THRESHOLD = 0.95
REVIEW_THRESHOLD = 0.2

# Initial values for expectation maximization: the m probabilities for same, close and different values, and the
# duplicate registration rate. The m priors also provide smoothing, with a total pseudocount of _PRIOR_PAIRS.
_PRIOR_RATES = np.array([0.8, 0.1, 0.1])
_PRIOR_DUPLICATE_RATE = 0.01
_PRIOR_PAIRS = 10
_CONVERGENCE_TOLERANCE_BITS = 1e-6
_REGISTRATIONS_PER_RANDOM_BUCKET = 10_000


@dataclass(frozen=True)
class MatchWeights:
    """Match weights in base-2 log odds: a prior, plus an additive weight per field and agreement level."""

    prior: float
    by_field: dict[str, list[float]]


def match_registrations(
    patients: DataFrame,
    placeholders: Mapping[str, Collection[str]] = PLACEHOLDER_VALUES,
    dob_count_threshold: int = PLACEHOLDER_BIRTH_DATE_THRESHOLD,
) -> DataFrame:
    """Return candidate pairs with per-field agreement levels, a ``match_probability`` and a ``decision``.

    All pairs of distinct records that share one of the ``_blocking_keys`` are scored, regardless of block size.
    Exact duplicates are paired only with the lowest ID in their group, which represents them in all other
    comparisons. Placeholder values are treated as missing, so they affect neither blocking nor scoring.
    """
    records = materialize(
        _normalize_match_fields(patients, placeholders, dob_count_threshold)
    )
    candidates = materialize(_generate_candidate_pairs(records))
    record_count = records.count()
    candidate_patterns, random_patterns = run_concurrently(
        patients.sparkSession,
        [
            lambda: _count_agreement_patterns(candidates),
            lambda: _count_agreement_patterns(
                _generate_random_pairs(records, record_count)
            ),
        ],
    )
    weights = learn_weights(candidate_patterns, random_patterns, record_count)

    field_weights = (
        get(lit(level_weights), name)
        for name, level_weights in weights.by_field.items()
    )
    probability = 1 / (1 + F.pow(lit(2.0), -col("match_weight")))
    decision = (
        when(probability >= MATCH_THRESHOLD, "match")
        .when(probability >= REVIEW_THRESHOLD, "review")
        .otherwise("distinct")
    )
    return candidates.withColumn(
        "match_weight", sum(field_weights, lit(weights.prior))
    ).select(
        col("first_patient_id").alias("patient_id"),
        col("patient_id").alias("other_patient_id"),
        *[
            get(lit(list(AGREEMENT_LEVELS)), name).alias(f"{name}_agreement")
            for name in MAX_EDIT_DISTANCES
        ],
        "match_weight",
        probability.alias("match_probability"),
        decision.alias("decision"),
    )


def _normalize_match_fields(
    patients: DataFrame,
    placeholders: Mapping[str, Collection[str]],
    dob_count_threshold: int,
) -> DataFrame:
    """Normalize each match field to lowercase alphanumerics, replacing blanks and placeholders with null."""

    def normalize_field(name: str) -> Column:
        value = trim_to_null(
            regexp_replace(lower(col(name).cast("string")), r"[^\p{L}\p{N}]", "")
        )
        return when(~value.isin(list(placeholders.get(name, ()))), value).alias(name)

    normalized = materialize(
        patients.select("patient_id", *map(normalize_field, MAX_EDIT_DISTANCES))
    )
    dob_counts = normalized.groupBy("mrn").agg(
        count_distinct("date_of_birth").alias("births")
    )
    placeholder_mrns = materialize(
        dob_counts.filter(col("births") >= dob_count_threshold)
    )
    cleaned = lookup(normalized, placeholder_mrns, "mrn", spread_by="patient_id")
    cleaned = cleaned.withColumn("mrn", when(isnull("births"), col("mrn")))
    return cleaned.select("patient_id", struct(*MAX_EDIT_DISTANCES).alias("record"))


def _blocking_keys() -> Column:
    """Build hashed blocking keys, chosen so that matches very likely share one and non-matches rarely do.

    The keys are: MRN; both names and zip code; birth date and MRN with up to one character deleted; and birth date
    with one of first name, last name or zip code in full, plus the prefix or suffix of another.
    """
    record = col("record")

    def hash_key(rule: str, *values: Column) -> Column:
        return when(
            all_of(value.isNotNull() for value in values), xxhash64(lit(rule), *values)
        )

    def hash_mrn_deletion(position: Column) -> Column:
        return hash_key(
            "near mrn",
            record.date_of_birth,
            overlay(record.mrn, lit(""), position, lit(1)),
        )

    fixed_keys = [
        hash_key("mrn", record.mrn),
        hash_key("names and zip", *[record[name] for name in _NAMES_AND_ZIP]),
        *[
            hash_key(
                f"{exact_col} {affix_col} {side}",
                record.date_of_birth,
                record[exact_col],
                affix_fn(record[affix_col], lit(_AFFIX_LENGTH)),
            )
            for exact_col, affix_col in permutations(_NAMES_AND_ZIP, 2)
            for side, affix_fn in (("start", F.left), ("end", F.right))
        ],
    ]
    positions = sequence(lit(1), coalesce(length(record.mrn), lit(0)) + 1)
    return array_distinct(
        array_compact(
            concat(array(*fixed_keys), transform(positions, hash_mrn_deletion))
        )
    )


def _generate_candidate_pairs(records: DataFrame) -> DataFrame:
    grouped = with_group_totals(
        records, ["record"], {"first_patient_id": F.min("patient_id")}
    )
    keyed = materialize(
        grouped.select("first_patient_id", "patient_id", _blocking_keys().alias("keys"))
    )
    is_canonical = col("first_patient_id") == col("patient_id")
    duplicates = keyed.filter(~is_canonical & (size("keys") > 0)).drop("keys")

    members = keyed.filter(is_canonical).select(
        "patient_id", explode("keys").alias("key")
    )
    blocks = materialize(
        with_group_totals(members, ["key"], {"size": count("*")})
        .filter("size > 1")
        .drop("size")
    )
    left = blocks.withColumnRenamed("patient_id", "first_patient_id")
    skewed_keys = find_skewed_join_keys(blocks, "key")
    if skewed_keys:
        joined = tiled_join(left, blocks, ["key"], skewed_keys.contain(["key"]))
    else:
        joined = expanding_join(left, blocks, ["key"])
    pairs = materialize(
        joined.filter("first_patient_id < patient_id")
        .drop("key")
        .distinct()
        .unionByName(duplicates)
    )

    other_records = records.toDF("first_patient_id", "other")
    enriched = lookup(
        pairs, other_records, "first_patient_id", how="inner", spread_by="patient_id"
    )
    enriched = lookup(
        enriched,
        records,
        "patient_id",
        how="inner",
        spread_by="first_patient_id",
        keys_like=pairs,
    )
    return enriched.select(*pairs.columns, *_agreement_columns())


def _generate_random_pairs(records: DataFrame, record_count: int) -> DataFrame:
    """Pair each record with its predecessor in hash order, giving one pair per record, nearly all non-matches."""
    num_buckets = record_count // _REGISTRATIONS_PER_RANDOM_BUCKET + 1
    window = Window.partitionBy(pmod(F.hash("patient_id"), lit(num_buckets))).orderBy(
        xxhash64("patient_id")
    )
    return records.withColumn("other", lag("record").over(window)).select(
        *_agreement_columns()
    )


def _agreement_columns() -> list[Column]:
    def compare_field(name: str, max_distance: int) -> Column:
        left = col("record")[name]
        right = col("other")[name]
        return (
            when(left.isNull() | right.isNull(), _MISSING)
            .when(left == right, _SAME)
            .when(levenshtein(left, right) <= max_distance, _CLOSE)
            .otherwise(_DIFFERENT)
        )

    return [
        compare_field(name, max_distance).alias(name)
        for name, max_distance in MAX_EDIT_DISTANCES.items()
    ]


def _count_agreement_patterns(pairs: DataFrame) -> np.ndarray:
    """Collect one row per agreement pattern (at most 4**6), with its pair count in the last column."""
    counts = pairs.groupBy(*MAX_EDIT_DISTANCES).count().collect()
    return np.array(sorted(counts), dtype=np.int64).reshape(
        -1, len(MAX_EDIT_DISTANCES) + 1
    )


def learn_weights(
    candidate_patterns: np.ndarray, random_patterns: np.ndarray, record_count: int
) -> MatchWeights:
    """Estimate match weights from pattern counts using expectation maximization. Missing values get zero weight."""

    def estimate_probs(
        patterns: np.ndarray, pair_counts: np.ndarray, smoothing: np.ndarray | float
    ) -> np.ndarray:
        level_counts = [
            np.bincount(levels, pair_counts, len(AGREEMENT_LEVELS))[:_MISSING]
            for levels in patterns.T
        ]
        smoothed = np.array(level_counts) + smoothing
        return smoothed / smoothed.sum(axis=1, keepdims=True)

    patterns = candidate_patterns[:, :-1]
    pair_counts = candidate_patterns[:, -1]
    u_probs = estimate_probs(
        random_patterns[:, :-1], random_patterns[:, -1], smoothing=0.5
    )
    m_probs = np.tile(_PRIOR_RATES, (len(MAX_EDIT_DISTANCES), 1))
    expected_matches = record_count * _PRIOR_DUPLICATE_RATE
    log_odds = np.zeros(len(patterns))
    prev_log_odds = None
    while prev_log_odds is None or not np.allclose(
        log_odds, prev_log_odds, rtol=0, atol=_CONVERGENCE_TOLERANCE_BITS
    ):
        prior = np.log2(
            (expected_matches + 1) / (record_count * (record_count - 1) / 2 + 1)
        )
        weights = np.pad(np.log2(m_probs / u_probs), ((0, 0), (0, 1)))
        log_odds, prev_log_odds = (
            prior + weights[np.arange(len(MAX_EDIT_DISTANCES)), patterns].sum(axis=1),
            log_odds,
        )
        matches_per_pattern = pair_counts / (1 + np.exp2(-log_odds))
        expected_matches = matches_per_pattern.sum()
        m_probs = estimate_probs(
            patterns, matches_per_pattern, smoothing=_PRIOR_RATES * _PRIOR_PAIRS
        )
    return MatchWeights(
        float(prior), dict(zip(MAX_EDIT_DISTANCES, weights.tolist(), strict=True))
    )


def run_registration_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score pairs of registrations that may belong to the same patient."""
    return match_registrations(Sources.in_folder(spark, source_dir).patients)
