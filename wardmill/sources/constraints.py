"""Unique key, not-null and length constraints. Parquet enforces none of them, so loads validate them with Spark."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wardmill.session import run_concurrently
from wardmill.sources.spec import TableSpec

DUPLICATE_KEY = "repeated key"
MISSING_VALUE = "null in required column"
TOO_LONG = "text too long for column"

# A (constraint type, column) pair, where the type is one of the three constants above.
Rule = tuple[str, str]


@dataclass(frozen=True)
class Violation:
    """A constraint violation, with the number of offending key values or rows."""

    table: str
    rule: str
    column: str
    count: int

    def __str__(self) -> str:
        return f"{self.table}: {self.rule} {self.column} ({self.count} found)"


class LoadRejected(Exception):
    """Rows break their table's declaration. Nothing was published."""

    def __init__(self, violations: Iterable[Violation]):
        self.violations = sorted(violations, key=str)
        super().__init__("; ".join(map(str, self.violations)))


def build_row_rules(spec: TableSpec) -> dict[Rule, str]:
    """Map each row-level rule to a SQL predicate that matches the rows violating it."""
    rules = {(MISSING_VALUE, name): f"{name} IS NULL" for name in spec.required}
    for field in spec.fields:
        if (limit := field.max_length) is not None:
            # Counting characters scans the string, so check the byte length first to rule out most values.
            rules[TOO_LONG, field.name] = (
                f"octet_length({field.name}) > {limit} AND length({field.name}) > {limit}"
            )
    return rules


def require_keyed(tables: Mapping[TableSpec, DataFrame]) -> None:
    """Raise ``LoadRejected`` if any table has duplicate keys or nulls in a required column."""
    spark = next(iter(tables.values())).sparkSession
    results = run_concurrently(
        spark, [partial(_find_key_violations, spec, df) for spec, df in tables.items()]
    )
    if any(results):
        raise LoadRejected(chain.from_iterable(results))


def _find_key_violations(spec: TableSpec, rows: DataFrame) -> list[Violation]:
    """Find duplicate keys and, in the same pass, nulls in the required columns present in ``rows``."""
    required_cols = [name for name in spec.required if name in rows.columns]
    key_counts_df = rows.groupBy(*spec.key).agg(
        F.count("*").alias("copies"),
        *[expr(f"count_if({name} IS NULL) AS no_{name}") for name in required_cols],
    )
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in spec.key)
    count_exprs = {
        (DUPLICATE_KEY, ", ".join(spec.key)): f"count_if(copies > 1 AND {key_not_null})"
    }
    count_exprs |= {(MISSING_VALUE, name): f"sum(no_{name})" for name in required_cols}
    return violations(
        spec, count_exprs, key_counts_df.selectExpr(*count_exprs.values()).first()
    )


def violations(
    spec: TableSpec, rules: Iterable[Rule], counts: Iterable[int | None]
) -> list[Violation]:
    """Return a ``Violation`` for each rule with a positive count."""
    return [
        Violation(spec.name, *rule, count)
        for rule, count in zip(rules, counts, strict=True)
        if count
    ]
