"""Report display labels for IDs, raw codes and missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, substring, when

from wardmill.functions.columns import ColumnOrName, as_column
from wardmill.functions.text import normalize_code

# Default labels for unmatched lookups.
UNKNOWN = "Unknown"
UNASSIGNED = "Unassigned"
NOT_DISCHARGED = "Not Discharged"

# Age group labels and their exclusive upper bounds. The last group is unbounded.
AGE_GROUPS = ("0-17", "18-44", "45-64", "65+")
AGE_BOUNDS = (18, 45, 65)

# The discharge_type_code for an in-hospital death.
DIED = "DIED"


def or_unknown(label: ColumnOrName) -> Column:
    return coalesce(label, lit(UNKNOWN))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate first and last name with a space, treating nulls as empty strings."""
    return concat_ws("", first_name, lit(" "), last_name)


def age_group(
    age: ColumnOrName,
    bounds: Sequence[int] = AGE_BOUNDS,
    labels: Sequence[str] = AGE_GROUPS,
    unknown_label: str | None = None,
) -> Column:
    """Return the label of the first bucket whose upper bound exceeds the age, or the last label if none does.

    A null age gets ``unknown_label`` if provided, otherwise the last label.
    """
    age = as_column(age)
    group = when(age.isNull(), unknown_label or labels[-1])
    for bound, label in zip(bounds, labels[:-1], strict=True):
        group = group.when(age < bound, label)
    return group.otherwise(labels[-1])


def diagnosis_category(code: ColumnOrName = "diagnosis_code") -> Column:
    """Return the first three characters of the trimmed, uppercased diagnosis code, or ``UNKNOWN`` if missing."""
    return or_unknown(substring(normalize_code(code), 1, 3))
