"""Table specifications: columns, keys, defaults and storage layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime
from enum import Enum
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length, lit, trunc, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wardmill.functions.columns import checked_cast
from wardmill.functions.text import parse_date, parse_decimal, parse_timestamp


class Default(Enum):
    """Default values that are resolved at load time."""

    LOAD_TIME = "load time"


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal that is independent of the system and session time zones."""
    return lit(timestamp.isoformat()).cast(TimestampNTZType())


@dataclass(frozen=True)
class Field:
    """A column definition. ``internal`` columns are stored for use by loads and excluded from report inputs."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    default: bool | int | Default | None = None
    internal: bool = False

    def parse(self, text: Column) -> Column:
        """Parse a string column as this field's type, returning null for values that do not fit it exactly."""
        match self.type:
            case DateType():
                return parse_date(text)
            case TimestampNTZType():
                return parse_timestamp(text)
            case DecimalType():
                return parse_decimal(text, self.type)
        if self.max_length is not None:
            return when(length(text) <= self.max_length, text)
        return text.try_cast(self.type)

    def default_value(self, load_time: Column) -> Column:
        value = load_time if self.default is Default.LOAD_TIME else lit(self.default)
        return value.cast(self.type)


@dataclass(frozen=True)
class Partitioning:
    """Monthly or yearly partitioning on a required date column, with one ``name=yyyy-MM-dd`` folder per partition."""

    name: str
    column: str
    unit: Literal["month", "year"]

    def expression(self) -> Column:
        return trunc(self.column, self.unit)

    def period_of(self, day: date) -> date:
        return (
            day.replace(day=1) if self.unit == "month" else day.replace(month=1, day=1)
        )


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and storage layout.

    Within a partition, the files written by one load hold disjoint, sorted ranges of ``cluster_by``. ``surrogate_id``
    names the column that loads populate with sequential IDs.
    """

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    partitioning: Partitioning | None = None
    cluster_by: tuple[str, ...] = ()
    surrogate_id: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def public_columns(self) -> list[str]:
        return [field.name for field in self.fields if not field.internal]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def schema(self) -> StructType:
        """The Spark schema. All columns are nullable, because Spark would otherwise optimize away the null checks."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def pick(self, *names: str) -> tuple[Field, ...]:
        return tuple(self.field(name) for name in names)

    def with_digits(self, digits: Mapping[str, int]) -> TableSpec:
        """Return a copy of this spec with the given precision for each named decimal column."""
        fields = (
            (
                replace(field, type=DecimalType(digits[field.name], field.type.scale))
                if field.name in digits
                else field
            )
            for field in self.fields
        )
        return replace(self, fields=tuple(fields))

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {field.type.simpleString()}) AS `{field.name}`"
            for field in self.fields
        ]
        return spark.range(0).selectExpr(*null_exprs).limit(0)

    def conform(self, df: DataFrame, load_time: datetime) -> DataFrame:
        """Project ``df`` onto the declared schema, matching columns by name.

        Missing columns are filled with their defaults, while explicit nulls are preserved. Columns of a different
        type are cast, and a value that does not fit the declared type fails the job.
        """
        input_types = {column.name: column.dataType for column in df.schema}

        def conform_column(field: Field) -> Column | str:
            if field.name not in input_types:
                return field.default_value(timestamp_literal(load_time)).alias(
                    field.name
                )
            if input_types[field.name] != field.type:
                return checked_cast(field.name, field.type, field.name)
            return field.name

        return df.select([conform_column(field) for field in self.fields])
