"""Read and write upstream extracts as Parquet, ORC, JSON Lines or CSV. All values round-trip losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardmill.sources.spec import TableSpec

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# RFC 4180 with a header row: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A null is written as an empty field and an empty string as "". Spark reads both as null unless nullValue is
# another string, in which case only the empty field becomes null. This sentinel uses Unicode noncharacters.
_UNUSED_NULL_MARKER = chr(0xFFFF) * 128

READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        **_CSV_OPTIONS,
        "mode": "FAILFAST",
        "multiLine": "true",
        "enforceSchema": "false",
        "unescapedQuoteHandling": "RAISE_ERROR",
        "columnPruning": "false",
        "nullValue": _UNUSED_NULL_MARKER,
    },
}
WRITE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS},
}

# Multiline CSV files are not splittable, so the file size determines the size of a read task.
ROWS_PER_FILE = 1_000_000


def read_extract(
    spark: SparkSession, spec: TableSpec, path: str, file_format: str
) -> DataFrame:
    """Read files with the table's schema. A malformed record or mismatched header fails the job."""
    return (
        spark.read.format(file_format)
        .schema(spec.schema)
        .options(**READ_OPTIONS[file_format])
        .load(path)
    )


def write_extract(df: DataFrame, path: str, file_format: str) -> None:
    """Write a new folder of files that ``read_extract`` reads back unchanged."""
    options = {**WRITE_OPTIONS[file_format], "maxRecordsPerFile": ROWS_PER_FILE}
    df.write.format(file_format).options(**options).save(path)
