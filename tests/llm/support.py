"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus two that need special quoting.
CONFLICTING_COLUMNS = (
    "key group overlap OVERLAP_DIGEST plan words piece fingerprint score size row count content payload list part "
    "safe end origin weight vector toxic n_tokens a.b c`d"
).split()


def create_df(spark, records, schema=DOCS_SCHEMA):
    """Create a multi-partition DataFrame from tuples."""
    schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], to_arrow_schema(schema)
    )
    return (
        spark.createDataFrame(table, schema)
        if len(table)
        else spark.createDataFrame([], schema)
    ).repartition(3)


def with_clashing_columns(rows):
    return rows.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in rows.columns}
    )


def random_text(seed, num_words, vocabulary=500):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def stored(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def uses_python_udf(rows):
    return bool(
        re.search(
            "Python|Pandas|InArrow",
            rows._jdf.queryExecution().executedPlan().toString(),
        )
    )
