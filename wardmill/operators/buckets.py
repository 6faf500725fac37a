"""Hash bucketing, so that several operations on the same key can share a single shuffle."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardmill.operators.skew import fits_in_memory, find_heavy_keys, task_count
from wardmill.session import get_shuffle_partitions
from wardmill.sources.files import Folder
from wardmill.sources.scratch import materialize, create_scratch_folder


@dataclass(frozen=True)
class Buckets:
    """A bucketing key and bucket count. With a count of 0, the instance is falsy and bucketing is disabled."""

    key: str
    count: int = 0

    def __bool__(self) -> bool:
        return bool(self.count)

    @classmethod
    def fitting(cls, df: DataFrame, key: str) -> Buckets:
        """Choose a bucket count: 0 if ``df`` is too small to benefit or has a key too heavy for one bucket."""
        if fits_in_memory(df) or find_heavy_keys(df, [key]):
            return cls(key)
        # Spark would reshuffle for a join if there were fewer buckets than shuffle partitions.
        return cls(key, max(task_count(df), get_shuffle_partitions(df.sparkSession)))

    def deal(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.count, self.key) if self else df

    def store(self, partitioned_df: DataFrame) -> DataFrame:
        """Like ``materialize``, but bucketed so that windows and aggregations over the key need no shuffle.

        Spark only tracks bucketing for catalog tables, so the table is registered until it has been opened.
        """
        if not self:
            return materialize(partitioned_df)
        spark = partitioned_df.sparkSession
        table_name = f"wardmill_{uuid.uuid4().hex}"
        try:
            writer = partitioned_df.write.bucketBy(self.count, self.key)
            writer.saveAsTable(
                table_name,
                format="parquet",
                path=f"{Folder(spark, create_scratch_folder(spark)).uri}/rows",
            )
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")
