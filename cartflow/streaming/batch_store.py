"""Exactly-once storage for work done in numbered batches.

Every output of batch ``k`` replaces partition ``batch_id=k`` of its table, also
when it has no rows.  Replaying a batch (after a restart
from a streaming checkpoint, or a merge applied twice) rewrites the same
partition with the same rows, and state read by batch ``k`` is taken only
from partitions below ``k``, so a replay sees exactly what the first attempt
saw.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchStore:
    """Tables under one root folder, partitioned by ``batch_id``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, table: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(table)}/batch_id={int(batch_id)}")

    def rewrite(self, table: str, df: DataFrame) -> None:
        """Replace every batch that ``df`` (with ``batch_id``) has rows of; others stay.

        ``df`` may come from the table itself: old files go when all new ones are complete.
        """
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_id").parquet(self.path(table))

    def read(self, table: str, schema: T.StructType, before_batch: int | None = None) -> DataFrame:
        """All rows of ``table`` (or those of batches before ``before_batch``), without ``batch_id``."""
        return self.read_batches(table, schema, before_batch).drop("batch_id")

    def read_batches(self, table: str, schema: T.StructType, before_batch: int | None = None) -> DataFrame:
        """The rows that ``read`` gives, with the ``batch_id`` of each.

        A table nothing has been written to yet reads as empty; any other
        trouble with reading it is raised.
        """
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        try:
            df = self.spark.read.schema(full).parquet(self.path(table))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            df = self.spark.createDataFrame([], full)
        if before_batch is not None:
            df = df.where(F.col("batch_id") < before_batch)
        return df
