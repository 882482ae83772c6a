"""Reading the document tables and keeping intermediate results where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_ID = "_row_id"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder of the session, which the driver and all executors share.

    A session without one gets a folder inside its warehouse.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
    return context.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A path in the shared folder that no earlier run has used."""
    return f"{shared_folder(spark)}/{kind}-{uuid.uuid4().hex}"


def with_row_ids(df: DataFrame) -> DataFrame:
    """``df`` with a number of its own for each row in the column ``ROW_ID``.

    The rows are written first, so that every later step sees the same numbers.
    """
    folder = new_folder(df.sparkSession, "rows")
    df.withColumn(ROW_ID, F.monotonically_increasing_id()).write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def hash_limit(wanted: int, rows: int) -> int:
    """Limit under which the 63-bit hashes (``hash63``) of about ``wanted`` of ``rows`` rows lie, at any number of rows."""
    return min((1 << 63) - 1, (wanted << 63) // max(1, rows))


def hash63(column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 1)


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder and return the written rows.

    Later steps, and tasks repeated after an executor is lost, read the files
    instead of computing ``df`` again.  Spark removes them when nothing refers
    to the rows any more, if the session is set to clean its checkpoints.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()
