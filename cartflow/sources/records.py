"""Tables built from in-memory records, for small lookup tables and examples."""

from __future__ import annotations

from typing import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def from_records(spark: SparkSession, rows: Iterable[Sequence] | Mapping[str, Sequence], schema: T.StructType | str) -> DataFrame:
    """A DataFrame from a list of records, or from a mapping of column name to column values."""
    if isinstance(rows, Mapping):
        names = list(rows)
        rows = list(zip(*[rows[n] for n in names]))
    return spark.createDataFrame(list(rows), schema)
