"""Table profiling: null counts, column summaries, value frequencies.

Each profile is a single aggregation pass over the table (one column of
partial aggregates per input column), turned into one row per column with
``stack`` on the one-row result.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.functions.numbers import exact_sum


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: (column_name, nulls, has_nulls)."""
    cols = df.columns
    counts = df.groupBy().agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    rows = counts.select(
        F.stack(F.lit(len(cols)), *[x for i, c in enumerate(cols) for x in (F.lit(i), F.lit(c), F.col(f"n{i}"))]).alias(
            "position", "column_name", "nulls"
        )
    )
    return rows.orderBy("position").select("column_name", "nulls", (F.col("nulls") > 0).alias("has_nulls"))


def table_profile(df: DataFrame) -> DataFrame:
    """Row count and, per column in order: position from 1, name, SQL type name and non-null count."""
    fields = df.schema.fields
    agg = df.groupBy().agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"n{i}") for i, f in enumerate(fields)],
    )
    args = []
    for i, f in enumerate(fields):
        args.extend([F.lit(i + 1), F.lit(f.name), F.lit(f.dataType.simpleString()), F.col(f"n{i}")])
    rows = agg.select(
        "_rows",
        F.stack(F.lit(len(fields)), *args).alias("position", "column_name", "data_type", "non_null"),
    )
    return rows.select(
        F.col("position").cast("int"), "column_name", "data_type", "non_null", F.col("_rows").alias("rows")
    ).orderBy("position")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-null value, most frequent first, ties by value."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc(column))
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def column_max(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy().agg(F.max(column).alias(f"max_{column}"))


def group_aggregate(df: DataFrame, keys: list[str], aggregations: Mapping[str, str]) -> DataFrame:
    """Grouped aggregates named ``<column>_<func>``; null keys are left out and an all-null sum is 0."""
    exprs = []
    for column, func in aggregations.items():
        c = F.col(column)
        if func == "sum":
            e = F.coalesce(exact_sum(c).cast("double"), F.lit(0.0)) if isinstance(
                df.schema[column].dataType, T.DoubleType) else F.coalesce(F.sum(c), F.lit(0))
        elif func == "mean":
            e = F.avg(c)
        elif func == "count":
            e = F.count(c)
        elif func == "min":
            e = F.min(c)
        elif func == "max":
            e = F.max(c)
        else:
            raise ValueError(f"unsupported aggregation {func!r} for {column}")
        exprs.append(e.alias(f"{column}_{func}"))
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(*exprs)


def find_duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Every row whose key combination occurs more than once, with the occurrence count.

    Missing key values count as equal to each other (null-safe comparison).
    """
    aliases = [f"_dup_key{i}" for i in range(len(keys))]
    counts = (
        df.groupBy(*[F.col(k).alias(a) for k, a in zip(keys, aliases)])
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
    cond = F.lit(True)
    for k, a in zip(keys, aliases):
        cond = cond & df[k].eqNullSafe(counts[a])
    return df.join(counts, cond, "inner").drop(*aliases)
