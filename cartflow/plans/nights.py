"""Nightly publication of the four stored tables as one version, and what changed between two nights."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.plans import features
from cartflow.plans.load import NightlyLoad
from cartflow.sinks.versions import Version, VersionedTables

TABLES = ("fact_sales", "dim_customers", "dim_products", "feature_customers")


def publish_night(load: NightlyLoad, store: VersionedTables, run_date: str) -> None:
    """Store the four tables of one night; readers get all of them at once.  Running a night again replaces it."""
    with store.new_version(run_date) as night:
        night.write("dim_customers", load.dim_customers)
        night.write("dim_products", load.dim_products)
        fact = night.write("fact_sales", load.fact_sales)
        night.write("feature_customers", features.feature_customers(fact, load.customer_sessions, load.cfg.as_of_date()))


def _counted(store: VersionedTables, table: str, version: Version, sign: int) -> DataFrame:
    """One number of 128 bits for each row; missing values are told apart by a flag for each column."""
    rows = store.read(table, version)
    values = [*rows.columns, *[F.col(c).isNull() for c in rows.columns]]
    return rows.select(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"), F.lit(sign).alias("n"))


def nightly_changes(store: VersionedTables, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """Rows, and rows added and removed since the night before, for each kept night and table.

    Rows are compared as a whole, and equal rows count as often as they occur.  The oldest kept night
    has nothing before it, so all of its rows are new.
    """
    nights = store.versions()
    parts = []
    for before, night in zip([None, *nights], nights):
        for table in tables:
            rows = _counted(store, table, night, 1)
            both = rows.unionAll(_counted(store, table, before, -1)) if before else rows
            changes = both.groupBy("a", "b").agg(F.sum("n").alias("more"), F.count_if(F.col("n") > 0).alias("here"))
            total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
            more, none = F.col("more"), F.lit(0)
            parts.append(changes.agg(total("here").alias("rows"), total(F.greatest(more, none)).alias("added"), total(F.greatest(-more, none)).alias("removed")).select(
                F.lit(night.name).cast("date").alias("run_date"), F.lit(table).alias("table_name"), "rows", "added", "removed"
            ))
    return reduce(DataFrame.unionAll, parts)
