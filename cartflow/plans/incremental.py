"""Incremental upserts of the customer dimension.

Each batch of raw customer records is cleaned as for ``dim_customers`` (lines
without an id are skipped) and merged into the stored dimension, which keeps
one row per customer id: the record with the largest line number.  The merge
is an aggregation (``max_by``), so it is the same whatever the cut points
between batches and whether a batch is applied once or twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.config import DEFAULT_CONFIG, ShopConfig
from cartflow.plans import normalize, star, validate
from cartflow.sinks.tables import TableStore

TABLE = "current_customers"


def merge_customer_batch(raw_customers: DataFrame, store: TableStore, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Upsert one batch of customer records into table ``current_customers`` of ``store`` and return the table.

    The table is written anew with each batch, and readers see the old version
    until the new one is complete.  Batches are applied one at a time.
    """
    cleaned = normalize.normalize_customers(raw_customers, cfg)
    records = star.dim_customers(validate.kept(validate.tag_customers(cleaned, cfg)), cfg)
    if store.exists(TABLE):
        records = store.read(TABLE).unionByName(records)
    return store.write(TABLE, latest_records(records))


def latest_records(records: DataFrame) -> DataFrame:
    """One row per customer id: the values of its record with the largest line number."""
    others = [c for c in star.DIM_CUSTOMER_COLUMNS if c != "customer_id"]
    latest = records.groupBy("customer_id").agg(F.max_by(F.struct(*others), "line_no").alias("r"))
    return latest.select("customer_id", *[F.col("r")[c].alias(c) for c in others])
