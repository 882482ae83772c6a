"""Requests of customers about their own data: erasing it from the stored tables, and handing it out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.functions.text import kv_value
from cartflow.plans.load import NightlyLoad
from cartflow.plans.normalize import normalize_text_columns
from cartflow.sinks.versions import VersionedTables

ERASED_SCHEMA = "customer_id string, customers_deleted bigint, features_deleted bigint, sales_anonymised bigint"


def request_erasure(store: VersionedTables, requests: DataFrame) -> None:
    """Store the customer ids of ``requests`` until they are erased, beside the tables they are to be erased from."""
    current = store.current()
    if "erasure_requests" in current.tables:
        requests = requests.select("customer_id").unionByName(store.read("erasure_requests"))
    with store.new_version(current.name) as new:
        new.write("erasure_requests", requests.select("customer_id").where("customer_id IS NOT NULL").distinct())


def complete_erasures(store: VersionedTables) -> DataFrame:
    """Erase the requested customers; returns the rows changed for each request ever made.

    Their rows leave the customer dimension and the features, and their sales lose the customer id, so that
    totals stay as they were.  All tables change in one step: a run that stops changes nothing, and the
    next one finds the stored requests.  Files of older versions still name the customers until they
    are removed: give the store ``keep=1``, and clear its ``unused_folders``.
    """
    current = store.current()
    done = store.read("erased_customers") if "erased_customers" in current.tables else store.spark.createDataFrame([], ERASED_SCHEMA)
    requests = store.read("erasure_requests").join(done, "customer_id", "left_anti")
    tables = {name: store.read(name) for name in ("dim_customers", "feature_customers", "fact_sales")}

    counts = requests
    for column, df in zip(("customers_deleted", "features_deleted", "sales_anonymised"), tables.values()):
        found = df.groupBy("customer_id").agg(F.count(F.lit(1)).alias(column))
        counts = counts.join(found, "customer_id", "left")
    with store.new_version(current.name) as new:
        new.write("erased_customers", done.unionByName(counts.fillna(0)))
        for name in ("dim_customers", "feature_customers"):
            new.write(name, tables[name].join(requests, "customer_id", "left_anti").select(*tables[name].columns))
        asked = requests.select("customer_id", F.lit(True).alias("asked"))
        sales = tables["fact_sales"].join(asked, "customer_id", "left").withColumn("customer_id", F.when(F.col("asked").isNull(), F.col("customer_id")))
        new.write("fact_sales", sales.select(*tables["fact_sales"].columns))
        new.drop("erasure_requests")
    return store.read("erased_customers")


def _as_text(df: DataFrame) -> Column:
    """All values of a line but its number, as text in column order; the address gives its city and country."""
    values = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType):
            values += [F.col(f.name)[part].cast("string") for part in f.dataType.names]
        elif f.name != "line_no":
            values.append(F.col(f.name).cast("string"))
    return F.array(*values)


def customer_records(load: NightlyLoad, requests: DataFrame) -> DataFrame:
    """Every source line held on the customers in ``requests`` (customer_id), exactly as exported, valid or not.

    Returns name an order only.  An order belongs to the customer on its first line that names one, so no
    line goes to two customers.
    """
    s = load.sources
    line_no = lambda df: F.col("line_no") if "line_no" in df.columns else F.lit(None).cast("bigint")
    keyed = lambda df, key, value, tokens: normalize_text_columns(
        df.select(F.struct(line_no(df).alias("line_no"), _as_text(df).alias("record")).alias("line"), value.alias(key)), load.cfg, tokens
    )
    lines = {
        "customers": keyed(s.customers, "customer_id", F.col("customer_id"), False),
        "orders": keyed(s.orders, "customer_id", F.col("customer_id"), True),
        "web_events": keyed(s.web_events, "customer_id", kv_value("customer_id"), False),
    }
    named = load.orders.where("order_id IS NOT NULL AND customer_id IS NOT NULL")
    owners = named.groupBy("order_id").agg(F.min_by("customer_id", "line_no").alias("customer_id"))
    wanted = requests.select("customer_id").distinct()
    lines["returns"] = keyed(s.returns, "order_id", F.col("order_id"), True).join(owners.join(wanted, "customer_id", "left_semi"), "order_id")
    parts = [
        df.join(wanted, "customer_id", "left_semi").select("customer_id", F.lit(source).alias("source"), "line.line_no", "line.record")
        for source, df in lines.items()
    ]
    return reduce(DataFrame.unionAll, parts)
