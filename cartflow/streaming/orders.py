"""Order lines processed in batches: streaming validation and incremental fact merges.

Each batch of raw order lines is normalised and validated against static
dimensions exactly as in the nightly load, with one difference: an order id
already met on a line of an earlier batch makes the line a duplicate.  Kept
lines become sales rows, rejected lines go to quarantine with their reason,
the batch's order ids are remembered, and net revenue per order date is
summed per batch.  All four outputs are written to the batch's own partition
(``BatchStore``), so a replayed batch changes nothing.

Sales are stored with the returned flag as known at the time.  When more
returns arrive, ``mark_returned`` rewrites only the batches whose orders they name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.config import DEFAULT_CONFIG, ShopConfig
from cartflow.functions.numbers import MONEY_DECIMAL, money
from cartflow.plans import normalize, star, validate
from cartflow.plans.load import NightlyLoad
from cartflow.sources.tables import ORDERS_SCHEMA
from cartflow.streaming.batch_store import BatchStore

SALES_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("amount_usd", T.DoubleType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("price_tier", T.StringType()),
        T.StructField("net_revenue", T.DoubleType()),
        T.StructField("is_returned", T.BooleanType()),
    ]
)
SEEN_SCHEMA = T.StructType([T.StructField("order_id", T.StringType())])
QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in
       ("order_id", "customer_id", "product_id", "quantity", "amount", "currency", "order_date", "reject_reason")]
)
DAILY_SCHEMA = T.StructType(
    [T.StructField("order_date", T.DateType()), T.StructField("revenue", T.DecimalType(38, 12))]
)


@dataclass
class OrderDimensions:
    """The static side of order validation: customers, kept products, rates, product tiers, returns."""

    customers: DataFrame
    kept_products: DataFrame
    rates: DataFrame
    dim_products: DataFrame
    returns: DataFrame
    cfg: ShopConfig = DEFAULT_CONFIG

    @classmethod
    def from_load(cls, load: NightlyLoad) -> "OrderDimensions":
        return cls(load.customers, load.kept_products, load.rates, load.dim_products, load.returns_tagged, load.cfg)


def process_order_batch(raw_lines: DataFrame, batch_id: int, dims: OrderDimensions, store: BatchStore) -> None:
    """Validate one batch of raw order lines and write its sales, quarantine, ids and daily revenue."""
    seen = store.read("seen_order_ids", SEEN_SCHEMA, before_batch=batch_id)
    lines = normalize.normalize_orders(raw_lines.select(*ORDERS_SCHEMA.fieldNames()), dims.cfg)
    tagged = validate.tag_orders(lines, dims.customers, dims.kept_products, dims.rates, dims.cfg, seen_ids=seen)
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pairs = star.sales_pairs(validate.kept(tagged), dims.dim_products, dims.returns, dims.cfg)
        sales = pairs.select(*SALES_SCHEMA.fieldNames())
        store.write("sales", sales, batch_id)
        store.write("quarantine", validate.rejected(tagged).select(*QUARANTINE_SCHEMA.fieldNames()), batch_id)
        store.write("seen_order_ids", lines.select("order_id").distinct(), batch_id)
        daily = sales.groupBy("order_date").agg(F.sum(F.col("net_revenue").cast(MONEY_DECIMAL)).alias("revenue"))
        store.write("daily_revenue", daily, batch_id)
    finally:
        tagged.unpersist()


def mark_returned(store: BatchStore, returns: DataFrame) -> None:
    """Set ``is_returned`` of the stored sales whose orders ``returns`` (order_id) names.

    Only the numbers of the batches with such orders come to the driver.
    """
    sales = store.read_batches("sales", SALES_SCHEMA)
    returned = star.returned_order_ids(returns)
    named = F.col("order_id") == F.col("_returned_order")
    late = sales.where(~F.col("is_returned")).join(returned, named, "left_semi").select("batch_id").distinct()
    batches = [row["batch_id"] for row in late.collect()]
    if batches:
        marked = sales.where(F.col("batch_id").isin(batches)).join(returned, named, "left")
        marked = marked.withColumn("is_returned", F.col("is_returned") | F.col("_returned_order").isNotNull())
        store.rewrite("sales", marked.drop("_returned_order"))


def stored_sales(store: BatchStore) -> DataFrame:
    """The stored sales fact."""
    return store.read("sales", SALES_SCHEMA)


def stored_quarantine(store: BatchStore) -> DataFrame:
    return store.read("quarantine", QUARANTINE_SCHEMA)


def stored_daily_revenue(store: BatchStore) -> DataFrame:
    """Net revenue per order date over all batches, rounded half away from zero at 2 places."""
    daily = store.read("daily_revenue", DAILY_SCHEMA)
    return daily.groupBy("order_date").agg(money(F.sum("revenue")).alias("revenue")).orderBy("order_date")


def stream_orders(spark: SparkSession, input_dir: str, dims: OrderDimensions, store: BatchStore,
                  checkpoint: str, files_per_batch: int = 1):
    """Start a stream over order files in ``input_dir`` (oldest first), validating each micro-batch.

    Returns the running ``StreamingQuery``; the checkpoint makes a restarted
    query resume after the last committed batch.
    """
    stream = (
        spark.readStream.schema(ORDERS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )
    return (
        stream.writeStream.foreachBatch(lambda df, batch_id: process_order_batch(df, batch_id, dims, store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_order_stream(spark: SparkSession, input_dir: str, dims: OrderDimensions, root: str,
                     files_per_batch: int = 1) -> BatchStore:
    """Process every order file currently in ``input_dir`` as a stream and wait until done."""
    store = BatchStore(spark, f"{root}/tables")
    query = stream_orders(spark, input_dir, dims, store, f"{root}/checkpoint", files_per_batch)
    query.awaitTermination()
    return store


def merge_order_batch(raw_lines: DataFrame, batch_id: int, dims: OrderDimensions, store: BatchStore) -> DataFrame:
    """Merge one batch of order lines into the stored sales fact; returns the fact as it now stands.

    New orders are inserted, lines repeating an order id of any earlier line
    are quarantined as duplicates and never touch the stored order, and
    applying the same batch again changes nothing.
    """
    process_order_batch(raw_lines, batch_id, dims, store)
    return stored_sales(store)
