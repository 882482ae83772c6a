"""Web-event lines processed as a stream: per-customer session features and daily activity.

Each micro-batch is unpacked and validated against static dimensions, and
reduced to partial counters: per (customer, session) the lines and the cart,
removal and purchase lines; per (day, customer, session) the lines.  The
partials go to the batch's own partition (``BatchStore``), so a batch replayed
after a restart replaces its own partials instead of adding to them.  Results
are the partials summed over all batches, so a late line counts on its own
day and session whenever it arrives, and no line is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.config import DEFAULT_CONFIG, ShopConfig
from cartflow.plans import normalize, validate
from cartflow.plans.web import ADD_TO_CART, PURCHASE, REMOVE_FROM_CART, with_day
from cartflow.sources.tables import WEB_EVENTS_SCHEMA
from cartflow.streaming.batch_store import BatchStore

SESSION_PARTIALS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("session", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("carts", T.LongType()),
        T.StructField("removals", T.LongType()),
        T.StructField("purchases", T.LongType()),
    ]
)
DAILY_PARTIALS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("session", T.StringType()),
        T.StructField("lines", T.LongType()),
    ]
)


def process_web_batch(raw_lines: DataFrame, batch_id: int, customers: DataFrame, kept_products: DataFrame,
                      store: BatchStore, cfg: ShopConfig = DEFAULT_CONFIG) -> None:
    """Validate one batch of raw log lines and write its session and daily partial counters."""
    lines = normalize.normalize_web_events(raw_lines.select(*WEB_EVENTS_SCHEMA.fieldNames()), cfg)
    kept = validate.kept(validate.tag_web_events(lines, customers, kept_products))
    ev = F.col("event")
    sessions = kept.groupBy("customer_id", "session").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ev == ADD_TO_CART).alias("carts"),
        F.count_if(ev == REMOVE_FROM_CART).alias("removals"),
        F.count_if(ev == PURCHASE).alias("purchases"),
    )
    store.write("session_partials", sessions, batch_id)
    daily = with_day(kept).groupBy("day", "customer_id", "session").agg(F.count(F.lit(1)).alias("lines"))
    store.write("daily_partials", daily, batch_id)


def stored_cart_abandonment(store: BatchStore) -> DataFrame:
    """Per customer with a session: cart sessions and abandonment under both definitions, with both rates."""
    per_session = (
        store.read("session_partials", SESSION_PARTIALS)
        .where(F.col("session").isNotNull())
        .groupBy("customer_id", "session")
        .agg(*[F.sum(c).alias(c) for c in ("lines", "carts", "removals", "purchases")])
    )
    cart, removal, bought = F.col("carts") > 0, F.col("removals") > 0, F.col("purchases") > 0
    per_customer = per_session.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sessions_count"),
        F.count_if(cart).alias("sessions_with_cart"),
        F.count_if(removal).alias("abandoned_by_removal"),
        F.count_if(cart & ~bought).alias("abandoned_without_purchase"),
    )
    return per_customer.select(
        "*",
        F.try_divide(F.col("abandoned_by_removal"), F.col("sessions_with_cart")).cast("double").alias("removal_rate"),
        F.try_divide(F.col("abandoned_without_purchase"), F.col("sessions_with_cart")).cast("double").alias("no_purchase_rate"),
    )


def stored_daily_active(store: BatchStore) -> DataFrame:
    """Per day: distinct customers, lines and distinct (customer, non-null session) pairs, over all batches."""
    per_session = (
        store.read("daily_partials", DAILY_PARTIALS)
        .groupBy("day", "customer_id", "session")
        .agg(F.sum("lines").alias("lines"))
    )
    per_customer = per_session.groupBy("day", "customer_id").agg(
        F.count("session").alias("sessions"), F.sum("lines").alias("lines")
    )
    return per_customer.groupBy("day").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("lines").alias("events"), F.sum("sessions").alias("sessions")
    )


def stream_web_events(spark: SparkSession, input_dir: str, customers: DataFrame, kept_products: DataFrame,
                      store: BatchStore, checkpoint: str, files_per_batch: int = 1, cfg: ShopConfig = DEFAULT_CONFIG):
    """Start a stream over web-event files in ``input_dir`` (oldest first); returns the ``StreamingQuery``."""
    stream = (
        spark.readStream.schema(WEB_EVENTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )
    return (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: process_web_batch(df, batch_id, customers, kept_products, store, cfg)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_web_stream(spark: SparkSession, input_dir: str, customers: DataFrame, kept_products: DataFrame,
                   root: str, cfg: ShopConfig = DEFAULT_CONFIG, files_per_batch: int = 1) -> BatchStore:
    """Process every web-event file currently in ``input_dir`` as a stream and wait until done."""
    store = BatchStore(spark, f"{root}/tables")
    query = stream_web_events(spark, input_dir, customers, kept_products, store, f"{root}/checkpoint", files_per_batch, cfg)
    query.awaitTermination()
    return store
