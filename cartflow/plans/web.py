"""Web-session analytics over kept web-event lines.

Every aggregate here is built bottom-up: lines are first reduced per
(customer, session) or per (day, customer, session) with map-side partial
aggregation, and only those small rows are regrouped.  A customer or session
holding a large share of the log therefore never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions.dates import day_of_timestamp_text

ADD_TO_CART = "add_to_cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"
VIEW = "view"


def _has(event: str):
    return F.count_if(F.col("event") == event) > 0


def session_funnel_flags(kept_web: DataFrame) -> DataFrame:
    """Per (customer, session): line count and cart / purchase / abandoned-without-purchase flags."""
    s = (
        kept_web.where(F.col("session").isNotNull())
        .groupBy("customer_id", "session")
        .agg(
            F.count(F.lit(1)).alias("events"),
            _has(ADD_TO_CART).alias("has_cart"),
            _has(PURCHASE).alias("has_purchase"),
        )
    )
    return s.withColumn("abandoned", F.col("has_cart") & ~F.col("has_purchase"))


def session_event_set(kept_web: DataFrame) -> DataFrame:
    """Per (customer, session): sorted distinct events, cart flag, and removal flag."""
    s = (
        kept_web.where(F.col("session").isNotNull())
        .groupBy("customer_id", "session")
        .agg(F.array_sort(F.collect_set("event")).alias("events"))
    )
    return s.select(
        "customer_id",
        "session",
        "events",
        F.array_contains("events", ADD_TO_CART).alias("has_cart"),
        F.array_contains("events", REMOVE_FROM_CART).alias("abandoned"),
    )


def session_flags(kept_web: DataFrame) -> DataFrame:
    """Per (customer, session), null sessions included as their own group: cart, removal and purchase flags."""
    return kept_web.groupBy("customer_id", "session").agg(
        _has(ADD_TO_CART).alias("has_cart"),
        _has(REMOVE_FROM_CART).alias("has_removal"),
        _has(PURCHASE).alias("has_purchase"),
        F.count(F.lit(1)).alias("lines"),
    )


def customer_sessions(kept_web: DataFrame) -> DataFrame:
    """Per customer with kept lines: distinct non-null sessions, sessions with a cart, with a removal,
    abandoned without purchase, and line count."""
    s = session_flags(kept_web)
    real = F.col("session").isNotNull()
    return s.groupBy("customer_id").agg(
        F.count("session").alias("sessions_count"),
        F.count_if(real & F.col("has_cart")).alias("sessions_with_cart"),
        F.count_if(real & F.col("has_removal")).alias("abandoned_by_removal"),
        F.count_if(real & F.col("has_cart") & ~F.col("has_purchase")).alias("abandoned_without_purchase"),
        F.sum("lines").alias("events"),
    )


def cart_abandonment_by_customer(kept_web: DataFrame) -> DataFrame:
    """Per customer with a session: cart sessions and abandonment under both definitions, with both rates."""
    c = customer_sessions(kept_web).where(F.col("sessions_count") > 0)
    return c.select(
        "customer_id",
        "sessions_count",
        "sessions_with_cart",
        "abandoned_by_removal",
        "abandoned_without_purchase",
        F.try_divide(F.col("abandoned_by_removal"), F.col("sessions_with_cart")).cast("double").alias("removal_rate"),
        F.try_divide(F.col("abandoned_without_purchase"), F.col("sessions_with_cart")).cast("double").alias("no_purchase_rate"),
    )


def shared_sessions(kept_web: DataFrame) -> DataFrame:
    """Sessions seen with two or more distinct customers: (session, customers, events)."""
    per_pair = (
        kept_web.where(F.col("session").isNotNull())
        .groupBy("session", "customer_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return (
        per_pair.groupBy("session")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("lines").alias("events"))
        .where(F.col("customers") >= 2)
    )


def with_day(kept_web: DataFrame) -> DataFrame:
    return kept_web.withColumn("day", day_of_timestamp_text("timestamp")).where(F.col("day").isNotNull())


def conversion_funnel_daily(kept_web: DataFrame) -> DataFrame:
    """Per day: sessions with lines, and those that viewed, carted and purchased that day."""
    per_session = (
        with_day(kept_web)
        .groupBy("day", "customer_id", "session")
        .agg(_has(VIEW).alias("v"), _has(ADD_TO_CART).alias("c"), _has(PURCHASE).alias("p"))
    )
    real = F.col("session").isNotNull()
    return per_session.groupBy("day").agg(
        F.count("session").alias("sessions"),
        F.count_if(real & F.col("v")).alias("viewed"),
        F.count_if(real & F.col("c")).alias("carted"),
        F.count_if(real & F.col("p")).alias("purchased"),
    )


def daily_active_customers(kept_web: DataFrame) -> DataFrame:
    """Per day: distinct customers, lines, and distinct (customer, non-null session) pairs."""
    per_session = with_day(kept_web).groupBy("day", "customer_id", "session").agg(F.count(F.lit(1)).alias("lines"))
    per_customer = per_session.groupBy("day", "customer_id").agg(
        F.count("session").alias("sessions"), F.sum("lines").alias("lines")
    )
    return per_customer.groupBy("day").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("lines").alias("events"),
        F.sum("sessions").alias("sessions"),
    )


def product_event_funnel(kept_web: DataFrame) -> DataFrame:
    """Per product: view, cart, removal and purchase lines, and distinct sessions that touched it."""
    per_session = kept_web.groupBy("product_id", "customer_id", "session").agg(
        F.count_if(F.col("event") == VIEW).alias("views"),
        F.count_if(F.col("event") == ADD_TO_CART).alias("carts"),
        F.count_if(F.col("event") == REMOVE_FROM_CART).alias("removals"),
        F.count_if(F.col("event") == PURCHASE).alias("purchases"),
    )
    return per_session.groupBy("product_id").agg(
        F.sum("views").alias("views"),
        F.sum("carts").alias("carts"),
        F.sum("removals").alias("removals"),
        F.sum("purchases").alias("purchases"),
        F.count("session").alias("sessions"),
    )


def customer_event_list(kept_web: DataFrame, chunk_lines: int = 65536) -> DataFrame:
    """Per customer: every non-null event in log (``line_no``) order, and the list length.

    Lists are first built per (customer, block of ``chunk_lines`` line
    numbers), so sorting a very busy customer's lines is spread over many
    tasks; the final step only concatenates the sorted blocks in order.
    """
    ev = kept_web.withColumn("_block", F.floor(F.col("line_no") / chunk_lines))
    # collect_list skips nulls, so a customer whose kept lines all have a null event gets an empty list.
    item = F.when(F.col("event").isNotNull(), F.struct("line_no", "event"))
    blocks = ev.groupBy("customer_id", "_block").agg(F.array_sort(F.collect_list(item)).alias("_items"))
    per_customer = blocks.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct("_block", "_items"))).alias("_blocks")
    )
    events = F.flatten(F.transform("_blocks", lambda b: F.transform(b["_items"], lambda i: i["event"])))
    out = per_customer.select("customer_id", events.alias("events"))
    return out.select("customer_id", "events", F.size("events").cast("bigint").alias("n_events"))
