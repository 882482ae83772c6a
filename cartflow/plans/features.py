"""Per-customer features and the reports built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.numbers import (
    exact_mean_double,
    exact_sum,
    exact_sum_double,
    money,
    percent_text,
    round_half_even_2,
)

FEATURE_COLUMNS = (
    "customer_id",
    "total_orders",
    "total_spend_usd",
    "avg_order_value",
    "return_rate",
    "days_since_last_order",
    "sessions_count",
    "cart_abandon_rate",
)


def customer_order_features(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Per buying customer: fact rows, USD spend and mean, return share, days since last order."""
    agg = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        exact_sum_double("amount_usd").alias("total_spend_usd"),
        exact_mean_double("amount_usd").alias("avg_order_value"),
        (F.count_if("is_returned") / F.count(F.lit(1))).alias("_returned_share"),
        F.max("order_date").alias("_last_order"),
    )
    return agg.select(
        "customer_id",
        "total_orders",
        "total_spend_usd",
        "avg_order_value",
        round_half_even_2("_returned_share").alias("return_rate"),
        F.date_diff(F.lit(as_of), F.col("_last_order")).alias("days_since_last_order"),
        "_returned_share",
    )


def feature_customers(fact: DataFrame, customer_sessions: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per customer in the fact table, with web session count and cart-abandon rate.

    Web aggregates are computed per customer before the join, so the join
    meets one row per customer on each side.  Customers without kept web
    lines get null web features.
    """
    orders = customer_order_features(fact, as_of).drop("_returned_share")
    sessions = customer_sessions.select(
        F.col("customer_id").alias("_web_customer"),
        "sessions_count",
        F.try_divide(F.col("abandoned_by_removal"), F.col("sessions_with_cart")).cast("double").alias("cart_abandon_rate"),
    )
    joined = orders.join(sessions, orders["customer_id"] == sessions["_web_customer"], "left")
    return joined.select(*FEATURE_COLUMNS)


def return_rate_percent_text(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Each buying customer's unrounded return share written as percentage text."""
    f = customer_order_features(fact, as_of)
    return f.select("customer_id", percent_text(F.col("_returned_share")).alias("return_rate_text"))


def buyers_without_sessions(features: DataFrame) -> DataFrame:
    return features.where(F.col("sessions_count").isNull()).select("customer_id", "total_orders", "total_spend_usd")


RECENCY_SEGMENTS = (("0-30", 30), ("31-90", 90), ("91-180", 180), ("181-365", 365))


def customer_recency_segments(features: DataFrame) -> DataFrame:
    """Buying customers and their spend per recency segment of days since the last order."""
    d = F.col("days_since_last_order")
    seg = F.when(d <= RECENCY_SEGMENTS[0][1], F.lit(RECENCY_SEGMENTS[0][0]))
    for name, upper in RECENCY_SEGMENTS[1:]:
        seg = seg.when(d <= upper, F.lit(name))
    seg = seg.otherwise(F.lit("366+"))
    return (
        features.withColumn("segment", seg)
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"), money(exact_sum("total_spend_usd")).alias("spend_usd"))
    )


def repeat_purchase_rate(features: DataFrame) -> DataFrame:
    agg = features.groupBy().agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("total_orders") >= 2).alias("repeat_buyers"),
    )
    return agg.select(
        "buyers",
        "repeat_buyers",
        F.try_divide(F.col("repeat_buyers"), F.col("buyers")).cast("double").alias("repeat_rate"),
    )


def top_customers_by_spend(features: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the largest USD spend, ties by ascending id, ranked from 1.

    The top ``k`` are taken first (a bounded top-k per partition), so the
    ranking window only ever sees ``k`` rows.
    """
    top = (
        features.where(F.col("total_spend_usd").isNotNull())
        .orderBy(F.desc("total_spend_usd"), F.asc("customer_id"))
        .limit(k)
    )
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.desc("total_spend_usd"), F.asc("customer_id"))).alias("rank"),
        "customer_id",
        "total_orders",
        "total_spend_usd",
    )
    return ranked.orderBy("rank")
