"""Customers over time: features as they stood at past month ends, and who comes back after the first order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.dates import iso_date
from cartflow.functions.numbers import MONEY_DECIMAL
from cartflow.plans import web
from cartflow.plans.features import FEATURE_COLUMNS

# What a change adds to a customer's running totals.
TOTALS = ("orders", "priced", "spend", "returned", "lines", "sessions", "carts", "removals")


def _change(date: Column, last_order: Column | None = None, **added: Column | int) -> Column:
    """One change of the running totals, in the month of ``date``."""
    values = {name: added.get(name, 0) for name in TOTALS}
    columns = [(F.lit(v) if isinstance(v, int) else v).cast(MONEY_DECIMAL if n == "spend" else "bigint").alias(n) for n, v in values.items()]
    last = F.lit(None).cast("date") if last_order is None else last_order
    return F.struct(F.trunc(date, "month").alias("month"), last.alias("last_order"), *columns)


def _order_changes(fact: DataFrame, returns: DataFrame) -> DataFrame:
    """Each sale counts from its date; its return from the first return's date, but not before the sale."""
    first = returns.where("order_id IS NOT NULL").groupBy("order_id").agg(F.min(iso_date("return_date")).alias("returned_on"))
    sales = fact.select("order_id", "customer_id", "order_date", "amount_usd").join(first.where("returned_on IS NOT NULL"), "order_id", "left")
    usd = F.col("amount_usd")
    sold = _change(F.col("order_date"), F.col("order_date"), orders=1, priced=usd.isNotNull().cast("int"), spend=F.coalesce(usd.cast(MONEY_DECIMAL), F.lit(0)))
    returned = _change(F.greatest("order_date", "returned_on"), returned=1)
    changes = F.when(F.col("returned_on").isNull(), F.array(sold)).otherwise(F.array(sold, returned))
    return sales.select("customer_id", F.inline(changes))


def _session_changes(kept_web: DataFrame) -> DataFrame:
    """A session counts from its first day, and as one with a cart or a removal from the first day that has one."""
    first = lambda event: F.min(F.when(F.col("event") == event, F.col("day")))
    sessions = web.with_day(kept_web).groupBy("customer_id", "session").agg(
        F.min("day").alias("day"), first(web.ADD_TO_CART).alias("cart"), first(web.REMOVE_FROM_CART).alias("removal")
    )
    real = F.col("session").isNotNull()
    changes = F.array(
        _change(F.col("day"), lines=1, sessions=real.cast("int")),
        F.when(real, _change(F.col("cart"), carts=1)),
        F.when(real, _change(F.col("removal"), removals=1)),
    )
    return sessions.select("customer_id", F.inline(F.filter(changes, lambda c: c["month"].isNotNull())))


def features_by_month(fact: DataFrame, returns: DataFrame, kept_web: DataFrame, months: list[dt.date] | None = None) -> DataFrame:
    """The customer features as they stood at the end of each month: what came later has no effect.

    ``months`` holds the first days of the months to report, by default of all months with sales.

    Orders, returns and sessions are read once and reduced to changes for each customer and month.  Running
    sums over a customer's few changes give the totals, and each change holds until the next one.
    """
    if months is None:
        months = sorted(r.month for r in fact.select(F.trunc("order_date", "month").alias("month")).distinct().collect())
    reporting = F.array(*map(F.lit, months)).cast("array<date>")  # one entry for each calendar month

    changes = _order_changes(fact, returns).unionByName(_session_changes(kept_web))
    changes = changes.groupBy("customer_id", "month").agg(*[F.sum(c).alias(c) for c in TOTALS], F.max("last_order").alias("last_order"))
    in_order = Window.partitionBy("customer_id").orderBy("month")
    until = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select(
        "customer_id", "month", F.lead("month").over(in_order).alias("next_month"),
        *[F.sum(c).over(until).alias(c) for c in TOTALS], F.max("last_order").over(until).alias("last_order"),
    )
    holds = lambda m: (m >= F.col("month")) & (F.col("next_month").isNull() | (m < F.col("next_month")))
    rows = totals.where("orders > 0").select("*", F.explode(F.filter(reporting, holds)).alias("report")).withColumn("as_of", F.last_day("report"))
    return rows.select(
        "as_of", "customer_id",
        F.col("orders").alias("total_orders"),
        F.col("spend").cast("double").alias("total_spend_usd"),
        F.try_divide("spend", "priced").cast("double").alias("avg_order_value"),
        (F.col("returned") / F.col("orders")).alias("return_rate"),
        F.date_diff("as_of", "last_order").alias("days_since_last_order"),
        F.when(F.col("lines") > 0, F.col("sessions")).alias("sessions_count"),
        F.try_divide("removals", "carts").cast("double").alias("cart_abandon_rate"),
    ).select("as_of", *FEATURE_COLUMNS)


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Of the customers who first ordered in one month, how many order in each later month."""
    active = fact.select("customer_id", F.trunc("order_date", "month").alias("order_month")).distinct()
    active = active.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))
    counts = active.groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("customers"))
    first_month = F.when(F.col("order_month") == F.col("cohort_month"), F.col("customers"))
    sized = counts.withColumn("cohort_size", F.max(first_month).over(Window.partitionBy("cohort_month")))
    return sized.select("cohort_month", "order_month", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"))
