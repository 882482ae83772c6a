"""Revenue reports over the sales fact.

Money totals are summed exactly (as decimals), so a total never depends on
the order in which partitions are combined, and are rounded half away from
zero at 2 places.  Every report is one grouped aggregation with map-side
partial aggregation; the only join (to the customer dimension) meets one
row per customer id on the dimension side.

Note on currency: ``net_revenue`` is in each order's own currency, and the
dashboard totals add it as it is.  The ``*_usd`` variants use the converted
amounts instead.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.config import DEFAULT_CONFIG, ShopConfig
from cartflow.functions.numbers import exact_mean_double, exact_sum, exact_sum_double, money
from cartflow.operators.ordering import exact_quantiles


def _net_factor(cfg: ShopConfig) -> Column:
    """1 minus the discount, as an exact decimal factor."""
    return F.lit(Decimal(100 - cfg.discount_pct) / 100).cast("decimal(3,2)")


def total_revenue(fact: DataFrame) -> DataFrame:
    """Dashboard KPI: sum of net revenue over all sales, returned orders included."""
    return fact.groupBy().agg(money(exact_sum("net_revenue")).alias("total_revenue"))


def total_revenue_usd(fact: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Total net revenue in USD: amount_usd less the discount, summed exactly."""
    net_usd = F.col("amount_usd") - F.col("amount_usd") * cfg.discount_pct / 100
    return fact.groupBy().agg(money(exact_sum(net_usd)).alias("total_revenue"))


def return_rate_kpi(fact: DataFrame) -> DataFrame:
    """Dashboard KPI: percentage of sales rows whose order was returned, 0 to 100."""
    pct = F.try_divide(F.count_if("is_returned").cast("decimal(20,0)") * 100, F.count(F.lit(1)))
    return fact.groupBy().agg(F.round(pct, 2).cast("double").alias("return_rate"))


def revenue_by_country(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Dashboard chart: unrounded net revenue per customer country, ascending.

    Sales are first summed per customer, so the join to the dimension meets
    one row per customer id on the sales side; a customer id listed twice in
    the dimension still counts its sales twice.
    """
    per_customer = fact.groupBy("customer_id").agg(exact_sum("net_revenue").alias("_rev"))
    dim = dim_customers.select(F.col("customer_id").alias("_dim_customer"), "country")
    joined = per_customer.join(dim, per_customer["customer_id"] == dim["_dim_customer"], "inner")
    return (
        joined.groupBy("country")
        .agg(F.sum("_rev").cast("double").alias("revenue"))
        .orderBy(F.asc_nulls_first("revenue"), F.asc_nulls_first("country"))
    )


def revenue_by_price_tier(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("price_tier")
        .agg(money(exact_sum("net_revenue")).alias("revenue"))
        .orderBy("revenue", "price_tier")
    )


def revenue_over_time(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_date").agg(money(exact_sum("net_revenue")).alias("revenue")).orderBy("order_date")


def monthly_revenue_by_country(fact: DataFrame, dim_customers: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """USD net revenue per customer country and calendar month."""
    per = (
        fact.withColumn("month", F.trunc("order_date", "month"))
        .groupBy("customer_id", "month")
        .agg(F.count(F.lit(1)).alias("_n"), exact_sum("amount_usd").alias("_usd"))
    )
    dim = dim_customers.select(F.col("customer_id").alias("_dim_customer"), "country")
    joined = per.join(dim, per["customer_id"] == dim["_dim_customer"], "inner")
    return joined.groupBy("country", "month").agg(
        F.sum("_n").alias("orders"),
        money(F.sum("_usd") * _net_factor(cfg)).alias("revenue_usd"),
    )


def premium_vs_standard_revenue(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Premium and other customers: buyers, orders, USD spend and returned share."""
    per = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("is_returned").alias("_ret"),
        exact_sum("amount_usd").alias("_usd"),
    )
    dim = dim_customers.select(F.col("customer_id").alias("_dim_customer"), "is_premium")
    joined = per.join(dim, per["customer_id"] == dim["_dim_customer"], "inner")
    return joined.groupBy("is_premium").agg(
        F.count_distinct("customer_id").alias("buyers"),
        F.sum("_n").alias("orders"),
        money(F.sum("_usd")).alias("spend_usd"),
        (F.sum("_ret") / F.sum("_n")).cast("double").alias("return_rate"),
    )


def revenue_by_currency(fact: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    return fact.groupBy("currency").agg(
        F.count(F.lit(1)).alias("orders"),
        money(exact_sum("net_revenue")).alias("net_revenue_local"),
        money(exact_sum("amount_usd") * _net_factor(cfg)).alias("net_revenue_usd"),
    )


def orders_by_category(sales_pairs: DataFrame) -> DataFrame:
    """Per non-null category: rows, exact USD total (0 when none), and mean of non-null USD amounts."""
    return (
        sales_pairs.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(exact_sum_double("amount_usd"), F.lit(0.0)).alias("amount_usd_sum"),
            exact_mean_double("amount_usd").alias("amount_usd_mean"),
        )
    )


def return_rate_by_category(sales_pairs: DataFrame) -> DataFrame:
    return sales_pairs.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("is_returned").alias("returned"),
        (F.count_if("is_returned") / F.count(F.lit(1))).cast("double").alias("return_rate"),
    )


def revenue_by_category(sales_pairs: DataFrame) -> DataFrame:
    return sales_pairs.groupBy("category", "price_tier").agg(
        F.count(F.lit(1)).alias("orders"),
        money(exact_sum("net_revenue")).alias("net_revenue"),
        money(exact_sum("amount_usd")).alias("amount_usd"),
    )


def return_reasons_by_category(kept_returns: DataFrame, sales_pairs: DataFrame) -> DataFrame:
    """Kept return lines joined on order id to the categorised sales rows; counts per (category, reason).

    Both sides are reduced before the join (returns per (order, reason),
    sales per (order, category)), so the join multiplies counts, not rows.
    """
    r = kept_returns.groupBy("order_id", "reason").agg(F.count(F.lit(1)).alias("_r"))
    f = sales_pairs.groupBy(F.col("order_id").alias("_f_order"), "category").agg(F.count(F.lit(1)).alias("_f"))
    joined = r.join(f, r["order_id"] == f["_f_order"], "inner")
    return joined.groupBy("category", "reason").agg(F.sum(F.col("_r") * F.col("_f")).alias("returns"))


def top_products_by_revenue(fact: DataFrame, k: int = 20, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    per = fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("is_returned").alias("returned"),
        money(exact_sum("amount_usd") * _net_factor(cfg)).alias("revenue_usd"),
    )
    top = per.orderBy(F.desc("revenue_usd"), F.asc("product_id")).limit(k)
    w = Window.orderBy(F.desc("revenue_usd"), F.asc("product_id"))
    return top.select(F.row_number().over(w).alias("rank"), "product_id", "orders", "returned", "revenue_usd").orderBy("rank")


def order_date_range(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy().agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        "first_order_date",
        "last_order_date",
        (F.date_diff("last_order_date", "first_order_date") + 1).alias("days_covered"),
        "rows",
    )


def describe_amounts(fact: DataFrame, column: str = "amount_usd") -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of a column's non-null values."""
    c = F.col(column)
    agg = fact.where(c.isNotNull()).groupBy().agg(
        F.count(c).alias("count"),
        exact_mean_double(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )
    quartiles = exact_quantiles(fact, column, [0.25, 0.5, 0.75])
    return agg.select(
        F.col("count").cast("bigint"), "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        *[F.lit(q).cast("double").alias(name) for name, q in zip(("q25", "q50", "q75"), quartiles)], "max",
    )


def top_k_orders_by_date(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` earliest sales rows (ties by ascending line) and the ``k`` latest (ties by descending line)."""
    cols = ["line_no", "order_id", "order_date", "amount"]
    first = fact.select(*cols).orderBy(F.asc("order_date"), F.asc("line_no")).limit(k)
    last = fact.select(*cols).orderBy(F.desc("order_date"), F.desc("line_no")).limit(k)
    wf = Window.orderBy(F.asc("order_date"), F.asc("line_no"))
    wl = Window.orderBy(F.desc("order_date"), F.desc("line_no"))
    a = first.select(F.lit("first").alias("end"), F.row_number().over(wf).alias("rank"), *cols)
    b = last.select(F.lit("last").alias("end"), F.row_number().over(wl).alias("rank"), *cols)
    return a.unionByName(b)


def revenue_by_day_and_currency(fact: DataFrame) -> DataFrame:
    """Net revenue per order date and order currency, in that currency, returned orders included."""
    return fact.groupBy("order_date", "currency").agg(money(exact_sum("net_revenue")).alias("revenue"))


def customer_lifetime_summary(fact: DataFrame) -> DataFrame:
    """Per buying customer: first and last order date, calendar months with orders, and USD spend before the discount."""
    # One row per customer and month first, so that a busy customer's lines are added up before they meet.
    months = fact.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last"), exact_sum("amount_usd").alias("usd")
    )
    return months.groupBy("customer_id").agg(
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"),
        F.count("month").alias("months_with_orders"),
        F.sum("usd").cast("double").alias("spend_usd"),
    )


def returns_by_reason_and_month(returns: DataFrame) -> DataFrame:
    """Kept return lines per reason and month; lines without a real ``yyyy-MM-dd`` date have month null."""
    dated = F.when(F.col("return_date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col("return_date").try_cast("date"))
    return returns.groupBy("reason", F.trunc(dated, "month").alias("month")).agg(F.count(F.lit(1)).alias("returns"))
