"""The five dashboard reports, kept up to date delivery by delivery.

Orders and returns arrive in deliveries.  Each one adds its new sales, and the sums of an order
date are counted anew only if the delivery has orders of that date or returns of such orders.
Sales, sums, and the ids seen so far form one version, so a stopped run leaves no trace, and a
delivery that arrives twice finds its orders and returns known already.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions.numbers import exact_sum, money
from cartflow.plans import star, validate
from cartflow.plans.load import NightlyLoad
from cartflow.sinks.versions import VersionedTables

SUMS = ("revenue", "sales", "returned")
DAY_COLUMNS = ("order_date", "price_tier", "country", "in_dimension", *SUMS)


def _daily_sums(sales: DataFrame, returned_ids: DataFrame, customers: DataFrame) -> DataFrame:
    """Sums for each order date and price tier, and for each order date and customer country.

    Rows with ``in_dimension`` count a sale once for each record of its customer, as the country report does.
    """
    flagged = sales.join(returned_ids.withColumn("is_returned", F.lit(True)), "order_id", "left")
    sums = lambda df, *keys: df.groupBy("order_date", *keys).agg(
        exact_sum("net_revenue").alias("revenue"), F.count(F.lit(1)).alias("sales"), F.count_if("is_returned").alias("returned")
    )
    none = F.lit(None).cast("string")
    tiers = sums(flagged, "price_tier").select("*", none.alias("country"), F.lit(False).alias("in_dimension"))
    per_customer = sums(flagged, "customer_id").join(customers.select("customer_id", "country"), "customer_id")
    countries = per_customer.groupBy("order_date", "country").agg(*[F.sum(c).alias(c) for c in SUMS])
    countries = countries.select("*", none.alias("price_tier"), F.lit(True).alias("in_dimension"))
    return tiers.select(*DAY_COLUMNS).unionByName(countries.select(*DAY_COLUMNS))


def apply_delivery(load: NightlyLoad, store: VersionedTables) -> None:
    """Bring the stored sums up to date with the orders and returns of ``load``, one delivery.

    Its customers, products and rates are complete.  Deliveries of orders come in the order of their line
    numbers; returns may come before their order or long after it.
    """
    current = store.current()
    stored = lambda name: store.read(name) if current else None
    seen = stored("order_ids")
    tagged = validate.tag_orders(load.orders, load.customers, load.kept_products, load.rates, load.cfg, seen_ids=seen)
    pairs = star.sales_pairs(validate.kept(tagged), load.dim_products, cfg=load.cfg)
    returned = load.returns.where("order_id IS NOT NULL").select("order_id").distinct()
    ids = load.orders.select("order_id").distinct()
    if current:
        returned = returned.join(store.read("returned_ids"), "order_id", "left_anti")
        ids = ids.where("order_id IS NOT NULL").join(seen, "order_id", "left_anti")

    with store.new_version("dashboard") as new:
        save = new.add if current else new.write
        for name, df in (("new_sales", pairs.select("order_id", "customer_id", "order_date", "price_tier", "net_revenue")), ("new_returns", returned)):
            new.write(name, df)
        fresh, late = store.read("new_sales", new.version), store.read("new_returns", new.version)
        # Sales lie in files by order date, so that a recount reads little more than its dates.
        save("sales", fresh.repartitionByRange("order_date").sortWithinPartitions("order_date"))
        save("returned_ids", late)
        save("order_ids", ids)
        sales = store.read("sales", new.version)
        touched = fresh.select("order_date").unionByName(sales.join(late, "order_id", "left_semi").select("order_date"))
        dates = [r.order_date for r in touched.distinct().collect()]  # calendar days, however many sales they have
        recounted = _daily_sums(sales.where(F.col("order_date").isin(dates)), store.read("returned_ids", new.version), load.dim_customers)
        if current:
            recounted = store.read("daily_sums").where(~F.col("order_date").isin(dates)).unionByName(recounted)
        new.write("daily_sums", recounted)
        new.drop("new_sales"), new.drop("new_returns")


def dashboard_reports(store: VersionedTables) -> DataFrame:
    """All five reports from the stored sums: (report, group_value, value)."""
    days = store.read("daily_sums")
    tiers, countries = days.where("NOT in_dimension"), days.where("in_dimension")
    revenue = F.sum("revenue")
    share = F.try_divide(F.sum("returned").cast("decimal(20,0)") * 100, F.sum("sales"))

    def report(name: str, df: DataFrame, value: Column, group: str | None = None) -> DataFrame:
        counted = (df.groupBy(group) if group else df.groupBy()).agg(value.alias("value"))
        label = F.col(group).cast("string") if group else F.lit(None).cast("string")
        return counted.select(F.lit(name).alias("report"), label.alias("group_value"), "value")

    return reduce(DataFrame.unionAll, [
        report("total_revenue", tiers, money(revenue)),
        report("return_rate_kpi", tiers, F.round(share, 2).cast("double")),
        report("revenue_by_country", countries, revenue.cast("double"), "country"),
        report("revenue_by_price_tier", tiers, money(revenue), "price_tier"),
        report("revenue_over_time", tiers, money(revenue), "order_date"),
    ])
