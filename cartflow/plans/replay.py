"""Orders that were rejected for want of an exchange rate, and their way back into the sales.

Sales, products and rejected order lines are stored as one version.  When a rate arrives, only the
catalogue and the rejected lines are judged again; a new version then adds the sales that now pass
and keeps the rest in quarantine.  As both change in one step, a stop between them can neither lose
nor double a line, and a second run finds nothing left to add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow import config as C
from cartflow.plans import star, validate
from cartflow.plans.load import NightlyLoad
from cartflow.sinks.versions import VersionedTables

ORDER_COLUMNS = ("line_no", "order_id", "customer_id", "product_id", "quantity", "amount", "currency", "order_date")


def with_rate(exchange_rates: DataFrame, currency: str, rate: float) -> DataFrame:
    """The rate snapshot with ``rate`` for ``currency``, unless it has one already."""
    others = F.map_filter("rates", lambda name, _: name != currency)
    known = F.try_element_at("rates", F.lit(currency))
    return exchange_rates.withColumn("rates", F.map_concat(others, F.create_map(F.lit(currency), F.coalesce(known, F.lit(rate)))))


def store_sales_and_quarantine(load: NightlyLoad, store: VersionedTables, name: str) -> None:
    """First load: the sales fact, the product dimension, and the rejected order lines with their reason."""
    with store.new_version(name) as new:
        new.write("dim_products", load.dim_products)
        new.write("fact_sales", load.fact_sales.withColumn("replayed", F.lit(False)))
        new.write("orders_quarantine", validate.rejected(load.orders_tagged).select(*ORDER_COLUMNS, "reject_reason"))


def replay_rejected_orders(load: NightlyLoad, store: VersionedTables, name: str) -> DataFrame:
    """Judge the rejected lines again by ``load``, whose sources hold the new rates, and return the sales fact afterwards.

    ``replayed`` marks sales from lines that had been rejected.  A product accepted only now brings back its
    orders; where its id was in the catalogue before, the sales stored for that id are repeated for the
    new line, as a first load with these rates would have done.
    """
    fact, known, quarantine = (store.read(t) for t in ("fact_sales", "dim_products", "orders_quarantine"))
    # A repeated order id stays rejected, so all other lines are still the first of theirs.
    repeats = F.col("reject_reason") == C.DUPLICATE_ORDER
    judged = validate.tag_orders(
        quarantine.where(~repeats).select(*ORDER_COLUMNS), load.customers, load.kept_products, load.rates, load.cfg, returns=load.returns_tagged
    )
    with store.new_version(name) as new:
        products = new.write("dim_products", load.dim_products)
        checked = new.write("judged_again", judged)
        accepted = star.fact_sales(star.sales_pairs(validate.kept(checked), products, cfg=load.cfg))
        new.add("fact_sales", accepted.withColumn("replayed", F.lit(True)))

        added = products.join(known.select("line_no"), "line_no", "left_anti").select("product_id", F.col("price_tier").alias("tier"))
        again = fact.join(added.select("product_id").distinct(), "product_id", "left_semi").dropDuplicates(["line_no"])
        new.add("fact_sales", again.join(added, "product_id").withColumn("price_tier", F.col("tier")))

        still = validate.rejected(checked).select(*ORDER_COLUMNS, "reject_reason")
        new.write("orders_quarantine", quarantine.where(repeats).unionByName(still))
        new.drop("judged_again")
    return store.read("fact_sales")
