"""One nightly load: the raw sources and every frame derived from them.

``NightlyLoad`` wires the plans together.  Each derived frame is built once
per load object and reused, so a job that needs the fact table twice (for
example a self-consistent report) shares one plan and Spark can reuse its
exchanges.  Tagging orders or web events first looks up their unknown ids;
everything else is computed when an action runs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.config import DEFAULT_CONFIG, ShopConfig
from cartflow.plans import features, normalize, star, validate, web
from cartflow.sources.tables import ShopSources


class NightlyLoad:
    """Derived frames of one load of the six shop sources."""

    def __init__(self, sources: ShopSources, cfg: ShopConfig = DEFAULT_CONFIG, as_of: dt.date | str | None = None):
        self.sources = sources
        self.cfg = cfg.with_as_of(as_of) if as_of is not None else cfg

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, cfg: ShopConfig = DEFAULT_CONFIG,
                    as_of: dt.date | str | None = None) -> "NightlyLoad":
        return cls(ShopSources.from_folder(spark, folder), cfg, as_of)

    # -- normalised sources -------------------------------------------------
    @cached_property
    def orders(self) -> DataFrame:
        return normalize.normalize_orders(self.sources.orders, self.cfg)

    @cached_property
    def products(self) -> DataFrame:
        return normalize.normalize_products(self.sources.products, self.cfg)

    @cached_property
    def customers(self) -> DataFrame:
        return normalize.normalize_customers(self.sources.customers, self.cfg)

    @cached_property
    def returns(self) -> DataFrame:
        return normalize.normalize_returns(self.sources.returns, self.cfg)

    @cached_property
    def web_events(self) -> DataFrame:
        return normalize.normalize_web_events(self.sources.web_events, self.cfg)

    @cached_property
    def rates(self) -> DataFrame:
        return validate.rates_table(self.sources.exchange_rates)

    # -- tagged sources -----------------------------------------------------
    @cached_property
    def products_tagged(self) -> DataFrame:
        return validate.tag_products(self.products, self.rates, self.cfg)

    @cached_property
    def kept_products(self) -> DataFrame:
        return validate.kept(self.products_tagged)

    @cached_property
    def customers_tagged(self) -> DataFrame:
        return validate.tag_customers(self.customers, self.cfg)

    @cached_property
    def returns_tagged(self) -> DataFrame:
        return validate.tag_returns(self.returns, self.cfg)

    @cached_property
    def orders_tagged(self) -> DataFrame:
        return validate.tag_orders(self.orders, self.customers, self.kept_products, self.rates, self.cfg,
                                   returns=self.returns_tagged)

    @cached_property
    def kept_orders(self) -> DataFrame:
        return validate.kept(self.orders_tagged)

    @cached_property
    def web_tagged(self) -> DataFrame:
        return validate.tag_web_events(self.web_events, self.customers, self.kept_products)

    @cached_property
    def kept_web(self) -> DataFrame:
        return validate.kept(self.web_tagged)

    # -- star schema and features ------------------------------------------
    @cached_property
    def dim_products(self) -> DataFrame:
        return star.dim_products(self.kept_products, self.cfg)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return star.dim_customers(validate.kept(self.customers_tagged), self.cfg)

    @cached_property
    def sales_pairs(self) -> DataFrame:
        return star.sales_pairs(self.kept_orders, self.dim_products, self.returns_tagged, self.cfg)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return star.fact_sales(self.sales_pairs)

    @cached_property
    def customer_sessions(self) -> DataFrame:
        return web.customer_sessions(self.kept_web)

    @cached_property
    def feature_customers(self) -> DataFrame:
        return features.feature_customers(self.fact_sales, self.customer_sessions, self.cfg.as_of_date())

    @cached_property
    def reject_log(self) -> DataFrame:
        """Every rejected line of every source: (table_name, line_no, reject_reason)."""
        parts = [
            ("orders", self.orders_tagged, F.col("line_no")),
            ("customers", self.customers_tagged, F.col("line_no")),
            ("products", self.products_tagged, F.col("line_no")),
            ("returns", self.returns_tagged, F.lit(None).cast("bigint")),
            ("web_events", self.web_tagged, F.col("line_no")),
        ]
        frames = [
            validate.rejected(df).select(F.lit(name).alias("table_name"), line.alias("line_no"), "reject_reason")
            for name, df, line in parts
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def source_lines(self) -> DataFrame:
        """Input line count per source table name, for audits: (table_name, lines_in)."""
        parts = [
            ("orders", self.sources.orders),
            ("customers", self.sources.customers),
            ("products", self.sources.products),
            ("returns", self.sources.returns),
            ("web_events", self.sources.web_events),
        ]
        frames = [df.groupBy().agg(F.count(F.lit(1)).alias("lines_in")).select(F.lit(n).alias("table_name"), "lines_in")
                  for n, df in parts]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
