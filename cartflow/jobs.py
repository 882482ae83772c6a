"""Runnable jobs: each takes a Spark session and the folder holding the raw
shop tables, and returns the job's result as a DataFrame.

These are the entry points a scheduler calls.  Each job reads the six raw
sources from ``folder`` (only the ones it needs are scanned, and only the
columns it uses), builds its plan with the library, and returns it lazily;
jobs whose purpose is to store tables write them to the session catalog and
return what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.config import MODEL_AS_OF, REPORT_AS_OF
from cartflow.functions.numbers import exact_mean_double
from cartflow.operators import graph, profiling, sketches, tables
from cartflow.plans import audit, features, history, next_order, pipeline, reports, returns_model, shopping, validate, web
from cartflow.plans.load import NightlyLoad
from cartflow.plans.normalize import (
    flatten_customers,
    normalize_customers,
    normalize_orders,
    normalize_web_events,
    null_missing_tokens,
    unpack_web_fields,
)
from cartflow.sinks import exports
from cartflow.sinks.tables import TableStore
from cartflow.sources.tables import ShopSources, input_version, read_source


def nightly_load(spark: SparkSession, folder: str) -> NightlyLoad:
    """The load of the tables in ``folder`` with the reporting date of the packaged jobs."""
    return NightlyLoad.from_folder(spark, folder, as_of=REPORT_AS_OF)


def _store(spark: SparkSession, folder: str) -> TableStore:
    """The store of output tables, for tables made from the present files of ``folder`` by the present rules."""
    return TableStore(spark, made_from=input_version(spark, folder, nightly_load(spark, folder).cfg))


# -- normalisation and validation -------------------------------------------

def normalize_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order lines with missing-value tokens nulled, text stripped, ids and currency upper-cased."""
    return normalize_orders(read_source(spark, folder, "orders"))


def normalize_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records flattened and cleaned: stripped, ids upper-cased, names and cities title-cased,
    email and country lower-cased."""
    return normalize_customers(read_source(spark, folder, "customers"))


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line's first failed rule in rule order, or null when the line is kept."""
    return nightly_load(spark, folder).orders_tagged.select("line_no", "reject_reason")


def validate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalogue line's reject reason: missing product id, then unknown currency."""
    return nightly_load(spark, folder).products_tagged.select("line_no", "reject_reason")


def validate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer record's reject reason: set only when the id is missing."""
    return nightly_load(spark, folder).customers_tagged.select("line_no", "reject_reason")


def validate_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned return lines with a reject reason when the order id is missing."""
    tagged = nightly_load(spark, folder).returns_tagged
    return tagged.select("return_id", "order_id", "reason", "return_date", "reject_reason")


def validate_web_events(spark: SparkSession, folder: str) -> DataFrame:
    """Unpacked web-event lines with their reject reason: unknown customer, then unknown product."""
    return nightly_load(spark, folder).web_tagged.select(
        "line_no", "session", "customer_id", "event", "product_id", "reject_reason"
    )


def orders_kept_and_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised order lines with their reason and a kept flag; kept and quarantined lines are also
    stored as two tables, ``orders_kept`` and ``orders_quarantine``."""
    kept_lines, quarantine = audit.split_orders(nightly_load(spark, folder).orders_tagged)
    store = _store(spark, folder)
    kept = store.write("orders_kept", kept_lines).withColumn("reject_reason", F.lit(None).cast("string"))
    rejected = store.write("orders_quarantine", quarantine)
    return kept.unionByName(rejected).withColumn("kept", F.col("reject_reason").isNull())


def dedup_orders_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line flagged true when it is the first line of its order id."""
    return audit.first_line_of_each_order(nightly_load(spark, folder).orders)


def find_duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose id appears on several lines, with the count and their position within the id."""
    return audit.find_duplicate_orders(nightly_load(spark, folder).orders)


def reject_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected line of every source with its source, line number and reason; also written to the reject log."""
    load = nightly_load(spark, folder)
    path = f"{TableStore(spark).root}/reject_log"
    run_id = load.cfg.as_of_date().isoformat()
    exports.append_reject_log(load.reject_log, path, run_id)
    return exports.read_reject_log(spark, path, run_id)


def rejects_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per source and reason, with lines in and lines kept per source."""
    load = nightly_load(spark, folder)
    return audit.rejects_by_rule(load.reject_log, load.source_lines())


def rejects_by_order_month(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines per month of their parsed date and reject reason."""
    return audit.rejects_by_order_month(nightly_load(spark, folder).orders_tagged)


def duplicate_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customer and product ids listed on more than one line, with first and last line."""
    load = nightly_load(spark, folder)
    return audit.duplicate_dimension_keys(load.customers, load.products)


def country_spelling_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned country spelling, the canonical country it maps to, and its record count."""
    return audit.country_spelling_map(nightly_load(spark, folder).customers)


def distinct_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order currencies, whether the rate snapshot covers them, and their line counts."""
    load = nightly_load(spark, folder)
    return audit.distinct_currencies(load.orders, load.rates)


def parse_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order-date text with its parsed date and line count."""
    return audit.parse_order_dates(nightly_load(spark, folder).orders)


def parse_date_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order-date text with the strict parse and a lenient format guess, for exploration."""
    return audit.parse_dates_lenient(nightly_load(spark, folder).orders)


def late_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Kept order lines dated before an earlier line of the export, with how many days late."""
    return audit.late_order_lines(nightly_load(spark, folder).kept_orders)


# -- star schema ------------------------------------------------------------

def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Builds and stores the product dimension; returns the stored table."""
    return _store(spark, folder).write("dim_products", nightly_load(spark, folder).dim_products)


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Builds and stores the customer dimension; returns the stored table."""
    return _store(spark, folder).write("dim_customers", nightly_load(spark, folder).dim_customers)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Builds and stores the sales fact; returns the stored table."""
    return _store(spark, folder).write("fact_sales", nightly_load(spark, folder).fact_sales)


def feature_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Builds and stores the per-customer features; returns the stored table."""
    return _store(spark, folder).write("feature_customers", nightly_load(spark, folder).feature_customers)


def _stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table if an earlier job made it from the files now in ``folder``; else it is built and stored first."""
    store = _store(spark, folder)
    return store.read(name) if store.is_current(name) else store.write(name, getattr(nightly_load(spark, folder), name))


# -- dashboard reports (read the stored tables) ------------------------------

def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard KPI over the stored fact: total net revenue, returned orders included."""
    return reports.total_revenue(_stored(spark, folder, "fact_sales"))


def return_rate_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard KPI over the stored fact: percentage of sales rows whose order was returned."""
    return reports.return_rate_kpi(_stored(spark, folder, "fact_sales"))


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard chart over the stored tables: unrounded net revenue per customer country."""
    return reports.revenue_by_country(_stored(spark, folder, "fact_sales"), _stored(spark, folder, "dim_customers"))


def revenue_by_price_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard chart over the stored fact: net revenue per price tier."""
    return reports.revenue_by_price_tier(_stored(spark, folder, "fact_sales"))


def revenue_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard chart over the stored fact: net revenue per order date."""
    return reports.revenue_over_time(_stored(spark, folder, "fact_sales"))


def revenue_by_day_and_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per order date and order currency, which breaks the mixed-currency dashboard total down."""
    return reports.revenue_by_day_and_currency(_stored(spark, folder, "fact_sales"))


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order, months with orders and USD spend of each buying customer, for retention reports."""
    return reports.customer_lifetime_summary(_stored(spark, folder, "fact_sales"))


def returns_by_reason_and_month(spark: SparkSession, folder: str) -> DataFrame:
    """Kept return lines per capitalised reason and month, to watch return causes over time."""
    return reports.returns_by_reason_and_month(validate.kept(nightly_load(spark, folder).returns_tagged))


# -- other sales reports ----------------------------------------------------

def total_revenue_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Total net revenue converted to USD."""
    return reports.total_revenue_usd(_stored(spark, folder, "fact_sales"))


def monthly_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """USD net revenue and sales rows per customer country and calendar month."""
    return reports.monthly_revenue_by_country(_stored(spark, folder, "fact_sales"), _stored(spark, folder, "dim_customers"))


def premium_vs_standard_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers, sales rows, USD spend and returned share for premium and other customers."""
    return reports.premium_vs_standard_revenue(_stored(spark, folder, "fact_sales"), _stored(spark, folder, "dim_customers"))


def revenue_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows and net revenue per order currency, locally and in USD."""
    return reports.revenue_by_currency(_stored(spark, folder, "fact_sales"))


def orders_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows, USD total and USD mean per product category."""
    return reports.orders_by_category(nightly_load(spark, folder).sales_pairs)


def return_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Returned share of sales rows per product category."""
    return reports.return_rate_by_category(nightly_load(spark, folder).sales_pairs)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Net and USD revenue per product category and price tier."""
    return reports.revenue_by_category(nightly_load(spark, folder).sales_pairs)


def return_reasons_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Kept return lines per product category and return reason."""
    load = nightly_load(spark, folder)

    return reports.return_reasons_by_category(validate.kept(load.returns_tagged), load.sales_pairs)


def return_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each cleaned return reason occurs, most frequent first."""
    return profiling.value_counts(nightly_load(spark, folder).returns_tagged, "reason")


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 products with the most USD net revenue."""
    return reports.top_products_by_revenue(_stored(spark, folder, "fact_sales"), k=20)


def order_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order date of the sales fact and the days they span."""
    return reports.order_date_range(_stored(spark, folder, "fact_sales"))


def describe_order_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of the USD sales amounts."""
    return reports.describe_amounts(_stored(spark, folder, "fact_sales"), "amount_usd")


def top_k_orders_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 earliest and the 10 latest sales rows by order date."""
    return reports.top_k_orders_by_date(_stored(spark, folder, "fact_sales"), k=10)


# -- customer features --------------------------------------------------------

def buyers_without_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Buying customers with no kept web activity."""
    return features.buyers_without_sessions(_stored(spark, folder, "feature_customers"))


def customer_recency_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Buying customers and their USD spend per recency segment."""
    return features.customer_recency_segments(_stored(spark, folder, "feature_customers"))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of buying customers with two or more sales rows."""
    return features.repeat_purchase_rate(_stored(spark, folder, "feature_customers"))


def return_rate_percent_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each buying customer's returned share written as percentage text."""
    return features.return_rate_percent_text(_stored(spark, folder, "fact_sales"), REPORT_AS_OF)


def top_customers_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 customers with the highest USD spend."""
    return features.top_customers_by_spend(_stored(spark, folder, "feature_customers"), k=20)


# -- web sessions ---------------------------------------------------------------

def session_funnel_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer session: lines and whether it carted, purchased, or carted without purchase."""
    return web.session_funnel_flags(nightly_load(spark, folder).kept_web)


def session_event_set(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer session: the sorted set of event types, with cart and removal flags."""
    return web.session_event_set(nightly_load(spark, folder).kept_web)


def customer_event_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: every event type in log order."""
    return web.customer_event_list(nightly_load(spark, folder).kept_web)


def cart_abandonment_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: cart sessions and abandonment under both definitions, with both rates."""
    return web.cart_abandonment_by_customer(nightly_load(spark, folder).kept_web)


def shared_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions used by two or more customers."""
    return web.shared_sessions(nightly_load(spark, folder).kept_web)


def conversion_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: sessions, and those that viewed, carted and purchased."""
    return web.conversion_funnel_daily(nightly_load(spark, folder).kept_web)


def daily_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: distinct customers, lines and sessions on the web site."""
    return web.daily_active_customers(nightly_load(spark, folder).kept_web)


def product_event_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: views, carts, removals, purchases and sessions."""
    return web.product_event_funnel(nightly_load(spark, folder).kept_web)


def visitors_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Customers active on the site without a sales row: sessions, lines and cart sessions."""
    load = nightly_load(spark, folder)
    return audit.visitors_without_orders(load.customer_sessions, load.fact_sales)


def products_seen_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the five others that most often occur with it in a shopping session."""
    return shopping.products_seen_together(nightly_load(spark, folder).kept_web, k=5)


def cart_reminders(spark: SparkSession, folder: str) -> DataFrame:
    """Products that customers put in the cart but neither bought nor removed within a day."""
    return shopping.cart_reminders(nightly_load(spark, folder).kept_web)


def attribute_orders_to_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept order line with the customer's last session before it, and whether the product was seen there."""
    load = nightly_load(spark, folder)
    return shopping.orders_with_sessions(load.kept_orders, load.kept_web)


# -- customers over time ---------------------------------------------------------

def feature_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The customer features as they stood at each past month end, to train models on what was known then."""
    load = nightly_load(spark, folder)
    return history.features_by_month(_stored(spark, folder, "fact_sales"), load.returns_tagged, load.kept_web)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """For the customers who first ordered in a month, how many order again in each later month."""
    return history.cohort_retention(_stored(spark, folder, "fact_sales"))


def next_order_model(spark: SparkSession, folder: str) -> DataFrame:
    """Which customers order again within 90 days: trains and stores the model, and scores a date whose outcome is known."""
    load = nightly_load(spark, folder)
    fact = _stored(spark, folder, "fact_sales")
    return next_order.next_orders(fact, load.returns_tagged, load.kept_web, _store(spark, folder), MODEL_AS_OF)


# -- general table operations on the raw and cleaned sources -------------------

def filter_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records whose cleaned name starts with 'Ka'."""
    return tables.filter_prefix(normalize_customers(read_source(spark, folder, "customers")), "name", "Ka")


def filter_not_in_list(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose cleaned currency is neither USD nor EUR, lines without currency included."""
    return tables.filter_not_in(normalize_orders(read_source(spark, folder, "orders")), "currency", ["USD", "EUR"])


def row_at(spark: SparkSession, folder: str) -> DataFrame:
    """The order line at position 100 of the export."""
    return tables.row_at(read_source(spark, folder, "orders"), 100, order_by="line_no")


def delete_where(spark: SparkSession, folder: str) -> DataFrame:
    """Web-event lines other than searches, lines without an event type kept."""
    logged = unpack_web_fields(read_source(spark, folder, "web_events"))
    logged = logged.withColumn("event", F.lower("event"))
    return tables.delete_where(logged, F.col("event") == "search")


def drop_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned order lines without any missing value."""
    return tables.drop_nulls(normalize_orders(read_source(spark, folder, "orders")))


def fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned return lines with missing reasons and dates filled with defaults."""
    returns = nightly_load(spark, folder).returns_tagged.drop("reject_reason")
    return tables.fill_nulls(returns, {"reason": "Unknown", "return_date": "1970-01-01"})


def cast_column(spark: SparkSession, folder: str) -> DataFrame:
    """Order quantities as whole numbers; fails naming the column if any value is not one."""
    orders = normalize_orders(read_source(spark, folder, "orders"))
    return tables.cast_whole_number(orders.select("line_no", "quantity"), "quantity")


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five lines of the web-event log."""
    return tables.head_rows(read_source(spark, folder, "web_events"), 5, order_by="line_no")


def tail_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The last five lines of the web-event log, in log order."""
    return tables.tail_rows(read_source(spark, folder, "web_events"), 5, order_by="line_no")


def sort_products_by_price(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows ranked from the most to the least expensive in USD."""
    return audit.sort_products_by_price(nightly_load(spark, folder).dim_products)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the raw orders export."""
    raw = read_source(spark, folder, "orders")

    return profiling.null_profile(null_missing_tokens(raw))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:

    """Row count and each column's type and non-null count of the flattened customer export."""
    return profiling.table_profile(flatten_customers(read_source(spark, folder, "customers")))


def web_events_unpacked(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised web-event lines (fields unpacked, case rules applied)."""
    return normalize_web_events(read_source(spark, folder, "web_events"))


# -- the whole load, storage and exports ----------------------------------------

SAMPLE_SQL = """
SELECT f.price_tier, c.is_premium, COUNT(*) AS orders, ROUND(SUM(f.amount_usd), 2) AS amount_usd
FROM fact_sales f JOIN dim_customers c ON f.customer_id = c.customer_id
GROUP BY f.price_tier, c.is_premium
"""


def extract_sources(spark: SparkSession, folder: str) -> DataFrame:

    """Records read and columns per raw source."""
    return pipeline.extract_sources(ShopSources.from_folder(spark, folder))


def etl_run(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly load: stores the four tables, appends this run's reject log, reports rows written."""

    store = _store(spark, folder)
    return pipeline.run_load(nightly_load(spark, folder), store, f"{store.root}/reject_log")


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:

    """Stores the four output tables and reports the rows read back from each."""
    return pipeline.load_star_schema(nightly_load(spark, folder), _store(spark, folder))


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the product dimension as CSV (header, no index) and returns it as read back."""

    store = _store(spark, folder)
    dim = nightly_load(spark, folder).dim_products.drop("line_no")
    path = f"{store.root}/exports/dim_products_csv"
    exports.write_csv(dim, path)
    return exports.read_csv(spark, path, dim.schema)


def sql_over_tables(spark: SparkSession, folder: str, sql: str = SAMPLE_SQL) -> DataFrame:
    """Runs ``sql`` over the stored output tables, visible by their names; stores them first if ``folder`` has none."""

    store = _store(spark, folder)
    if not all(store.is_current(name) for name in pipeline.STAR_TABLES):
        pipeline.store_star_schema(nightly_load(spark, folder), store)
    return pipeline.run_sql(spark, store, sql)


def export_to_database(spark: SparkSession, folder: str, url: str, properties: dict | None = None) -> DataFrame:
    """Replaces the four output tables in the JDBC database at ``url`` and reports the rows read back."""

    stored = pipeline.store_star_schema(nightly_load(spark, folder), _store(spark, folder))
    exports.write_jdbc(stored, url, properties)
    return exports.read_jdbc_counts(spark, list(pipeline.STAR_TABLES), url, properties)


# -- graphs, sketches and models ------------------------------------------------

def shared_session_customer_groups(spark: SparkSession, folder: str) -> DataFrame:

    """Customers linked through shared sessions, directly or through others, with group id and size."""
    return graph.shared_session_customer_groups(nightly_load(spark, folder).kept_web)


def approx_sessions_per_customer(spark: SparkSession, folder: str) -> DataFrame:

    """Approximate distinct sessions per customer from a mergeable sketch (exact for small counts)."""
    kept = nightly_load(spark, folder).kept_web
    return sketches.approx_distinct_per_group(kept, ["customer_id"], "session", "sessions_estimate")


def approx_daily_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:

    """Approximate distinct customers and exact lines per day on the web site."""
    days = web.with_day(nightly_load(spark, folder).kept_web)
    return days.groupBy("day").agg(
        sketches.approx_distinct(F.col("customer_id")).alias("customers_estimate"), F.count(F.lit(1)).alias("events")
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:

    """Sales rows and approximate USD amount quantiles per order currency."""
    fact = _stored(spark, folder, "fact_sales")
    return sketches.approx_quantiles(fact, ["currency"], "amount_usd", {"q50": 0.5, "q90": 0.9, "q99": 0.99})


def approx_top_viewed_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:

    """The 10 most viewed products with their view counts."""
    views = nightly_load(spark, folder).kept_web.where(F.col("event") == "view")
    return sketches.top_counts(views, "product_id", k, "views_estimate")


def return_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fits the returns model on all kept sales and scores every sales row."""

    load = nightly_load(spark, folder)
    feats = returns_model.return_features(load.sales_pairs, load.dim_customers)
    model = returns_model.fit_return_model(feats)
    return returns_model.score_returns(model, feats)


# -- general operators applied to the shop tables -----------------------------

def event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each cleaned event type occurs in the web log, most frequent first."""
    return profiling.value_counts(normalize_web_events(read_source(spark, folder, "web_events")), "event")


def product_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct cleaned product categories of the catalogue (missing included)."""
    return profiling.distinct_values(nightly_load(spark, folder).products, "category")


def latest_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """The latest order date among kept sales lines."""
    kept = nightly_load(spark, folder).kept_orders.select(F.col("_order_date").alias("order_date"))
    return profiling.column_max(kept, "order_date")


def repeated_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer record whose cleaned id appears on more than one record, with the count."""
    customers = nightly_load(spark, folder).customers.where(F.col("customer_id").isNotNull())
    return profiling.find_duplicates(customers, ["customer_id"])


def amount_stats_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Per order currency of the sales fact: sum, mean, count, min and max of the USD amount."""

    fact = _stored(spark, folder, "fact_sales")
    agg = profiling.group_aggregate(fact, ["currency"], {"amount_usd": "sum"})
    more = fact.groupBy("currency").agg(
        exact_mean_double("amount_usd").alias("amount_usd_mean"),
        F.count("amount_usd").alias("amount_usd_count"),
        F.min("amount_usd").alias("amount_usd_min"),
        F.max("amount_usd").alias("amount_usd_max"),
    )
    return agg.join(more, "currency")
