"""Data-quality audits of the load: duplicates, reject summaries, mappings and parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartflow.functions.dates import parse_date_lenient, parse_order_date
from cartflow.functions.lookup import canonical_country
from cartflow.operators.ordering import global_row_number, prior_running_max, row_number_within
from cartflow.plans.validate import first_line_flag


def first_line_of_each_order(orders: DataFrame) -> DataFrame:
    """Every normalised order line with ``is_first``: the earliest line of its order id (nulls are one id)."""
    return first_line_flag(orders.select("line_no", "order_id")).select("line_no", "order_id", "is_first")


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Lines whose non-null order id occurs on two or more lines, with the count and 1-based position.

    Lines are counted and numbered without a per-id window, so an id repeated
    on a large share of the lines is spread over many tasks.
    """
    ids = orders.where(F.col("order_id").isNotNull()).select("order_id", "line_no")
    numbered = row_number_within(ids, "order_id", "line_no", "position", "occurrences")
    return numbered.where(F.col("occurrences") > 1).select("order_id", "line_no", "occurrences", "position").orderBy("order_id", "line_no")


def split_orders(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept lines, quarantined lines with their reason) of tagged orders, as normalised text."""
    cols = ["line_no", "order_id", "customer_id", "product_id", "quantity", "amount", "currency", "order_date"]
    kept = tagged.where(F.col("reject_reason").isNull()).select(*cols)
    quarantine = tagged.where(F.col("reject_reason").isNotNull()).select(*cols, "reject_reason")
    return kept, quarantine


def rejects_by_rule(reject_log: DataFrame, source_lines: DataFrame) -> DataFrame:
    """Per source and reason: rejected lines, with the source's input lines and kept lines repeated."""
    by_reason = reject_log.groupBy("table_name", "reject_reason").agg(F.count(F.lit(1)).alias("rejected"))
    w = Window.partitionBy("table_name")
    with_total = by_reason.withColumn("_all_rejected", F.sum("rejected").over(w))
    joined = with_total.join(source_lines, "table_name", "inner")
    return joined.select(
        "table_name", "reject_reason", "rejected", "lines_in", (F.col("lines_in") - F.col("_all_rejected")).alias("kept")
    )


def reject_history(spark: SparkSession, log_path: str) -> DataFrame:
    """Per night, source and reason of a stored reject log: its rejects, and how many more than in the run before.

    The log holds one folder per run, named by its date (see
    ``append_reject_log``).  In the first run every reject is new.
    """
    log = spark.read.schema("run_id date, table_name string, reject_reason string").json(log_path)
    rejects = log.groupBy(F.col("run_id").alias("run_date"), "table_name", "reject_reason").agg(
        F.count(F.lit(1)).alias("rejected")
    )
    # One row per run is all that is ordered here.
    before = F.lag("run_date").over(Window.orderBy("run_date"))
    runs = rejects.select("run_date").distinct().select("run_date", before.alias("_run_before"))
    earlier = rejects.select(F.col("run_date").alias("_run_before"), "table_name", "reject_reason",
                             F.col("rejected").alias("_rejected_before"))
    joined = rejects.join(runs, "run_date").join(earlier, ["_run_before", "table_name", "reject_reason"], "left")
    new = F.col("rejected") - F.coalesce("_rejected_before", F.lit(0))
    return joined.select("run_date", "table_name", "reject_reason", "rejected", new.alias("new_rejects"))


def rejects_by_order_month(tagged_orders: DataFrame) -> DataFrame:
    """Lines per (month of the parsed order date, reject reason); null month for unparsable dates."""
    return (
        tagged_orders.withColumn("month", F.trunc(F.col("_order_date"), "month"))
        .groupBy("month", "reject_reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def duplicate_dimension_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer and product ids listed on two or more lines, with their first and last line."""

    def dups(df: DataFrame, key: str, table: str) -> DataFrame:
        return (
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key_value"))
            .agg(
                F.count(F.lit(1)).alias("lines"),
                F.min("line_no").alias("first_line_no"),
                F.max("line_no").alias("last_line_no"),
            )
            .where(F.col("lines") >= 2)
            .select(F.lit(table).alias("table_name"), "key_value", "lines", "first_line_no", "last_line_no")
        )

    return dups(customers, "customer_id", "customers").unionByName(dups(products, "product_id", "products"))


def country_spelling_map(customers: DataFrame) -> DataFrame:
    """Each stripped, lower-cased country spelling (null included), its canonical country and line count."""
    return (
        customers.groupBy(F.col("country").alias("country_raw"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .select("country_raw", canonical_country(F.col("country_raw")).alias("canonical"), "customers")
    )


def distinct_currencies(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Distinct non-null order currencies, whether each has a rate, and their line counts."""
    per = orders.where(F.col("currency").isNotNull()).groupBy("currency").agg(F.count(F.lit(1)).alias("lines"))
    r = F.broadcast(rates.select(F.col("currency").alias("_rc")))
    joined = per.join(r, per["currency"] == r["_rc"], "left")
    return joined.select("currency", F.col("_rc").isNotNull().alias("has_rate"), "lines")


def parse_order_dates(orders: DataFrame) -> DataFrame:
    """Each distinct non-null order-date text, its parsed date, and its line count."""
    per = orders.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(F.count(F.lit(1)).alias("lines"))
    return per.select("order_date", parse_order_date("order_date").alias("order_date_parsed"), "lines")


def parse_dates_lenient(orders: DataFrame) -> DataFrame:
    """Exploration of odd order dates: each distinct text, the strict parse, a lenient guess, and line count."""
    per = orders.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(F.count(F.lit(1)).alias("lines"))
    return per.select(
        "order_date",
        parse_order_date("order_date").alias("strict_date"),
        parse_date_lenient(F.col("order_date")).alias("lenient_date"),
        "lines",
    )


def late_order_lines(kept_orders: DataFrame) -> DataFrame:
    """Kept lines dated before the latest date of all earlier kept lines, with how many days late."""
    df = kept_orders.select("line_no", "order_id", F.col("_order_date").alias("order_date"))
    with_prior = prior_running_max(df, "order_date", "line_no", "_prior_max")
    late = with_prior.where(F.col("order_date") < F.col("_prior_max"))
    return late.select("line_no", "order_id", "order_date", F.date_diff("_prior_max", "order_date").alias("days_late"))


def visitors_without_orders(customer_sessions: DataFrame, fact: DataFrame) -> DataFrame:
    """Customers with kept web lines and no sales row: sessions, lines and sessions with a cart."""
    buyers = fact.select(F.col("customer_id").alias("_buyer")).distinct()
    cs = customer_sessions.join(buyers, customer_sessions["customer_id"] == buyers["_buyer"], "left_anti")
    return cs.select(
        "customer_id",
        F.col("sessions_count").alias("sessions"),
        F.col("events").alias("events"),
        F.col("sessions_with_cart").alias("carted"),
    )


def sort_products_by_price(dim_products: DataFrame) -> DataFrame:
    """Product rows ranked from the most to the least expensive in USD (nulls last, ties by line)."""
    order = [F.desc_nulls_last("unit_price_usd"), F.asc("line_no")]
    ranked = global_row_number(dim_products.select("line_no", "product_id", "unit_price_usd"), order, "_pos")
    return ranked.select((F.col("_pos") + 1).alias("rank"), "line_no", "product_id", "unit_price_usd").orderBy("rank")
