"""Validation: tag every line with the first rule it fails, then split once.

The rules run in a fixed order and a line is rejected for its first failure.
Instead of shrinking the table rule by rule, each line gets all the facts the
rules need (first line of its order id, known customer, known product, rate)
through joins against small, distinct key sets, and one ``when`` chain picks
the reason.  Kept and rejected lines are then two filters of the same tagged
frame.  This gives the same rows as applying the rules one after another,
because deduplication comes first and every later rule depends only on the
line itself and the dimensions.

Joins against distinct key sets never add rows.  Customer and product checks
do not shuffle the lines: the distinct ids of the lines are compared with the
known ids first (a hot id is one row after map-side pre-aggregation).  That
leaves the set of unknown ids, which is computed and counted when lines are
tagged, and sent to all lines unless it is very large.  The first-line
lookup is a pre-aggregated ``min`` per order id; the returned flag and the
earlier-batch flag are joined to that per-id table, and the lines meet it
once, on the line number, which no two ids share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow import config as C
from cartflow.config import DEFAULT_CONFIG, ShopConfig
from cartflow.functions.dates import parse_order_date
from cartflow.functions.numbers import is_negative_whole, is_whole_number, to_number, to_whole


def rates_table(exchange_rates: DataFrame) -> DataFrame:
    """One row per currency with a non-null rate: (currency, rate).

    The snapshot is one row whose map holds each currency code once (map keys
    are unique), so the result is bounded by the number of currencies and
    safe to broadcast.
    """
    return exchange_rates.select(F.explode("rates").alias("currency", "rate")).where(F.col("rate").isNotNull())


def missing_reason(columns: tuple[str, ...]) -> tuple[Column, Column]:
    """(any of ``columns`` is null, the reject reason naming the null ones in order)."""
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    names = F.concat_ws(" , ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return any_null, F.concat(F.lit(C.MISSING_PREFIX), names)


def _with_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    r = F.broadcast(rates.select(F.col("currency").alias("_rate_currency"), F.col("rate").alias("_rate")))
    return df.join(r, df["currency"] == r["_rate_currency"], "left").drop("_rate_currency")


# Up to this many unknown ids are sent to all tasks (about 100 MB); the lines are dealt by id to meet more.
BROADCAST_IDS = 1_000_000


def unknown_keys(lines: DataFrame, known: DataFrame, key: str, alias: str) -> DataFrame:
    """Distinct non-null values of ``key`` in ``lines`` that no row of ``known`` carries: (``alias``).

    Both sides are reduced to distinct ids in the tasks that read them, so an
    id used by a large share of the lines is a single row here.  The ids are
    checkpointed: only their number tells how the lines should meet them.
    """
    used = lines.select(F.col(key).alias(alias), F.lit(False).alias("_known"))
    listed = known.select(F.col(key).alias(alias), F.lit(True).alias("_known"))
    ids = used.unionByName(listed).groupBy(alias).agg(F.bool_or("_known").alias("_known"))
    # Nulls go after the checkpoint: a filter before it would be moved to the lines and read each id twice.
    unknown = ids.where(~F.col("_known")).select(alias).checkpoint(eager=True).where(F.col(alias).isNotNull())
    return F.broadcast(unknown) if unknown.count() <= BROADCAST_IDS else unknown


def tag_products(products: DataFrame, rates: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Normalised catalogue lines with ``_rate`` and ``reject_reason`` (missing id, then unknown currency)."""
    df = _with_rate(products, rates)
    null_any, null_reason = missing_reason(cfg.required_columns["products"])
    reason = F.when(null_any, null_reason).when(F.col("_rate").isNull(), F.lit(C.BAD_CURRENCY))
    return df.withColumn("reject_reason", reason)


def tag_customers(customers: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Normalised customers with ``reject_reason`` set when the id is missing."""
    null_any, null_reason = missing_reason(cfg.required_columns["customers"])
    return customers.withColumn("reject_reason", F.when(null_any, null_reason))


def tag_returns(returns: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Normalised return lines with ``reject_reason`` set when the order id is missing."""
    null_any, null_reason = missing_reason(cfg.required_columns["returns"])
    return returns.withColumn("reject_reason", F.when(null_any, null_reason))


def first_line_flag(orders: DataFrame, key: str = "order_id", seen: DataFrame | None = None,
                    returned: DataFrame | None = None) -> DataFrame:
    """Add ``is_first``: true on the earliest line (by ``line_no``) of each key; null keys form one group.

    One table with a row per key (null included) carries everything the
    lines need to know about their key: the first line number (a grouped
    ``min`` with map-side partial aggregation), whether an
    earlier batch already met the key (``seen``, null allowed), and whether a
    return names it (``returned``, which adds ``_returned``).  Those extra
    facts are joined key to key, so no join there meets a hot key twice.
    The lines then meet the per-key table once, on the number of the key's
    first line: a key holding a large share of the lines (such as the null
    id) is spread over all tasks.  ``_returned`` is therefore set on first
    lines only; no other line can be kept.
    """
    stats = orders.groupBy(F.col(key).alias("_key")).agg(F.min("line_no").alias("_first_line"))
    if seen is not None:
        earlier = seen.select(F.col(key).alias("_seen_key")).distinct().withColumn("_seen", F.lit(True))
        stats = stats.join(earlier, stats["_key"].eqNullSafe(earlier["_seen_key"]), "left").drop("_seen_key")
    if returned is not None:
        ret = (returned.where(F.col(key).isNotNull()).select(F.col(key).alias("_returned_key")).distinct()
               .withColumn("_ret", F.lit(True)))
        stats = stats.join(ret, stats["_key"] == ret["_returned_key"], "left").drop("_returned_key")
    met = (orders["line_no"] == stats["_first_line"]) & orders[key].eqNullSafe(stats["_key"])
    joined = orders.join(stats, met, "left")
    is_first = F.col("_first_line").isNotNull()
    if seen is not None:
        is_first = is_first & F.col("_seen").isNull()
    extra = [F.col("_ret").isNotNull().alias("_returned")] if returned is not None else []
    return joined.select(*orders.columns, is_first.alias("is_first"), *extra)


def tag_orders(
    orders: DataFrame,
    customers: DataFrame,
    kept_products: DataFrame,
    rates: DataFrame,
    cfg: ShopConfig = DEFAULT_CONFIG,
    seen_ids: DataFrame | None = None,
    returns: DataFrame | None = None,
) -> DataFrame:
    """Normalised order lines with typed helper columns and ``reject_reason``.

    ``customers`` are normalised customer records and ``kept_products`` the
    catalogue lines that passed their own rules.  Text is parsed once per
    line, right after normalisation and before any shuffle.  Helper columns: ``_quantity``
    (bigint), ``_amount`` (double), ``_order_date`` (date), ``_rate`` (double).
    ``seen_ids`` holds order ids of earlier lines processed before these
    (incremental and streaming loads); a line repeating one is a duplicate.
    ``returns`` (normalised return lines), when given, adds ``_returned``.
    """
    qty = F.col("quantity")
    typed = orders.select(
        "*",
        to_number("amount").alias("_amount"),
        parse_order_date("order_date").alias("_order_date"),
        to_whole(qty).alias("_quantity"),
        (qty.isNotNull() & ~is_whole_number(qty)).alias("_bad_quantity"),
        (qty.isNotNull() & is_negative_whole(qty)).alias("_negative_quantity"),
    )
    df = first_line_flag(typed, seen=seen_ids, returned=returns)
    bad_cust = unknown_keys(orders, customers, "customer_id", "_unknown_customer")
    bad_prod = unknown_keys(orders, kept_products, "product_id", "_unknown_product")
    rate = F.broadcast(rates.select(F.col("currency").alias("_rate_currency"), F.col("rate").alias("_rate")))
    df = (
        df.join(bad_cust, df["customer_id"] == bad_cust["_unknown_customer"], "left")
        .join(rate, df["currency"] == rate["_rate_currency"], "left")
        .join(bad_prod, df["product_id"] == bad_prod["_unknown_product"], "left")
    )
    known_customer = F.col("customer_id").isNotNull() & F.col("_unknown_customer").isNull()
    known_product = F.col("product_id").isNotNull() & F.col("_unknown_product").isNull()
    null_any, null_reason = missing_reason(cfg.required_columns["orders"])
    amount = F.col("_amount")
    reason = (
        F.when(~F.col("is_first"), F.lit(C.DUPLICATE_ORDER))
        .when(null_any, null_reason)
        .when(~known_customer, F.lit(C.UNKNOWN_CUSTOMER))
        .when(F.col("_bad_quantity"), F.lit(C.BAD_QUANTITY))
        .when(F.col("_negative_quantity"), F.lit(C.NEGATIVE_QUANTITY))
        .when(amount.isNull() | (amount < 0), F.lit(C.BAD_AMOUNT))
        .when(F.col("_order_date").isNull(), F.lit(C.BAD_DATE))
        .when(F.col("_rate").isNull(), F.lit(C.BAD_CURRENCY))
        .when(~known_product, F.lit(C.UNKNOWN_PRODUCT))
    )
    return df.select(
        *orders.columns,
        *(["_returned"] if returns is not None else []),
        "_rate",
        "_amount",
        "_order_date",
        reason.alias("reject_reason"),
        "_quantity",
    )


def tag_web_events(
    web_events: DataFrame,
    customers: DataFrame,
    kept_products: DataFrame,
) -> DataFrame:
    """Normalised web-event lines with ``reject_reason``: unknown customer, then unknown product.

    The lines meet only the sets of unknown customer and product ids (see ``unknown_keys``).
    """
    bad_cust = unknown_keys(web_events, customers, "customer_id", "_unknown_customer")
    bad_prod = unknown_keys(web_events, kept_products, "product_id", "_unknown_product")
    df = web_events.join(bad_cust, web_events["customer_id"] == bad_cust["_unknown_customer"], "left")
    df = df.join(bad_prod, df["product_id"] == bad_prod["_unknown_product"], "left")
    known_customer = F.col("customer_id").isNotNull() & F.col("_unknown_customer").isNull()
    known_product = F.col("product_id").isNotNull() & F.col("_unknown_product").isNull()
    reason = F.when(~known_customer, F.lit(C.UNKNOWN_CUSTOMER)).when(~known_product, F.lit(C.UNKNOWN_PRODUCT))
    return df.select(*web_events.columns, reason.alias("reject_reason"))


def kept(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reject_reason").isNull())


def rejected(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reject_reason").isNotNull())
