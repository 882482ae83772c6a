"""Normalisation of the raw sources.

Every source goes through the same steps before any rule looks at it:
missing-value tokens of delimited exports become null, every text value is
stripped of Unicode white space, and each configured column gets its case
rule.  Nothing is parsed, dropped or deduplicated here, so each function is
one narrow ``select`` that Spark fuses into the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.config import DEFAULT_CONFIG, ShopConfig
from cartflow.functions.text import case_rule, kv_value, null_tokens, strip_ws


def _case(name: str, c: Column, cfg: ShopConfig) -> Column:
    return case_rule(name, c, cfg.upper_columns, cfg.title_columns, cfg.lower_columns, cfg.capitalize_columns)


def normalize_text_columns(df: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG, tokens: bool = True) -> DataFrame:
    """Null missing tokens (when ``tokens``), strip, then apply the case rule to every string column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            c = F.col(f.name)
            if tokens:
                c = null_tokens(c, cfg.missing_tokens)
            cols.append(_case(f.name, strip_ws(c), cfg).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def null_missing_tokens(df: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Null every string value equal to a missing-value token; nothing else changes."""
    return df.select(
        *[
            null_tokens(f.name, cfg.missing_tokens).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def normalize_orders(orders: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean raw order lines without dropping any: tokens null, stripped, ids and currency upper-cased."""
    return normalize_text_columns(orders, cfg, tokens=True)


def normalize_products(products: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean catalogue lines: tokens null, stripped, id and currency upper-cased, name and category title-cased."""
    return normalize_text_columns(products, cfg, tokens=True)


def normalize_returns(returns: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean return lines: tokens null, stripped, ids upper-cased, reason capitalised."""
    return normalize_text_columns(returns, cfg, tokens=True)


def flatten_customers(customers: DataFrame) -> DataFrame:
    """Lift the nested ``address`` struct into ``city`` and ``country`` columns."""
    return customers.select(
        "line_no",
        "customer_id",
        "name",
        "email",
        "signup_date",
        F.col("address.city").alias("city"),
        F.col("address.country").alias("country"),
        "is_premium",
    )


def normalize_customers(customers: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flatten and clean customer records; JSON has no missing-value tokens, so only strip and case."""
    return normalize_text_columns(flatten_customers(customers), cfg, tokens=False)


WEB_FIELDS = ("session", "customer_id", "event", "product_id")


def unpack_web_fields(web_events: DataFrame) -> DataFrame:
    """Strip the timestamp and take the value of each ``key=value`` field, case untouched."""
    return web_events.select(
        "line_no",
        strip_ws("timestamp").alias("timestamp"),
        *[kv_value(c).alias(c) for c in WEB_FIELDS],
    )


def normalize_web_events(web_events: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unpack the log fields and apply the case rules (ids upper, event lower, session as logged)."""
    unpacked = unpack_web_fields(web_events)
    return unpacked.select(
        "line_no",
        "timestamp",
        *[_case(c, F.col(c), cfg).alias(c) for c in WEB_FIELDS],
    )
