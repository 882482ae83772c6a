"""The sales star schema: product and customer dimensions and the sales fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.config import DEFAULT_CONFIG, ShopConfig
from cartflow.functions.lookup import canonical_country
from cartflow.functions.numbers import round_half_even_2

FACT_COLUMNS = (
    "line_no",
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "amount",
    "currency",
    "amount_usd",
    "order_date",
    "price_tier",
    "net_revenue",
    "is_returned",
)
DIM_PRODUCT_COLUMNS = (
    "line_no",
    "product_id",
    "product_name",
    "category",
    "unit_price",
    "currency",
    "unit_price_usd",
    "price_tier",
)
DIM_CUSTOMER_COLUMNS = (
    "line_no",
    "customer_id",
    "name",
    "email_present",
    "city",
    "country",
    "is_premium",
    "signup_date",
)


def price_tier(price: Column, cfg: ShopConfig = DEFAULT_CONFIG) -> Column:
    """'Low' below the low bound, 'Medium' up to the high bound, otherwise 'High' (a null price too)."""
    return (
        F.when(price < cfg.low_tier_below, F.lit("Low"))
        .when(price < cfg.high_tier_from, F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def net_revenue(amount: Column, cfg: ShopConfig = DEFAULT_CONFIG) -> Column:
    """Amount less the flat discount, in the order's own currency, unrounded."""
    return amount - amount * cfg.discount_pct / 100


def dim_products(kept_products: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Kept catalogue lines with USD price and price tier (from the local price)."""
    return kept_products.select(
        "line_no",
        "product_id",
        "product_name",
        "category",
        "unit_price",
        "currency",
        round_half_even_2(F.col("unit_price") * F.col("_rate")).alias("unit_price_usd"),
        price_tier(F.col("unit_price"), cfg).alias("price_tier"),
    )


def dim_customers(kept_customers: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Kept customers with canonical country and an email-present flag; the address itself is dropped."""
    return kept_customers.select(
        "line_no",
        "customer_id",
        "name",
        F.col("email").isNotNull().alias("email_present"),
        "city",
        canonical_country(F.col("country"), cfg.country_spellings).alias("country"),
        "is_premium",
        "signup_date",
    )


def returned_order_ids(tagged_returns: DataFrame) -> DataFrame:
    """Distinct order ids named by any return line: (``_returned_order``)."""
    return (
        tagged_returns.where(F.col("order_id").isNotNull())
        .select(F.col("order_id").alias("_returned_order"))
        .distinct()
    )


def sales_pairs(
    kept_orders: DataFrame,
    dim_products_df: DataFrame,
    tagged_returns: DataFrame | None = None,
    cfg: ShopConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Kept order lines paired with every product row of their product id: the fact columns plus ``category``.

    A product id listed twice repeats the order, as in the source.  The
    returned flag comes from the tagged lines (``_returned``) when validation
    already looked it up, otherwise from ``tagged_returns``; it is an
    existence check against distinct order ids, so returns never add rows.
    """
    prods = dim_products_df.select(F.col("product_id").alias("_dim_product"), "price_tier", "category")
    df = kept_orders.join(prods, kept_orders["product_id"] == prods["_dim_product"], "inner")
    if "_returned" in kept_orders.columns:
        returned = F.col("_returned")
    elif tagged_returns is not None:
        ret = returned_order_ids(tagged_returns)
        df = df.join(ret, df["order_id"] == ret["_returned_order"], "left")
        returned = F.col("_returned_order").isNotNull()
    else:
        returned = F.lit(False)
    amount = F.col("_amount")
    return df.select(
        "line_no",
        "order_id",
        "customer_id",
        "product_id",
        F.col("_quantity").alias("quantity"),
        amount.alias("amount"),
        "currency",
        round_half_even_2(amount * F.col("_rate")).alias("amount_usd"),
        F.col("_order_date").alias("order_date"),
        "price_tier",
        net_revenue(amount, cfg).alias("net_revenue"),
        returned.alias("is_returned"),
        "category",
    )


def fact_sales(pairs: DataFrame) -> DataFrame:
    """The sales fact: the sales pairs without the product category."""
    return pairs.select(*FACT_COLUMNS)
