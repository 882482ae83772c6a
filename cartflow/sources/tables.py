"""The six raw sources of the nightly load, read from Parquet with explicit schemas.

Every text column is read as text, exactly as exported; nothing is parsed
here.  Column selection and filters applied later are pushed into the scan.
"""

from __future__ import annotations

import dataclasses
import hashlib
from collections.abc import Mapping, Set

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartflow.config import ShopConfig

S = T.StringType()

ORDERS_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [T.StructField(c, S) for c in ("order_id", "customer_id", "product_id", "quantity", "amount", "currency", "order_date")]
)
PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("product_id", S),
        T.StructField("product_name", S),
        T.StructField("category", S),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("currency", S),
    ]
)
ADDRESS_SCHEMA = T.StructType([T.StructField("city", S), T.StructField("country", S)])
CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("customer_id", S),
        T.StructField("name", S),
        T.StructField("email", S),
        T.StructField("signup_date", S),
        T.StructField("address", ADDRESS_SCHEMA),
        T.StructField("is_premium", T.BooleanType()),
    ]
)
RATES_SCHEMA = T.StructType(
    [
        T.StructField("base", S),
        T.StructField("as_of", S),
        T.StructField("rates", T.MapType(S, T.DoubleType())),
    ]
)
RETURNS_SCHEMA = T.StructType([T.StructField(c, S) for c in ("return_id", "order_id", "reason", "return_date")])
WEB_EVENTS_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [T.StructField(c, S) for c in ("timestamp", "session", "customer_id", "event", "product_id")]
)

# Parquet file name of each source inside a data folder.
SOURCE_FILES = {
    "orders": ("shop_orders", ORDERS_SCHEMA),
    "products": ("products", PRODUCTS_SCHEMA),
    "customers": ("shop_customers", CUSTOMERS_SCHEMA),
    "exchange_rates": ("exchange_rates", RATES_SCHEMA),
    "returns": ("order_returns", RETURNS_SCHEMA),
    "web_events": ("web_events", WEB_EVENTS_SCHEMA),
}


# The line-level sources: everything downstream scales with them.
LINE_SOURCES = ("orders", "web_events")
# Upper bound on the tasks a single under-split input is spread over; such an
# input is at most one file split (about 128 MB), so tasks stay above a few MB.
MAX_SPREAD = 64


def spread(df: DataFrame, min_partitions: int) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks when its files give fewer splits.

    A small input stored as one Parquet row group is read by a single task,
    and every stage after it would stay single-threaded.  Large inputs split
    into many partitions on their own and are returned unchanged.
    """
    if min_partitions > 1 and df.rdd.getNumPartitions() < min_partitions:
        # Round-robin needs no column, so later column pruning still reaches the scan.
        return df.repartition(min_partitions)
    return df


def read_source(spark: SparkSession, folder: str, source: str, min_partitions: int | None = None) -> DataFrame:
    """Read one raw source (``orders``, ``products``, ...) from ``folder``.

    Line-level sources are spread over at least ``min_partitions`` tasks
    (default: the cluster's default parallelism, at most ``MAX_SPREAD``) when
    their files split into fewer.
    """
    name, schema = SOURCE_FILES[source]
    df = spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if source in LINE_SOURCES:
        wanted = min(spark.sparkContext.defaultParallelism, MAX_SPREAD) if min_partitions is None else min_partitions
        df = spread(df, wanted)
    return df


def input_version(spark: SparkSession, folder: str, cfg: ShopConfig) -> str:
    """``folder`` and a digest that changes with its source files (path, size, modification time) and with ``cfg``.

    Files are listed, not read.
    """
    names = ",".join(name for name, _ in SOURCE_FILES.values())
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{folder.rstrip('/')}/{{{names}}}.parquet")
    files = sorted(tuple(r) for r in listed.selectExpr("path", "length", "unix_micros(modificationTime)").collect())
    rules = [(f.name, _in_order(getattr(cfg, f.name))) for f in dataclasses.fields(cfg)]
    return f"{folder} {hashlib.sha256(repr((files, rules)).encode()).hexdigest()}"


def _in_order(value: object) -> object:
    """``value`` with its sets sorted, so that equal values are written alike in every process."""
    if isinstance(value, Mapping):
        return [(key, _in_order(x)) for key, x in value.items()]
    return sorted(value) if isinstance(value, Set) else value


class ShopSources:
    """The six raw inputs of one load, as lazy DataFrames.

    Sources given to the constructor are used as they are; any other source
    is read from ``folder`` the first time it is used, so a job scans only
    the sources it needs.
    """

    def __init__(self, orders: DataFrame | None = None, products: DataFrame | None = None,
                 customers: DataFrame | None = None, exchange_rates: DataFrame | None = None,
                 returns: DataFrame | None = None, web_events: DataFrame | None = None,
                 spark: SparkSession | None = None, folder: str | None = None):
        given = {"orders": orders, "products": products, "customers": customers,
                 "exchange_rates": exchange_rates, "returns": returns, "web_events": web_events}
        self._frames = {k: v for k, v in given.items() if v is not None}
        self._spark = spark
        self._folder = folder
        missing = [k for k in SOURCE_FILES if k not in self._frames]
        if missing and (spark is None or folder is None):
            raise ValueError(f"sources {missing} need a spark session and folder to be read from")

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "ShopSources":
        return cls(spark=spark, folder=folder)

    def _get(self, source: str) -> DataFrame:
        if source not in self._frames:
            self._frames[source] = read_source(self._spark, self._folder, source)
        return self._frames[source]

    @property
    def orders(self) -> DataFrame:
        return self._get("orders")

    @property
    def products(self) -> DataFrame:
        return self._get("products")

    @property
    def customers(self) -> DataFrame:
        return self._get("customers")

    @property
    def exchange_rates(self) -> DataFrame:
        return self._get("exchange_rates")

    @property
    def returns(self) -> DataFrame:
        return self._get("returns")

    @property
    def web_events(self) -> DataFrame:
        return self._get("web_events")

    def replace(self, **frames: DataFrame) -> "ShopSources":
        values = {k: getattr(self, k) for k in SOURCE_FILES}
        values.update(frames)
        return ShopSources(**values)
