"""What customers do in their shopping sessions, and what it tells about products and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.dates import clock_seconds
from cartflow.plans.web import ADD_TO_CART, PURCHASE, REMOVE_FROM_CART

DAY = 86400
# Sessions with more products than this are dealt out to all tasks before their pairs are counted.
LARGE_SESSION = 100


def in_sessions(kept_web: DataFrame) -> DataFrame:
    """Lines that belong to a session: its id is neither missing nor empty."""
    return kept_web.where("session <> ''")


def products_seen_together(kept_web: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` others that occur in most sessions with it, ties by id.

    A session holds a product once, however often it was seen, so its list is no longer than the
    catalogue.  Each pair is counted once, for the smaller id, with partial counts before the shuffle.
    """
    sessions = in_sessions(kept_web).where("product_id IS NOT NULL").groupBy("customer_id", "session").agg(
        F.array_sort(F.collect_set("product_id")).alias("products")
    )
    starts = sessions.select("products", F.posexplode("products").alias("at", "a"))
    small = starts.where(F.size("products") <= LARGE_SESSION)
    large = starts.where(F.size("products") > LARGE_SESSION).repartition("products", "at")
    pairs = small.unionByName(large).select("a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together_sessions"))
    both = counts.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "together_sessions")
    both = both.select(F.col("p.a").alias("product_id"), F.col("p.b").alias("other_product_id"), "together_sessions")
    order = Window.partitionBy("product_id").orderBy(F.desc("together_sessions"), "other_product_id")
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("product_id", "rank", "other_product_id", "together_sessions")


def cart_reminders(kept_web: DataFrame) -> DataFrame:
    """Products put in the cart that the customer neither bought nor removed within 24 hours, both ends included.

    Events of a customer and product are ordered instead of joined: going back in time, the last
    purchase or removal met is the next one after each addition.  Events are dealt out by day, and a
    purchase or removal also counts for the day before, so that a busy customer is spread out.
    """
    events = kept_web.select(
        "customer_id", "product_id", F.col("timestamp").alias("added_at"), clock_seconds("timestamp").alias("at"),
        (F.col("event") == ADD_TO_CART).alias("adds"), F.col("event").isin(PURCHASE, REMOVE_FROM_CART).alias("ends"),
    )
    events = events.where("at IS NOT NULL AND (adds OR ends)").distinct()
    day = F.floor(F.col("at") / DAY)
    events = events.select("*", F.explode(F.when(F.col("ends"), F.array(day, day - 1)).otherwise(F.array(day))).alias("day"))
    back = Window.partitionBy("customer_id", "product_id", "day").orderBy(F.desc("at"))  # equal times see each other
    next_end = F.min(F.when(F.col("ends"), F.col("at"))).over(back)
    reminded = events.withColumn("next_end", next_end).where("adds AND (next_end IS NULL OR next_end - at > 86400)")
    return reminded.select("customer_id", "product_id", "added_at")


def orders_with_sessions(kept_orders: DataFrame, kept_web: DataFrame) -> DataFrame:
    """Each kept order line with the customer's last session up to its date, and whether the product was seen there.

    Orders have no time, so sessions of the same day count.  Web lines are first reduced to the last
    session of each customer and day; these few rows, not the lines, are put in order with the order dates.
    """
    lines = in_sessions(kept_web).select("customer_id", "session", "product_id", clock_seconds("timestamp").alias("at"))
    lines = lines.where("at IS NOT NULL").withColumn("day", F.date_from_unix_date(F.floor(F.col("at") / DAY).cast("int")))
    orders = kept_orders.select("line_no", "order_id", "customer_id", "product_id", F.col("_order_date").alias("order_date"))

    last = F.min(F.struct((-F.col("at")).alias("latest"), "session", "day")).alias("last")
    of_day = lines.groupBy("customer_id", "day").agg(last)
    asked = orders.select("customer_id", F.col("order_date").alias("day")).distinct().withColumn("asked", F.lit(True))
    days = of_day.join(asked, ["customer_id", "day"], "full")
    until = Window.partitionBy("customer_id").orderBy("day")
    days = days.withColumn("last", F.last("last", ignorenulls=True).over(until)).where("asked AND last IS NOT NULL")
    days = days.select("customer_id", F.col("day").alias("order_date"), F.col("last.session").alias("session"), F.col("last.day").alias("session_day"))

    seen = lines.groupBy("customer_id", "session", "product_id").agg(F.min("day").alias("first_seen"))
    linked = orders.join(days, ["customer_id", "order_date"], "left").join(seen, ["customer_id", "session", "product_id"], "left")
    return linked.select(
        "line_no", "order_id", "customer_id", "order_date", "session",
        F.date_diff("order_date", "session_day").alias("days_before"),
        F.coalesce(F.col("first_seen") <= F.col("order_date"), F.lit(False)).alias("product_seen"),
    )
