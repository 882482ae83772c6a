"""Session and month-by-month jobs against plain versions in Python, over the small and the odd tables and rows made up here."""

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cartflow import jobs
from cartflow.functions.dates import clock_seconds, iso_date
from cartflow.plans import features, history, shopping, web

WEB = "customer_id string, product_id string, session string, event string, timestamp string"


def moment(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S") if text and len(text) == 19 else None
    except ValueError:
        return None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def shop(request, spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    kept_web = jobs.nightly_load(spark, folder).kept_web.collect()
    return folder, kept_web


def best_partners(rows, k=5):
    sessions = defaultdict(set)
    for r in rows:
        if r.session and r.product_id:
            sessions[r.customer_id, r.session].add(r.product_id)
    together = defaultdict(Counter)
    for products in sessions.values():
        for a, b in combinations(products, 2):
            together[a][b] += 1
            together[b][a] += 1
    return {
        (a, i + 1, b, n) for a, others in together.items()
        for i, (b, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:k])
    }


def test_products_seen_together(spark, shop):
    folder, kept_web = shop
    assert {tuple(r) for r in jobs.products_seen_together(spark, folder).collect()} == best_partners(kept_web)


def test_a_session_with_hundreds_of_products(spark):
    rows = [("C1", f"P{i:03}", "s1", "view", None) for i in range(300)] + [("C2", f"P{i:03}", "s1", "view", None) for i in (1, 2, 7)] * 2
    found = shopping.products_seen_together(spark.createDataFrame(rows, WEB))
    assert {tuple(r) for r in found.collect()} == best_partners(spark.createDataFrame(rows, WEB).collect())


def forgotten(rows):
    ends = defaultdict(list)
    for r in rows:
        if r.event in ("purchase", "remove_from_cart") and moment(r.timestamp):
            ends[r.customer_id, r.product_id].append(moment(r.timestamp))
    return {
        (r.customer_id, r.product_id, r.timestamp) for r in rows if r.event == "add_to_cart" and moment(r.timestamp)
        and not any(dt.timedelta(0) <= e - moment(r.timestamp) <= dt.timedelta(days=1) for e in ends[r.customer_id, r.product_id])
    }


def test_cart_reminders(spark, shop):
    folder, kept_web = shop
    found = [tuple(r) for r in jobs.cart_reminders(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == forgotten(kept_web)


def test_reminders_at_both_ends_of_the_day(spark):
    added = "2026-03-29T01:30:00"  # a night in which many clocks change
    ends = {"same": added, "last": "2026-03-30T01:30:00", "late": "2026-03-30T01:30:01", "early": "2026-03-29T01:29:59", "odd": "2026-03-29T25:00:00"}
    rows = [("C1", p, "s", "add_to_cart", added) for p in ends] + [("C1", p, "t", "purchase", t) for p, t in ends.items()]
    found = shopping.cart_reminders(spark.createDataFrame(rows, WEB)).collect()
    assert sorted(r.product_id for r in found) == ["early", "late", "odd"]


def test_clock_text(spark):
    texts = ["2026-02-28T23:59:59", "1970-01-01T00:00:01", "2026-02-30T00:00:00", "2026-02-28 00:00:00", "2026-02-28T24:00:00", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(clock_seconds("t").alias("s"))
    assert [r.s for r in df.collect()] == [1772323199, 1, None, None, None, None, None]


def test_date_text(spark):
    texts = ["2026-02-28", "1969-12-31", "2026-02-30", "2026-2-28", " 2026-02-28", "2026-02-28\n", "2026-02-28T00:00:00", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_date("t").alias("d"))
    assert [r.d for r in df.collect()] == [dt.date(2026, 2, 28), dt.date(1969, 12, 31)] + [None] * 7


def test_orders_find_their_session(spark, shop):
    folder, kept_web = shop
    lines = defaultdict(list)
    for r in kept_web:
        if r.session and moment(r.timestamp):
            lines[r.customer_id].append((moment(r.timestamp), r.session, r.product_id))
    expected = set()
    for o in jobs.nightly_load(spark, folder).kept_orders.collect():
        before = [x for x in lines[o.customer_id] if x[0].date() <= o._order_date]
        if not before:
            expected.add((o.line_no, o.order_id, o.customer_id, o._order_date, None, None, False))
            continue
        latest = max(t for t, _, _ in before)
        session = min(s for t, s, _ in before if t == latest)
        seen = any(s == session and p == o.product_id for _, s, p in before)
        expected.add((o.line_no, o.order_id, o.customer_id, o._order_date, session, (o._order_date - latest.date()).days, seen))
    found = [tuple(r) for r in jobs.attribute_orders_to_sessions(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected


def rounded(row):
    return tuple(round(x, 9) if isinstance(x, float) else x for x in row)


def test_past_features_equal_those_of_tables_cut_at_that_date(spark, shop):
    """At three month ends: the features of only what is dated until then, computed by the nightly job's own code."""
    folder, _ = shop
    load = jobs.nightly_load(spark, folder)
    fact, returns = load.fact_sales, load.returns_tagged
    found = defaultdict(set)
    for r in jobs.feature_customers_by_month(spark, folder).collect():
        found[r.as_of].add(rounded(tuple(r)[1:]))
    months = {r.m for r in fact.select(F.last_day("order_date").alias("m")).distinct().collect()}
    assert set(found) == months
    for as_of in sorted(months)[:: max(1, len(months) // 2)]:
        back = returns.where(F.col("return_date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.try_to_date("return_date") <= F.lit(as_of)))
        cut = fact.where(F.col("order_date") <= F.lit(as_of)).drop("is_returned").join(
            back.select("order_id").distinct().withColumn("is_returned", F.lit(True)), "order_id", "left").fillna(False)
        sessions = web.customer_sessions(web.with_day(load.kept_web).where(F.col("day") <= F.lit(as_of)))
        rates = features.customer_order_features(cut, as_of).select("customer_id", F.col("_returned_share").alias("return_rate"))
        expected = features.feature_customers(cut, sessions, as_of).drop("return_rate").join(rates, "customer_id").select(*features.FEATURE_COLUMNS)
        assert found[as_of] == {rounded(tuple(r)) for r in expected.collect()}


def test_cohorts_of_made_up_customers(spark):
    """Two customers start in January, one of whom returns twice; one starts in March."""
    days = {"A": ["2026-01-05", "2026-01-09", "2026-03-01", "2026-04-30"], "B": ["2026-01-31"], "C": ["2026-03-31", "2026-04-01"]}
    fact = spark.createDataFrame([(c, dt.date.fromisoformat(d)) for c, ds in days.items() for d in ds], "customer_id string, order_date date")
    found = {(r.cohort_month.month, r.order_month.month, r.customers, r.cohort_size, r.retention) for r in history.cohort_retention(fact).collect()}
    assert found == {(1, 1, 2, 2, 1.0), (1, 3, 1, 2, 0.5), (1, 4, 1, 2, 0.5), (3, 3, 1, 1, 1.0), (3, 4, 1, 1, 1.0)}
