"""The next-order model against plain counting, on the small tables and on rows made up here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cartflow import jobs
from cartflow.config import MODEL_AS_OF
from cartflow.plans import next_order
from cartflow.sinks.tables import TableStore

FACT = "order_id string, customer_id string, order_date date, amount_usd double"
RETURNS = "order_id string, return_date string"
WEB = "customer_id string, product_id string, session string, event string, timestamp string"


def area_under_curve(pairs):
    """Chance that a random true row has a higher score than a random false one; ties count half."""
    ranks = {}
    scores = sorted(s for _, s in pairs)
    for i, s in enumerate(scores):
        ranks.setdefault(s, [i, i])[1] = i
    true = [sum(ranks[s]) / 2 + 1 for again, s in pairs if again]
    n = len(true)
    return (sum(true) - n * (n + 1) / 2) / (n * (len(pairs) - n))


def test_scores_and_outcomes_of_all_buyers(spark, sf001):
    found = {r.customer_id: r for r in jobs.next_order_model(spark, sf001).collect()}
    dates = {}
    for r in jobs.fact_sales(spark, sf001).select("customer_id", "order_date").collect():
        dates.setdefault(r.customer_id, []).append((r.order_date - MODEL_AS_OF).days)
    expected = {c: any(1 <= d <= 90 for d in days) for c, days in dates.items() if min(days) <= 0}
    assert {c: r.ordered_again for c, r in found.items()} == expected
    assert all(0 <= r.score <= 1 for r in found.values())
    learnt = area_under_curve([(r.ordered_again, r.score) for r in found.values()])
    counted = area_under_curve([(a, sum(d <= 0 for d in dates[c])) for c, a in expected.items()])
    assert learnt >= counted - 0.02


def shop_of(spark, later=()):
    """Made-up sales: customers with odd numbers order each month, the others once a year."""
    sales = [
        (f"O{c}-{m}", f"C{c}", dt.date(2025, 1, 5) + dt.timedelta(days=30 * m), 10.0 + c)
        for c in range(60) for m in (range(14) if c % 2 else [c % 12])
    ]
    return spark.createDataFrame(sales + list(later), FACT)


def test_the_future_changes_no_score(spark):
    store = TableStore(spark, "next_order_future")
    nothing, web = spark.createDataFrame([], RETURNS), spark.createDataFrame([], WEB)
    as_of = dt.date(2026, 1, 31)
    before = next_order.next_orders(shop_of(spark), nothing, web, store, as_of).collect()
    score = {r.customer_id: r.score for r in before}
    assert len(score) == 60 and min(score[f"C{c}"] for c in range(1, 60, 2)) > max(score[f"C{c}"] for c in range(0, 60, 2))
    later = [(f"L{c}", f"C{c}", as_of + dt.timedelta(days=1 + c), 500.0) for c in range(0, 120, 2)]
    returns = spark.createDataFrame([(f"O{c}-3", "2026-02-01") for c in range(60)], RETURNS)
    visits = spark.createDataFrame([(f"C{c}", "P1", f"s{c}", "view", "2026-02-01T10:00:00") for c in range(60)], WEB)
    after = {r.customer_id: r for r in next_order.next_orders(shop_of(spark, later), returns, visits, store, as_of).collect()}
    assert after.keys() == score.keys()
    assert all(math.isclose(after[c].score, s, rel_tol=1e-9) for c, s in score.items())
    assert after["C0"].ordered_again and after["C58"].ordered_again
    # Scoring again takes the stored weights alone.
    columns = "customer_id string, total_orders long, total_spend_usd double, days_since_last_order int, return_rate double, sessions_count long, cart_abandon_rate double"
    customers = spark.createDataFrame([("new", 12, 300.0, 5, 0.0, None, None), ("rare", 1, 10.0, 300, None, None, None)], columns)
    scored = {r.customer_id: r.score for r in next_order.score_customers(customers, store.read(next_order.MODEL_TABLE)).collect()}
    assert scored["new"] > scored["rare"]


def test_the_horizon_includes_its_last_day(spark):
    as_of = dt.date(2026, 1, 31)
    rows = [(f"O{d}", f"C{d}", as_of + dt.timedelta(days=d), 1.0) for d in (0, 1, 90, 91)] + [("O", None, None, None)]
    customers = spark.createDataFrame([(f"C{d}", as_of) for d in (0, 1, 90, 91)], "customer_id string, as_of date")
    found = next_order.with_outcome(customers, spark.createDataFrame(rows, FACT), [as_of], 90)
    assert {r.customer_id: r.ordered_again for r in found.collect()} == {"C0": False, "C1": True, "C90": True, "C91": False}


def test_nothing_to_learn_from(spark):
    store, web = TableStore(spark, "next_order_empty"), spark.createDataFrame([], WEB)
    one = spark.createDataFrame([("O1", "C1", dt.date(2026, 1, 3), None)], FACT)
    for fact, expected in ((one, [("C1", False, 0.5)]), (one.where(F.lit(False)), [])):
        found = next_order.next_orders(fact, spark.createDataFrame([], RETURNS), web, store, dt.date(2026, 1, 31))
        assert [tuple(r) for r in found.collect()] == expected
    with pytest.raises(ValueError, match="last day"):
        next_order.next_orders(one, web, web, store, dt.date(2026, 1, 30))


def test_month_ends_have_a_known_outcome():
    assert next_order.month_ends(dt.date(2026, 3, 31), 90, 2) == [dt.date(2025, 11, 30), dt.date(2025, 12, 31)]
    assert next_order.month_ends(dt.date(2026, 3, 30), 90, 1) == [dt.date(2025, 11, 30)]
