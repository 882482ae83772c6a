"""The whole load on a small hand-worked data set, one row per rule and edge case.

All rows below are made up for the test.  Expected values were worked out by
hand from the rules: first line wins, rules apply in order, amounts are line
totals, the 10% discount applies to the local amount, USD amounts are rounded
half to even at 2 places, tiers come from the local unit price.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartflow.plans import reports
from cartflow.plans.load import NightlyLoad
from cartflow.sources.tables import (
    CUSTOMERS_SCHEMA,
    ORDERS_SCHEMA,
    PRODUCTS_SCHEMA,
    RATES_SCHEMA,
    RETURNS_SCHEMA,
    WEB_EVENTS_SCHEMA,
    ShopSources,
)

ORDERS = [
    (0, "ORD1", "C1", "PRD1", "1", "100.00", "USD", "2026-03-04"),
    (1, " ord1 ", "C1", "PRD1", "1", "999", "USD", "2026-03-04"),
    (2, "ORD2", "c1", "prd2", "0", "50.00", " eur ", "03/04/2026"),
    (3, "ORD3", "C2", "PRD3", None, "1000", "INR", "03-04-2026"),
    (4, "ORD4", "C3", "PRD4", "2", "0", "GBP", "2026-6-1"),
    (5, None, "C1", "PRD1", "1", "10", "USD", "2026-01-01"),
    (6, "NA", "C1", "PRD1", "1", "10", "USD", "2026-01-01"),
    (7, "ORD5", "C1", None, "1", "10", "USD", None),
    (8, "ORD6", None, "PRD1", "-1", "10", "USD", "2026-01-01"),
    (9, "ORD7", "C1", "PRD1", "-1", "10", "USD", "2026-01-01"),
    (10, "ORD7", "C1", "PRD1", "1", "10", "USD", "2026-01-01"),
    (11, "ORD8", "C1", "PRD1", "1", "abc", "USD", "2026-01-01"),
    (12, "ORD9", "C1", "PRD1", "1", "10", "USD", "31/02/2026"),
    (13, "ORD10", "C1", "PRD1", "1", "10", "XXX", "2026-01-01"),
    (14, "ORD11", "C1", "PRD5", "1", "10", "USD", "2026-01-01"),
    (15, "ORD12", "C1", "PRD1", "1.5", "10", "USD", "2026-01-01"),
    (16, "ORD13", "C9", "PRD1", "1", "10", "USD", "2026-01-01"),
]
CUSTOMERS = [
    (0, "C1", " ann o'neil ", "A@EXAMPLE.COM", "2025-01-01", ("london", "U.S.A"), False),
    (1, "C2", "bo", None, "2025-01-01", ("new york", "DE"), False),
    (2, "C3", "cy", "  ", "2025-01-01", ("paris", "France"), False),
    (3, "C4", "di", "d@example.com", "2025-01-01", ("mumbai", "in"), True),
    (4, None, "ed", "e@example.com", "2025-01-01", ("leeds", "uk"), False),
]
PRODUCTS = [
    (0, "PRD1", "blue pen", "office", 9.99, "USD"),
    (1, "PRD2", "blue pen", "office", 10.00, "EUR"),
    (2, "PRD3", "blue pen", "office", 100.00, "INR"),
    (3, "PRD4", "blue pen", "office", None, "USD"),
    (4, "PRD5", "blue pen", "office", 50.00, "XXX"),
]
RATES = [("USD", "2026-06-30", {"USD": 1.0, "EUR": 1.08, "GBP": 1.27, "INR": 0.012, "CHF": None})]
RETURNS = [("RET1", "ORD2", "wrong ITEM", None), ("RET2", "ord2", None, None), ("RET3", "ORD99", "late", None),
           ("RET4", None, "late", None)]
WEB = [
    (0, "2026-03-01T10:00:00 ", " session=s1 ", " customer=C1 ", " event=add_to_cart ", " product=PRD1 "),
    (1, "2026-03-01T10:01:00 ", " session=s1 ", " customer=C1 ", " event=purchase ", " product=PRD1 "),
    (2, "2026-03-02T10:00:00 ", " session=s2 ", " customer=C1 ", " event=add_to_cart ", " product=PRD1 "),
    (3, "2026-03-03T10:00:00 ", " session=s3 ", " customer=C1 ", " event=add_to_cart ", " product=PRD2 "),
    (4, "2026-03-03T10:05:00 ", " session=s3 ", " customer=C1 ", " event=remove_from_cart ", " product=PRD2 "),
    (5, "2026-03-01T11:00:00 ", " session=s1 ", " customer=C2 ", " event=VIEW ", " product=PRD1 "),
    (6, "2026-03-01T11:00:00 ", " session=s4 ", " customer=C9 ", " event=view ", " product=PRD1 "),
    (7, "2026-03-01T11:00:00 ", " session=s5 ", " customer=C2 ", " event=view ", " product=PRD5 "),
    (8, "2026-03-01T11:00:00 ", " s6 ", " customer=C2 ", " event=view ", " product=PRD1 "),
]


@pytest.fixture(scope="module")
def load(spark):
    sources = ShopSources(
        orders=spark.createDataFrame(ORDERS, ORDERS_SCHEMA),
        products=spark.createDataFrame(PRODUCTS, PRODUCTS_SCHEMA),
        customers=spark.createDataFrame(CUSTOMERS, CUSTOMERS_SCHEMA),
        exchange_rates=spark.createDataFrame(RATES, RATES_SCHEMA),
        returns=spark.createDataFrame(RETURNS, RETURNS_SCHEMA),
        web_events=spark.createDataFrame(WEB, WEB_EVENTS_SCHEMA),
    )
    return NightlyLoad(sources, as_of=dt.date(2026, 7, 1))


def test_order_reasons(load):
    got = {r["line_no"]: r["reject_reason"] for r in load.orders_tagged.collect()}
    assert got == {
        0: None,
        1: "duplicate order_id",
        2: None,
        3: None,
        4: None,
        5: " Missing values in : order_id",
        6: "duplicate order_id",
        7: " Missing values in : product_id , order_date",
        8: "customer_id not present in the customer table",
        9: "Quantity less than Zero",
        10: "duplicate order_id",
        11: "amount is invalid",
        12: "invalid date",
        13: "invalid currency",
        14: "invalid product_id",
        15: "quantity is invalid",
        16: "customer_id not present in the customer table",
    }


def test_fact_sales(load):
    got = {r["order_id"]: r for r in load.fact_sales.collect()}
    assert set(got) == {"ORD1", "ORD2", "ORD3", "ORD4"}
    expect = {
        "ORD1": (100.0, dt.date(2026, 3, 4), "Low", 90.0, False, 1),
        "ORD2": (54.0, dt.date(2026, 4, 3), "Medium", 45.0, True, 0),
        "ORD3": (12.0, dt.date(2026, 3, 4), "High", 900.0, False, None),
        "ORD4": (0.0, dt.date(2026, 6, 1), "High", 0.0, False, 2),
    }
    for oid, (usd, day, tier, net, returned, qty) in expect.items():
        r = got[oid]
        assert (r["amount_usd"], r["order_date"], r["price_tier"], r["net_revenue"], r["is_returned"], r["quantity"]) == (
            usd, day, tier, net, returned, qty)
    assert got["ORD2"]["customer_id"] == "C1" and got["ORD2"]["currency"] == "EUR"


def test_dimensions(load):
    cust = {r["customer_id"]: r for r in load.dim_customers.collect()}
    assert set(cust) == {"C1", "C2", "C3", "C4"}
    assert (cust["C1"]["name"], cust["C1"]["city"], cust["C1"]["country"], cust["C1"]["email_present"]) == (
        "Ann O'Neil", "London", "USA", True)
    assert (cust["C2"]["country"], cust["C2"]["email_present"]) == ("Germany", False)
    assert (cust["C3"]["country"], cust["C3"]["email_present"]) == (None, True)
    assert cust["C4"]["country"] == "India"
    prods = {r["product_id"]: r for r in load.dim_products.collect()}
    assert set(prods) == {"PRD1", "PRD2", "PRD3", "PRD4"}
    assert [(prods[p]["unit_price_usd"], prods[p]["price_tier"]) for p in ("PRD1", "PRD2", "PRD3", "PRD4")] == [
        (9.99, "Low"), (10.8, "Medium"), (1.2, "High"), (None, "High")]
    assert prods["PRD1"]["product_name"] == "Blue Pen" and prods["PRD1"]["category"] == "Office"


def test_feature_customers(load):
    got = {r["customer_id"]: r for r in load.feature_customers.collect()}
    assert set(got) == {"C1", "C2", "C3"}
    c1 = got["C1"]
    assert (c1["total_orders"], c1["total_spend_usd"], c1["avg_order_value"], c1["return_rate"]) == (2, 154.0, 77.0, 0.5)
    assert (c1["days_since_last_order"], c1["sessions_count"]) == (89, 3)
    assert c1["cart_abandon_rate"] == pytest.approx(1 / 3)
    c2 = got["C2"]
    assert (c2["total_orders"], c2["total_spend_usd"], c2["days_since_last_order"], c2["sessions_count"]) == (1, 12.0, 119, 1)
    assert c2["cart_abandon_rate"] is None
    c3 = got["C3"]
    assert (c3["days_since_last_order"], c3["sessions_count"], c3["cart_abandon_rate"]) == (30, None, None)


def test_web_rejects_and_sessions(load):
    got = {r["line_no"]: r["reject_reason"] for r in load.web_tagged.collect()}
    assert got[6] == "customer_id not present in the customer table"
    assert got[7] == "invalid product_id"
    assert got[8] is None
    kept = {r["line_no"]: r for r in load.kept_web.collect()}
    assert kept[8]["session"] is None and kept[5]["event"] == "view"


def test_reports(load):
    fact = load.fact_sales
    assert reports.total_revenue(fact).first()["total_revenue"] == 1035.0
    assert reports.total_revenue_usd(fact).first()["total_revenue"] == 149.4
    assert reports.return_rate_kpi(fact).first()["return_rate"] == 25.0
    by_country = [(r["country"], r["revenue"]) for r in reports.revenue_by_country(fact, load.dim_customers).collect()]
    assert by_country == [(None, 0.0), ("USA", 135.0), ("Germany", 900.0)]
    by_tier = [(r["price_tier"], r["revenue"]) for r in reports.revenue_by_price_tier(fact).collect()]
    assert by_tier == [("Medium", 45.0), ("Low", 90.0), ("High", 900.0)]
    by_day = [(r["order_date"], r["revenue"]) for r in reports.revenue_over_time(fact).collect()]
    assert by_day == [(dt.date(2026, 3, 4), 990.0), (dt.date(2026, 4, 3), 45.0), (dt.date(2026, 6, 1), 0.0)]


def test_reject_log_accounts_for_every_line(load):
    log = load.reject_log
    per = {r["table_name"]: r["count"] for r in log.groupBy("table_name").count().collect()}
    assert per == {"orders": 13, "customers": 1, "products": 1, "returns": 1, "web_events": 2}
    assert log.where((F.col("table_name") == "returns") & F.col("line_no").isNotNull()).count() == 0
