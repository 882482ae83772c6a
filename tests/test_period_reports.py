"""Reports per day, month and customer, with results worked out by hand."""

from datetime import date

from cartflow.plans import reports

SALES = [
    ("C1", date(2026, 1, 5), "USD", 9.0, 10.0),
    ("C1", date(2026, 1, 5), "USD", 0.005, 0.1),
    ("C1", date(2026, 1, 5), "EUR", 4.5, 5.5),
    ("C1", date(2026, 3, 1), "USD", 1.0, 1.0),
    ("C2", date(2026, 1, 31), "EUR", 2.0, 2.2),
]


def test_revenue_and_lifetime(spark):
    fact = spark.createDataFrame(SALES, "customer_id string, order_date date, currency string, net_revenue double, amount_usd double")
    days = {(r.order_date, r.currency): r.revenue for r in reports.revenue_by_day_and_currency(fact).collect()}
    assert days == {
        (date(2026, 1, 5), "USD"): 9.01, (date(2026, 1, 5), "EUR"): 4.5, (date(2026, 3, 1), "USD"): 1.0,
        (date(2026, 1, 31), "EUR"): 2.0,
    }
    found = sorted(tuple(r) for r in reports.customer_lifetime_summary(fact).collect())
    assert found == [("C1", date(2026, 1, 5), date(2026, 3, 1), 2, 16.6), ("C2", date(2026, 1, 31), date(2026, 1, 31), 1, 2.2)]


def test_returns(spark):
    rows = [("Too big", "2026-02-03"), ("Too big", "2026-02-28"), ("Too big", "2026-02-30"), ("", "2026-2-3"), (None, None)]
    found = reports.returns_by_reason_and_month(spark.createDataFrame(rows, "reason string, return_date string")).collect()
    assert {(r.reason, r.month): r.returns for r in found} == {
        ("Too big", date(2026, 2, 1)): 2, ("Too big", None): 1, ("", None): 1, (None, None): 1,
    }
