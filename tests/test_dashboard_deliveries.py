"""Dashboard reports after deliveries, cut at different places, against reports over all sales at once."""

import os

import pytest
from pyspark.sql import functions as F

from cartflow.plans import dashboard, reports
from cartflow.plans.load import NightlyLoad
from cartflow.sinks.versions import VersionedTables
from cartflow.sources.tables import ShopSources


def rows(df):
    return {(r.report, r.group_value): None if r.value is None else round(r.value, 6) for r in df.collect()}


def all_at_once(load):
    fact, customers = load.fact_sales, load.dim_customers
    found = {}
    for name, df in (
        ("total_revenue", reports.total_revenue(fact)), ("return_rate_kpi", reports.return_rate_kpi(fact)),
        ("revenue_by_country", reports.revenue_by_country(fact, customers)), ("revenue_by_price_tier", reports.revenue_by_price_tier(fact)),
        ("revenue_over_time", reports.revenue_over_time(fact)),
    ):
        for r in df.collect():
            group = None if len(r) == 1 else None if r[0] is None else str(r[0])
            found[name, group] = round(r[-1], 6)
    return found


@pytest.mark.parametrize("table, cuts", [("odd", [0.4])])
def test_deliveries_add_up_to_the_full_reports(spark, tmp_path, monkeypatch, table, cuts):
    sources = ShopSources.from_folder(spark, os.path.join(os.environ["TEST_DATA_DIR"], table))
    last = sources.orders.agg(F.max("line_no")).first()[0]
    returns = sorted({r.return_id for r in sources.returns.select("return_id").collect()})
    store = VersionedTables(spark, str(tmp_path / "store"))
    deliveries = []
    for low, high in zip([0, *cuts], [*cuts, 1.01]):
        orders = sources.orders.where((F.col("line_no") >= low * last) & (F.col("line_no") < high * last + 1 if high > 1 else F.col("line_no") < high * last))
        # Returns run ahead of the orders they belong to, or lag behind them.
        late = returns[int((1 - min(high, 1)) * len(returns)) : int((1 - low) * len(returns))]
        deliveries.append(sources.replace(orders=orders, returns=sources.returns.where(F.col("return_id").isin(late))))
    publish = VersionedTables._publish
    for i, delivery in enumerate(deliveries):
        if i == 1:
            monkeypatch.setattr(VersionedTables, "_publish", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                dashboard.apply_delivery(NightlyLoad(delivery), store)
            monkeypatch.setattr(VersionedTables, "_publish", publish)
        dashboard.apply_delivery(NightlyLoad(delivery), store)
    expected = all_at_once(NightlyLoad(sources))
    assert rows(dashboard.dashboard_reports(store)) == expected
    dashboard.apply_delivery(NightlyLoad(deliveries[0]), store)  # the first one once more
    assert rows(dashboard.dashboard_reports(store)) == expected
