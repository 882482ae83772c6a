"""Tables that change together: nights, replayed orders and erased customers, also when a run stops half-way."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartflow import jobs
from cartflow.config import REPORT_AS_OF
from cartflow.plans import nights, privacy, replay, reports
from cartflow.plans.load import NightlyLoad
from cartflow.sinks.versions import ConcurrentChange, VersionedTables
from cartflow.sources.tables import ShopSources


class Stopped(Exception):
    pass


@pytest.fixture
def stops(monkeypatch):
    """Makes the next publication fail after all tables have been written."""

    def arm():
        publish = VersionedTables._publish

        def fail(self, version):
            monkeypatch.setattr(VersionedTables, "_publish", publish)
            raise Stopped

        monkeypatch.setattr(VersionedTables, "_publish", fail)

    return arm


def bag(df):
    """Rows as a multiset, with sums rounded."""
    return Counter(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect())


def test_all_tables_switch_at_once(spark, tmp_path, stops):
    store = VersionedTables(spark, str(tmp_path / "store"))
    assert store.current() is None and store.versions() == [] and store.unused_folders() == []
    with store.new_version("monday") as new:
        new.write("a", spark.range(3)), new.write("b", spark.range(1))
    stops()
    with pytest.raises(Stopped), store.new_version("tuesday") as new:
        new.write("a", spark.range(9)), new.write("b", spark.range(9))
    reader = VersionedTables(spark, str(tmp_path / "store"))
    assert (reader.read("a").count(), reader.read("b").count()) == (3, 1)
    assert len(reader.unused_folders()) == 2  # what the stopped run left
    with store.new_version("tuesday") as new:
        new.add("a", spark.range(2))
    assert (reader.read("a").count(), reader.read("b").count()) == (5, 1)
    assert reader.read("a", reader.versions()[0]).count() == 3
    assert reader.unused_folders() == []  # the run that made them has removed them


def test_only_kept_versions_stay_and_a_name_is_replaced(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path / "store"), keep=2)
    for name, rows in (("1", 1), ("2", 2), ("2", 3), ("3", 4)):
        with store.new_version(name) as new:
            new.write("t", spark.range(rows))
    assert [(v.name, store.read("t", v).count()) for v in store.versions()] == [("2", 3), ("3", 4)]
    assert len(os.listdir(tmp_path / "store" / "data")) == 2


def test_others_files_are_left_alone(spark, tmp_path):
    first = VersionedTables(spark, str(tmp_path / "store"), keep=1)
    with first.new_version("1") as new:
        new.write("t", spark.range(1))
    second = VersionedTables(spark, str(tmp_path / "store"), keep=1)
    with second.new_version("2") as new:
        new.write("t", spark.range(2))
    assert len(second.unused_folders()) == 1 and os.path.exists(second.unused_folders()[0])


def test_the_second_of_two_writers_is_refused(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path / "store"))
    with pytest.raises(ConcurrentChange), store.new_version("slow") as slow:
        with VersionedTables(spark, store.root).new_version("fast") as fast:
            fast.write("t", spark.range(2))
        slow.write("t", spark.range(1))
    assert store.current().name == "fast"


def test_changes_between_nights(spark, tmp_path):
    """Made-up rows: one changed, one of two equal rows gone, one new, and missing values in different places."""
    store = VersionedTables(spark, str(tmp_path / "store"))
    for night, rows in (("2026-06-30", [(1, "a"), (1, "a"), (2, "b"), (None, "c")]), ("2026-07-01", [(1, "a"), (2, "x"), (3, "d"), (None, "c"), (4, None)])):
        with store.new_version(night) as new:
            new.write("t", spark.createDataFrame(rows, "n int, s string"))
    found = [tuple(r)[1:] for r in nights.nightly_changes(store, ("t",)).orderBy("run_date").collect()]
    assert found == [("t", 4, 4, 0), ("t", 5, 3, 2)]


def test_publishing_a_night_again_changes_nothing(spark, tmp_path, sf0001):
    store = VersionedTables(spark, str(tmp_path / "store"))
    for _ in range(2):
        nights.publish_night(jobs.nightly_load(spark, sf0001), store, "2026-07-01")
        assert [v.name for v in store.versions()] == ["2026-07-01"]
        assert bag(store.read("fact_sales")) == bag(jobs.nightly_load(spark, sf0001).fact_sales)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sources(request, spark):
    return ShopSources.from_folder(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def test_replay_equals_a_first_load_with_the_new_rate(spark, tmp_path, sources, stops):
    first = NightlyLoad(sources)
    completed = NightlyLoad(sources.replace(exchange_rates=replay.with_rate(sources.exchange_rates, "CHF", 1.12)))
    store = VersionedTables(spark, str(tmp_path / "store"))
    replay.store_sales_and_quarantine(first, store, "first")
    stops()
    with pytest.raises(Stopped):
        replay.replay_rejected_orders(completed, store, "CHF")
    assert bag(store.read("fact_sales").drop("replayed")) == bag(first.fact_sales)
    rejected = {r.line_no for r in first.orders_tagged.where("reject_reason IS NOT NULL").collect()}
    expected = bag(completed.fact_sales)
    still = bag(completed.orders_tagged.where("reject_reason IS NOT NULL").select("line_no", "reject_reason"))
    for _ in range(2):  # the second run finds nothing more
        found = replay.replay_rejected_orders(completed, store, "CHF")
        assert bag(found.drop("replayed")) == expected
        assert all(r.replayed == (r.line_no in rejected) for r in found.collect())
        assert bag(store.read("orders_quarantine").select("line_no", "reject_reason")) == still


def test_a_known_rate_stays(spark):
    rates = spark.createDataFrame([({"EUR": 1.1, "CHF": None},)], "rates map<string,double>")
    assert replay.with_rate(rates, "CHF", 1.12).first().rates == {"EUR": 1.1, "CHF": 1.12}
    assert replay.with_rate(rates, "EUR", 5.0).first().rates == {"EUR": 1.1, "CHF": None}
    assert replay.with_rate(rates, "GBP", 1.3).first().rates == {"EUR": 1.1, "CHF": None, "GBP": 1.3}


def test_erased_customers_are_gone_and_totals_stay(spark, tmp_path, sources, stops):
    load = NightlyLoad(sources, as_of=REPORT_AS_OF)
    store = VersionedTables(spark, str(tmp_path / "store"), keep=1)
    nights.publish_night(load, store, "2026-07-01")
    before = {t: store.read(t).collect() for t in ("fact_sales", "dim_customers", "feature_customers")}
    kpis = [f(store.read("fact_sales")).collect() for f in (reports.total_revenue, reports.return_rate_kpi)]
    ids = {r.customer_id for r in before["dim_customers"] if r.customer_id.endswith("7")} | {"NOBODY"}
    privacy.request_erasure(store, spark.createDataFrame([(i,) for i in ids] * 2, "customer_id string"))
    stops()
    with pytest.raises(Stopped):
        privacy.complete_erasures(store)
    assert store.read("fact_sales").where(F.col("customer_id").isin(*ids)).count() == sum(r.customer_id in ids for r in before["fact_sales"])

    found = {r.customer_id: tuple(r)[1:] for r in privacy.complete_erasures(store).collect()}
    count = lambda table: Counter(r.customer_id for r in before[table])
    customers, features, sales = map(count, ("dim_customers", "feature_customers", "fact_sales"))
    assert found == {i: (customers[i], features[i], sales[i]) for i in ids}
    for table in before:
        left = store.read(table).collect()
        assert not ids & {r.customer_id for r in left}
        others = lambda rows: Counter(r for r in rows if r.customer_id and r.customer_id not in ids)
        assert others(left) == others(before[table])
    assert kpis == [f(store.read("fact_sales")).collect() for f in (reports.total_revenue, reports.return_rate_kpi)]

    privacy.request_erasure(store, spark.createDataFrame([("NOBODY",), ("LATER",)], "customer_id string"))
    assert {r.customer_id for r in privacy.complete_erasures(store).collect()} == ids | {"LATER"}


def test_a_customer_gets_all_lines_and_no_one_elses(spark, sources):
    load = NightlyLoad(sources)
    ids = [r.customer_id for r in load.dim_customers.select("customer_id").distinct().collect()]
    wanted = {i for i in ids if i.endswith("7")}
    found = privacy.customer_records(load, spark.createDataFrame([(i,) for i in wanted], "customer_id string")).collect()

    text = lambda x: None if x is None else str(x).lower() if isinstance(x, bool) else x
    expected, owner = Counter(), {}
    for source, raw, cleaned in (("customers", sources.customers, load.customers), ("orders", sources.orders, load.orders), ("web_events", sources.web_events, load.web_events)):
        owners = {r.line_no: r.customer_id for r in cleaned.collect()}
        for r in raw.collect():
            if owners[r.line_no] in wanted:
                values = [v for k, v in r.asDict().items() if k != "line_no"]
                if source == "customers":
                    values[4:5] = tuple(r.address) if r.address else (None, None)
                expected[owners[r.line_no], source, r.line_no, tuple(map(text, values))] += 1
    for r in sorted(load.orders.collect(), key=lambda r: r.line_no):
        if r.order_id is not None and r.customer_id is not None:
            owner.setdefault(r.order_id, r.customer_id)
    for r in sources.returns.collect():
        cleaned = (r.order_id or "").strip().upper()
        if owner.get(cleaned) in wanted:
            expected[owner[cleaned], "returns", None, tuple(r)] += 1
    assert Counter((r.customer_id, r.source, r.line_no, tuple(r.record)) for r in found) == expected
