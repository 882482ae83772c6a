"""Laws of the load on the dirty tables, and checks of the physical plans."""

from pyspark.sql import functions as F

from cartflow import jobs
from cartflow.plans import reports
from cartflow.plans.normalize import normalize_orders
from cartflow.sources.tables import read_source


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_every_line_is_kept_or_rejected_once(spark, odd):
    load = jobs.nightly_load(spark, odd)
    for source, tagged in (("orders", load.orders_tagged), ("products", load.products_tagged),
                           ("customers", load.customers_tagged), ("web_events", load.web_tagged)):
        raw = read_source(spark, odd, source)
        assert tagged.count() == raw.count()
        assert tagged.select("line_no").distinct().count() == raw.count()


def test_normalisation_is_idempotent(spark, odd):
    once = normalize_orders(read_source(spark, odd, "orders"))
    twice = normalize_orders(once)
    assert once.exceptAll(twice).count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd):
    from cartflow.plans.load import NightlyLoad
    from cartflow.sources.tables import ShopSources

    sources = ShopSources.from_folder(spark, odd)
    shuffled = sources.replace(orders=sources.orders.repartition(7, "customer_id"),
                               web_events=sources.web_events.repartition(5))
    a = NightlyLoad(sources, as_of="2026-07-01").fact_sales
    b = NightlyLoad(shuffled, as_of="2026-07-01").fact_sales
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fact_keys_exist_in_dimensions(spark, odd):
    load = jobs.nightly_load(spark, odd)
    fact = load.fact_sales
    assert fact.join(load.dim_customers, "customer_id", "left_anti").count() == 0
    assert fact.join(load.dim_products, "product_id", "left_anti").count() == 0


def test_reports_add_up_to_the_total(spark, odd):
    load = jobs.nightly_load(spark, odd)
    fact = load.fact_sales
    total = fact.agg(F.sum(F.col("net_revenue").cast("decimal(38,12)"))).first()[0]
    for by in ("price_tier", "order_date"):
        parts = fact.groupBy(by).agg(F.sum(F.col("net_revenue").cast("decimal(38,12)")).alias("s"))
        assert parts.agg(F.sum("s")).first()[0] == total
    assert round(reports.total_revenue(fact).first()[0], 2) == round(float(total), 2)


def test_cast_column_fails_loudly_naming_the_column(spark, odd):
    import pytest

    with pytest.raises(Exception, match="quantity"):
        jobs.cast_column(spark, odd).collect()


def test_no_python_udf_or_cartesian_product_in_core_plans(spark, odd):
    for job in (jobs.validate_orders, jobs.fact_sales, jobs.feature_customers, jobs.revenue_by_country,
                jobs.cart_abandonment_by_customer, jobs.customer_event_list, jobs.late_order_lines):
        plan = plan_text(job(spark, odd))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_order_scan_reads_only_needed_columns(spark, odd):
    plan = plan_text(jobs.distinct_currencies(spark, odd))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "shop_orders" in line]
    assert scans and all("ReadSchema: struct<currency:string>" in s for s in scans)


def test_late_lines_row_window_is_partitioned_by_block(spark, odd):
    plan = plan_text(jobs.late_order_lines(spark, odd))
    row_windows = [line for line in plan.splitlines() if "Window [max(" in line and "_block" in line]
    assert row_windows, plan


def test_first_lines_of_hot_ids_are_found_without_gathering_their_lines(spark):
    from cartflow.plans.validate import first_line_flag

    # Made-up lines: a third carry a null id, a third one hot id, the rest unique ids.
    rows = [(i, None if i % 3 == 0 else ("HOT" if i % 3 == 1 else f"O{i}")) for i in range(6000)]
    lines = spark.createDataFrame(rows, "line_no bigint, order_id string")
    marked = first_line_flag(lines)
    flagged = marked.collect()
    first = {r["line_no"] for r in flagged if r["is_first"]}
    assert len(flagged) == 6000
    assert first == {0, 1} | {i for i in range(6000) if i % 3 == 2}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        by_id = [line for line in plan_text(first_line_flag(lines)).splitlines() if "hashpartitioning(" in line]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only the pre-aggregated ids are dealt by id; the lines are dealt by their unique number.
    assert any("hashpartitioning(line_no" in line for line in by_id), by_id


def test_lines_meet_unknown_ids_where_they_are_read(spark, monkeypatch):
    from cartflow.plans import validate

    # Made-up log lines: every third customer and every fifth product is not listed.
    rows = [(i, f"C{i % 3}", f"P{i % 5}") for i in range(300)] + [(300, None, "P1"), (301, "C1", None)]
    lines = spark.createDataFrame(rows, "line_no bigint, customer_id string, product_id string")
    customers = spark.createDataFrame([("C1",), ("C2",), ("C2",), (None,)], "customer_id string")
    products = spark.createDataFrame([(f"P{i}",) for i in range(1, 5)], "product_id string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        tagged = validate.tag_web_events(lines, customers, products)
        assert "hashpartitioning(" not in plan_text(tagged)
        monkeypatch.setattr(validate, "BROADCAST_IDS", 0)  # too many unknown ids to send
        dealt = validate.tag_web_events(lines, customers, products)
        assert "hashpartitioning(" in plan_text(dealt)
        reasons = {r["line_no"]: r["reject_reason"] for r in tagged.collect()}
        assert reasons == {r["line_no"]: r["reject_reason"] for r in dealt.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    kept = {i for i, reason in reasons.items() if reason is None}
    assert len(reasons) == len(rows) and kept == {i for i in range(300) if i % 3 and i % 5}


def test_running_the_load_twice_changes_nothing(spark, odd):
    from cartflow.sinks.tables import TableStore

    first = {r["table_name"]: r["rows"] for r in jobs.etl_run(spark, odd).collect()}
    store = TableStore(spark)
    fact_once = store.read("fact_sales").collect()
    second = {r["table_name"]: r["rows"] for r in jobs.etl_run(spark, odd).collect()}
    assert first == second
    assert set(first) == {"fact_sales", "dim_customers", "dim_products", "feature_customers", "rejects"}
    assert sorted(store.read("fact_sales").collect()) == sorted(fact_once)
    log = spark.read.json(f"{store.root}/reject_log")
    assert log.count() == first["rejects"] == jobs.reject_log(spark, odd).count()
    assert {"logged_at", "level", "table_name", "line_no", "reject_reason", "run_id"} <= set(log.columns)
