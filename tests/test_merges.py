"""Merging batches into the stored tables, with rows made up for the tests."""

import uuid

import pytest

from cartflow.plans.incremental import TABLE, merge_customer_batch
from cartflow.sinks.tables import TableStore
from cartflow.sources.tables import CUSTOMERS_SCHEMA
from cartflow.streaming import orders as order_stream
from cartflow.streaming.batch_store import BatchStore


def customer(line_no, customer_id, name):
    values = {f.name: None for f in CUSTOMERS_SCHEMA} | {"line_no": line_no, "customer_id": customer_id, "name": name}
    return tuple(values[f.name] for f in CUSTOMERS_SCHEMA)


def test_the_customer_table_holds_one_row_for_each_id(spark):
    store = TableStore(spark, f"customers_{uuid.uuid4().hex}")
    first = spark.createDataFrame([customer(0, "C1", "ann"), customer(1, "C2", "bo"), customer(2, None, "cy")], CUSTOMERS_SCHEMA)
    second = spark.createDataFrame([customer(3, " c1", "anna"), customer(4, "C3", "di")], CUSTOMERS_SCHEMA)
    for batch in (first, second, first):
        merge_customer_batch(batch, store)
        stored = {r["customer_id"]: r["line_no"] for r in store.read(TABLE).collect()}
        assert store.read(TABLE).count() == len(stored)
    assert stored == {"C1": 3, "C2": 1, "C3": 4}


@pytest.fixture
def sales(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    names = order_stream.SALES_SCHEMA.fieldNames()
    for batch, rows in enumerate([[(0, "O1"), (1, "O2")], [(2, "O3")], [(3, "O4")]]):
        full = [tuple({"line_no": n, "order_id": o, "is_returned": o == "O2"}.get(c) for c in names) for n, o in rows]
        store.write("sales", spark.createDataFrame(full, order_stream.SALES_SCHEMA), batch)
    return store


def flags(store):
    return {r["order_id"]: r["is_returned"] for r in order_stream.stored_sales(store).collect()}


def test_late_returns_mark_their_stored_orders(spark, sales, tmp_path):
    untouched = sorted((tmp_path / "sales/batch_id=1").iterdir())
    returns = spark.createDataFrame([("O1",), ("O4",), ("O4",), ("O9",), (None,)], "order_id string")
    for _ in range(2):
        order_stream.mark_returned(sales, returns)
        assert order_stream.stored_sales(sales).count() == 4
        assert flags(sales) == {"O1": True, "O2": True, "O3": False, "O4": True}
    assert sorted((tmp_path / "sales/batch_id=1").iterdir()) == untouched
