"""Readers and stores with damaged, rearranged and missing inputs made up for these tests."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cartflow import jobs
from cartflow.config import DEFAULT_CONFIG
from cartflow.sinks.tables import TableStore
from cartflow.sources.tables import SOURCE_FILES, input_version
from cartflow.streaming.batch_store import BatchStore


def test_a_version_that_is_being_read_survives_the_next_write(spark, tmp_path):
    store = TableStore(spark, "versions_test", str(tmp_path), made_from="x")
    first = store.write("t", spark.range(3).withColumn("a", F.lit(1)))
    store.write("t", spark.range(0))
    assert first.count() == 3 and store.read("t").count() == 0 and store.read("t").columns == ["id"]
    assert store.is_current("t") and not TableStore(spark, "versions_test", str(tmp_path), made_from="y").is_current("t")


def test_a_table_never_goes_missing_while_it_is_replaced(spark, tmp_path, monkeypatch):
    store = TableStore(spark, "replace_test", str(tmp_path / "it's here"), made_from="a 'quoted' \\\\ name")
    nested = spark.range(3).withColumn("s", F.struct(F.lit(1).alias("odd name"), F.array(F.lit("x")).alias("b")))
    store.write("t", nested)
    statements, run = [], spark.sql

    def watched(statement, *rest, **named):
        assert store.exists("t") and store.read("t").count() in (3, 5)
        statements.append(statement)
        return run(statement, *rest, **named)

    monkeypatch.setattr(spark, "sql", watched)
    store.write("t", nested.unionByName(nested.limit(2)))
    assert statements and not any("DROP" in s for s in statements)
    assert store.read("t").count() == 5 and store.is_current("t")


def test_reports_see_files_that_changed_since_the_last_one(spark, sf0001, tmp_path):
    folder = tmp_path / "shop"
    folder.mkdir()
    for name, _ in SOURCE_FILES.values():
        shutil.copyfile(f"{sf0001}/{name}.parquet", folder / f"{name}.parquet")
    before = jobs.revenue_by_currency(spark, str(folder)).collect()
    stored = TableStore(spark).read("fact_sales").inputFiles()
    assert jobs.revenue_by_currency(spark, str(folder)).collect() == before
    assert TableStore(spark).read("fact_sales").inputFiles() == stored
    orders = pq.read_table(folder / "shop_orders.parquet")
    pq.write_table(orders.slice(0, len(orders) // 2), folder / "shop_orders.parquet")
    after = jobs.revenue_by_currency(spark, str(folder)).collect()
    assert after != before
    assert TableStore(spark).read("fact_sales").count() == jobs.fact_sales(spark, str(folder)).count()


def test_the_rules_are_part_of_the_input(spark, sf0001):
    version = input_version(spark, sf0001, DEFAULT_CONFIG)
    assert version == input_version(spark, sf0001, DEFAULT_CONFIG) != input_version(spark, sf0001, DEFAULT_CONFIG.with_as_of("2020-01-01"))


def test_an_unreadable_table_is_not_taken_for_an_empty_one(spark, tmp_path):
    store = BatchStore(spark, "nosuchscheme://" + str(tmp_path))
    with pytest.raises(Exception) as error:
        store.read("t", spark.range(1).schema).count()
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"
