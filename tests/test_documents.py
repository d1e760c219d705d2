"""Document collections: nested records come back as they were, and appends count whole or not at all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercato.config import scratch_path
from mercato.plans.messages import append_new_customers
from mercato.schemas import CUSTOMERS, ORDERS
from mercato.sources import documents
from mercato.sources import lake as L
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customers_come_back_equal_and_new_ones_once(spark, folder):
    customers = spark.read.parquet(f"{data_dir(folder)}/customers.parquet")
    log = spark.read.parquet(f"{data_dir(folder)}/topic_messages.parquet")
    collection = documents.DocumentCollection(scratch_path(spark, "documents"), CUSTOMERS)
    assert collection.append(customers) == customers.count()
    assert _rows(collection.read(spark)) == _rows(customers)
    lake = scratch_path(spark, "lake")
    first = _rows(append_new_customers(log, collection, lake))
    assert len(first) > customers.count() and set(_rows(customers)) <= set(first)
    assert _rows(append_new_customers(log, collection, lake)) == first


def test_text_nulls_and_nested_nulls_stay(spark):
    # Made-up documents with what JSON could change.
    rows = [("1", "", "  \t\"\\", None, None, None, None), ("2", None, "007", "1.50", "x", (None, None, None), "2020-01-01 00:00:00"), ("3", "é", "null", "", "", ("", "a", None), "")]
    collection = documents.DocumentCollection(scratch_path(spark, "documents"), CUSTOMERS)
    collection.append(spark.createDataFrame(rows, CUSTOMERS))
    assert _rows(collection.read(spark)) == _rows(spark.createDataFrame(rows, CUSTOMERS))


def test_a_stopped_append_and_damaged_lines(spark, monkeypatch):
    collection = documents.DocumentCollection(scratch_path(spark, "documents"), ORDERS)
    assert collection.read(spark).count() == 0
    rows = spark.createDataFrame([("1", *[None] * 11), ("2", *[None] * 11)], ORDERS)
    sink = documents.document_sink

    def stops(*args):
        sink(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(documents, "document_sink", stops)
    with pytest.raises(RuntimeError):
        collection.append(rows, "_id")
    assert collection.read(spark).count() == 0
    monkeypatch.setattr(documents, "document_sink", sink)
    assert [collection.append(rows, "_id") for _ in range(2)] == [2, 0]
    spark.createDataFrame([('{"_id": "3", "quan',), ("soon",)], "line string").write.mode("append").text(collection._path(collection.deliveries(spark)[0]))
    assert sorted(r[0] for r in collection.read(spark).select("_id").collect()) == ["1", "2"]
    assert sorted(r.line for r in collection.damaged(spark).collect()) == ["soon", '{"_id": "3", "quan']


def test_one_year_is_extracted_from_documents(spark):
    purchases = spark.read.parquet(f"{data_dir('odd')}/purchases.parquet")
    collection = documents.DocumentCollection(scratch_path(spark, "documents"), ORDERS)
    for part in purchases.randomSplit([1.0, 2.0], 1):
        collection.append(part)
    lake = scratch_path(spark, "lake")
    other = _rows(L.extract_order_year(collection, lake, 2020))
    expected = _rows(L.orders_with_year(purchases).where("year = 2021").drop("year"))
    for _ in range(2):
        assert _rows(L.extract_order_year(collection, lake, 2021)) == expected
    assert _rows(L.read_order_year(spark, lake, 2020)) == other
    plan = collection.read(spark).where(documents.in_year("order_date", 2021))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_date,2021-01-01 00:00:00)" in plan
    assert L.read_order_lake(spark, lake).where(F.col("year") == 2019).count() == 0
