"""Refreshing a loaded warehouse, and publishing its reports together."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from mercato.config import scratch_path
from mercato.plans import publish, refresh, reports
from mercato.plans import warehouse as W
from mercato.plans.load import WarehouseLocation, load_warehouse
from mercato.schemas import CUSTOMERS, INVENTORY, ORDERS, PRODUCTS, TOPIC_LOG
from mercato.sources import lake as L
from mercato.streaming import ingest
from tests.conftest import data_dir

BASE = {"customers": "customers", "products": "products", "inventory": "inventory", "orders": "purchases"}


def _land(spark, store, log):
    ingest.start_landing(spark, ingest.LogSource(log, max_per_trigger=100), store, scratch_path(spark, "checkpoint")).awaitTermination()


def _table(spark, at, name, key):
    return sorted(tuple(r) for r in at.read(spark, name).orderBy(key).collect())


@pytest.fixture
def small(spark):
    """A made-up shop: the order o2 waits for its customer c2, o3 for its product p2, and o4 for any price of its category."""
    day = "2020-01-01 00:00:00"
    customers = spark.createDataFrame([("c1", "Ann", "a@example.com", "1", "Female", None, day)], CUSTOMERS)
    products = spark.createDataFrame([("p1", "Pen", None, "office", None, 2.0, 5, 4.0, day), ("p3", "Cup", None, "kitchen", None, None, 5, 4.0, day)], PRODUCTS)
    inventory = spark.createDataFrame([], INVENTORY)
    order = lambda i, c, p: (i, c, day, "Completed", p, None, 2, None, 0.0, None, None, None)
    purchases = spark.createDataFrame([order("o1", "c1", "p1"), order("o2", "c2", "p1"), order("o2", "c2", "p1"), order("o3", "c1", "p2"), order("o4", "c1", "p3"), order("o5", "c9", "p1")], ORDERS)
    tables = {"customers": customers, "products": products, "inventory": inventory, "purchases": purchases}
    at, lake = WarehouseLocation(scratch_path(spark, "warehouse")), scratch_path(spark, "lake")
    load_warehouse(spark, tables, lake, at.root)
    store = ingest.LandingStore(scratch_path(spark, "landing"), {t: tables[n] for t, n in BASE.items()}, buckets=2)
    return at, lake, store


def test_late_customers_and_products_bring_their_orders(spark, small):
    at, lake, store = small
    day = "2020-01-01 00:00:00"
    first = _table(spark, at, "fact_orders", "order_key")
    assert [r[1] for r in first] == ["o1"]

    def sent(offset, topic, **fields):
        return (topic, 0, offset, b"k", json.dumps(fields).encode(), None)

    log = scratch_path(spark, "log")
    messages = [
        sent(0, "customers", _id="c2", customer_name="Bo", sex="Male", create_at=day), sent(1, "customers", _id="c1", customer_name="Changed", sex="Male", create_at=day),
        sent(2, "products", _id="p2", product_name="Pot", category="kitchen", price=3.0, stock_quantity=1, rating=5.0, create_at=day),
        sent(3, "orders", _id="o6", customer_id="c2", product_id="p2", order_date=day, quantity=1), sent(4, "orders", _id="o1", customer_id="c1", product_id="p1", order_date=day, quantity=9),
        sent(5, "orders", _id="o7", customer_id="c8", product_id="p1", order_date=day, quantity=1), sent(6, "orders", _id="o8", customer_id="c1", product_id="p1", order_date="never", quantity=1),
    ]
    spark.createDataFrame(messages, TOPIC_LOG).write.parquet(log)
    _land(spark, store, log)
    found = {r.table_name: tuple(r)[1:] for r in refresh.refresh_warehouse(spark, store, at, lake).collect()}
    assert found == {"dim_customers": (1, 2, 0), "dim_products": (1, 3, 0), "dim_categories": (2, 2, 0), "fact_orders": (1, 5, 2)}
    fact = _table(spark, at, "fact_orders", "order_key")
    assert fact[:1] == first and [r[1] for r in fact] == ["o1", "o2", "o3", "o4", "o6"]
    assert {r._id: r.reason for r in refresh.waiting_orders(spark, at).collect()} == {"o5": "no_customer_key", "o7": "no_customer_key"}
    assert L.read_order_lake(spark, lake).count() == 8  # o2 was landed twice, and o8 has no date

    # The rest of its customers arrives, and only then does anything change again.
    again = {r.table_name: tuple(r)[1:] for r in refresh.refresh_warehouse(spark, store, at, lake).collect()}
    assert again == {"dim_customers": (2, 2, 0), "dim_products": (3, 3, 0), "dim_categories": (2, 2, 0), "fact_orders": (5, 5, 2)}
    assert _table(spark, at, "fact_orders", "order_key") == fact and L.read_order_lake(spark, lake).count() == 8
    spark.createDataFrame([sent(10, "customers", _id="c9", customer_name="Cy", sex="Male", create_at=day)], TOPIC_LOG).write.mode("append").parquet(log)
    _land(spark, store, log)
    last = {r.table_name: tuple(r)[1:] for r in refresh.refresh_warehouse(spark, store, at, lake).collect()}
    assert last["dim_customers"] == (2, 3, 0) and last["fact_orders"] == (5, 6, 1)
    assert _table(spark, at, "fact_orders", "order_key")[:5] == fact


def test_refresh_and_reports_of_the_landed_tables(spark):
    folder = data_dir("sf0.001")
    tables = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in BASE.values()}
    at, lake = WarehouseLocation(scratch_path(spark, "warehouse")), scratch_path(spark, "lake")
    load_warehouse(spark, tables, lake, at.root)
    before = {n: at.read(spark, n).persist() for n in refresh.DIMENSIONS + ("fact_orders",)}
    counts = {n: t.count() for n, t in before.items()}
    store = ingest.LandingStore(scratch_path(spark, "landing"), {t: tables[n] for t, n in BASE.items()})
    log = scratch_path(spark, "log")
    spark.read.parquet(f"{folder}/topic_messages.parquet").write.parquet(log)
    _land(spark, store, log)
    rows = {r.table_name: r for r in refresh.refresh_warehouse(spark, store, at, lake).collect()}

    # A first load of everything that has landed accepts the same orders and customers.
    now = store.tables(spark)
    fresh = W.build_warehouse(spark, now["customers"], now["products"], now["purchases"])
    ids = lambda df, c: {r[0] for r in df.select(c).collect()}
    assert ids(at.read(spark, "fact_orders"), "order_id") == ids(fresh.fact_orders, "order_id")
    assert ids(at.read(spark, "dim_customers"), "customer_id") == ids(fresh.dim_customers, "customer_id")
    assert rows["fact_orders"].n_rejected == fresh.rejects["fact_orders"].count()
    for name, table in before.items():
        assert rows[name].n_before == counts[name] and table.join(at.read(spark, name), table.columns, "left_anti").count() == 0

    wh, root = at.warehouse(spark), scratch_path(spark, "reports")
    assert publish.current_version(spark, root) is None
    publish.publish_reports(wh, root)
    for name, (_, _, _) in publish.REPORTS.items():
        expected = sorted(tuple(r) for r in getattr(reports, name)(wh).collect())
        assert sorted(tuple(r) for r in publish.read_report(spark, root, name).collect()) == expected
    found = publish.published_reports(spark, root)
    first = sorted(map(tuple, found.collect()))
    sums = {r.report: r.s for r in found.groupBy("report").agg(F.sum("value").alias("s")).collect()}
    assert sums["orders_by_method"] == sums["orders_by_payment"] == wh.fact_orders.count()
    publish.publish_reports(wh, root)
    assert sorted(map(tuple, publish.published_reports(spark, root).collect())) == first


def test_a_publication_that_stops_changes_nothing(spark, small, monkeypatch):
    at, _, _ = small
    root = scratch_path(spark, "reports")
    version = publish.publish_reports(at.warehouse(spark), root)

    def fails(wh, sums=None):
        raise RuntimeError("stopped")

    monkeypatch.setitem(publish.REPORTS, "revenue_by_product", (fails, "product_name", "total_revenue"))
    with pytest.raises(RuntimeError):
        publish.publish_reports(at.warehouse(spark), root)
    assert publish.current_version(spark, root)[0] == version
