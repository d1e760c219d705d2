"""Warehouse runs: reruns change nothing, strict mode fails, incremental loads keep keys."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from mercato import jobs
from mercato.plans.load import LoadCheckError, WarehouseLocation, load_warehouse
from mercato.sources import lake as L
from tests.conftest import data_dir


def _tables(spark, folder):
    return {n: spark.read.parquet(f"{data_dir(folder)}/{n}.parquet") for n in ("customers", "products", "inventory", "purchases")}


def test_rerun_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="mercato-load-")
    t = _tables(spark, "odd")
    first = sorted(tuple(r) for r in load_warehouse(spark, t, f"{root}/lake", f"{root}/wh").collect())
    loc = WarehouseLocation(f"{root}/wh")
    snap = {n: sorted(tuple(r) for r in loc.read(spark, n).collect()) for n in ("dim_customers", "fact_orders", "dim_categories")}
    second = sorted(tuple(r) for r in load_warehouse(spark, t, f"{root}/lake", f"{root}/wh").collect())
    assert first == second
    for name, rows in snap.items():
        assert sorted(tuple(r) for r in loc.read(spark, name).collect()) == rows
    fact = loc.read(spark, "fact_orders")
    assert fact.select(F.max("order_key")).first()[0] == fact.count()


def test_strict_mode_fails_on_rejects(spark):
    root = tempfile.mkdtemp(prefix="mercato-strict-")
    with pytest.raises(LoadCheckError):
        load_warehouse(spark, _tables(spark, "odd"), f"{root}/lake", f"{root}/wh", strict=True)
    assert not os.path.exists(f"{root}/wh/fact_orders")


def test_lake_years_and_pruning(spark):
    root = tempfile.mkdtemp(prefix="mercato-lake-")
    t = _tables(spark, "sf0.01")
    counts = {(r["dataset"], r["year"]): r["n_rows"] for r in L.extract_to_lake(spark, t, root).collect()}
    orders = sum(v for (d, _), v in counts.items() if d in ("orders", "orders_skipped"))
    assert orders == t["purchases"].count()
    one_year = L.read_order_year(spark, root, 2019)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2019)" in plan
    assert one_year.count() == counts[("orders", 2019)]
    before = {r["year"]: r["n_rows"] for r in L.year_counts(spark, root).collect()}
    L.rewrite_order_year(t["purchases"], root, 2020)
    L.rewrite_order_year(t["purchases"], root, 2020)
    assert {r["year"]: r["n_rows"] for r in L.year_counts(spark, root).collect()} == before


def test_empty_collections_are_extracted(spark):
    root = tempfile.mkdtemp(prefix="mercato-lake-")
    for empty in ({n: t.limit(0) for n, t in _tables(spark, "odd").items()}, {n: spark.createDataFrame([], t.schema) for n, t in _tables(spark, "odd").items()}):
        counts = L.extract_to_lake(spark, empty, root).collect()
        assert len(counts) == 13 and not any(r["n_rows"] for r in counts)


def test_incremental_loads(spark):
    folder = data_dir("sf0.01")
    dim = jobs.incremental_customer_load(spark, folder)
    keys = [r[0] for r in dim.select("customer_key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    first = jobs.load_dim_customers(spark, folder)
    kept = first.join(dim, list(first.columns), "left_anti").count()
    assert kept == 0  # every first-load row survives unchanged
    new_fact = jobs.incremental_fact_load(spark, folder)
    loaded = spark.read.parquet(f"{data_dir('sf0.01')}/purchases.parquet").select("_id")
    assert new_fact.join(loaded, new_fact.order_id == loaded._id, "left_semi").count() == 0
    first_fact_max = jobs.load_fact_orders(spark, folder).count()
    okeys = sorted(r[0] for r in new_fact.select("order_key").collect())
    assert okeys == list(range(first_fact_max + 1, first_fact_max + 1 + len(okeys)))


def test_no_python_udfs_in_plans(spark):
    folder = data_dir("sf0.001")
    for job in (jobs.revenue_by_city, jobs.clean_orders, jobs.decode_order_messages, jobs.check_columns):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
