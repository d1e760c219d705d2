"""Approximate reports stay inside their stated error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from mercato import jobs
from mercato.plans import approximate
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def wh(request, spark):
    return jobs.published(spark, data_dir(request.param))


def test_distinct_customers(wh):
    exact = (
        wh.fact_orders.join(wh.dim_customers, "customer_key")
        .groupBy("city")
        .agg(F.countDistinct("customer_key").alias("n"))
    )
    truth = {r["city"]: r["n"] for r in exact.collect()}
    got = {r["city"]: r["approx_customers"] for r in approximate.approx_distinct_customers_by_city(wh).collect()}
    assert set(got) == set(truth)
    for city, n in truth.items():
        assert abs(got[city] - n) <= 0.05 * n, city


def test_quantiles(wh):
    per_year: dict[int, list[float]] = {}
    rows = wh.fact_orders.join(wh.dim_date, "date_key").select("year", F.col("total_price").cast("double")).collect()
    for r in rows:
        per_year.setdefault(r[0], []).append(r[1])
    got = {r["year"]: r for r in approximate.approx_order_value_quantiles(wh).collect()}
    assert set(got) == set(per_year)
    for year, values in per_year.items():
        values.sort()
        n = len(values)
        assert got[year]["n_orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[year][col]
            lo = next(i for i, x in enumerate(values, 1) if x == v)
            hi = max(i for i, x in enumerate(values, 1) if x == v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (year, col)


def test_top_products(wh):
    n = wh.fact_orders.count()
    exact = wh.fact_orders.groupBy("product_key").count().join(wh.dim_products, "product_key")
    truth = {r["product_id"]: r["count"] for r in exact.collect()}
    tenth = sorted(truth.values(), reverse=True)[min(9, len(truth) - 1)]
    got = {r["product_id"]: r["approx_orders"] for r in approximate.approx_top_products(wh).collect()}
    assert len(got) <= 10
    for pid, est in got.items():
        assert abs(est - truth[pid]) <= 0.001 * n
    for pid, c in truth.items():
        if c > tenth + 0.002 * n:
            assert pid in got
