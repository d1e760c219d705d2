"""A small hand-worked warehouse: cleaning, imputation, keys, rejects and reports."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.functions.money import percent, to_money
from mercato.functions.timeparse import parse_timestamp
from mercato.plans import reports
from mercato.plans.warehouse import build_warehouse, check_columns, fact_rejects, load_dimensions
from mercato.schemas import CUSTOMERS, ORDERS, PRODUCTS

# Rows made up for this test.
CUSTOMER_ROWS = [
    ("c1", "Ann", "a@x.io", "1", "Female", ("s", "Ha Noi", "z"), "2018-01-01 00:00:00"),
    ("c2", None, None, None, "Male", None, "2018-01-01 00:00:00"),
    ("c3", "Ann", "b@x.io", "2", "Female", ("s", "Da Nang", None), "2019-02-30 00:00:00"),
    ("c4", "Ann", "c@x.io", "3", "Female", ("s", "Da Nang", None), "2019-03-01 00:00:00"),
]
PRODUCT_ROWS = [
    ("p1", "Book", "A", "Books", None, 10.00, 5, 4.0, "2019-05-01 10:00:00"),
    ("p2", "Pen", None, "Books", None, 10.01, 7, 3.5, "2018-02-03 10:00:00"),
    ("p3", "Map", "A", "Books", None, None, 9, 2.0, "2020-01-01 10:00:00"),
    ("p4", "Kite", "B", "Toys", None, None, 1, 1.0, "2021-01-01 10:00:00"),
]
ORDER_ROWS = [
    ("o1", "c1", "2017-12-31 23:59:59", "Completed", "p1", "Book", 2, 10.0, 20.0, "Cash", "Express", None),
    ("o1", "c1", "2017-12-31 23:59:59", "Completed", "p1", "Book", 2, 10.0, 20.0, "Cash", "Express", None),
    ("o2", "c2", "2018-01-01 00:00:00", "Canceled", "p3", "Map", 3, None, 0.0, None, None, None),
    ("o3", "c9", "2019-06-01 10:00:00", "Completed", "p1", "Book", 1, 10.0, 10.0, "Cash", "Express", None),
    ("o4", "c1", "2021-06-01 10:00:00", "Completed", "p4", "Kite", 1, None, 0.0, "Cash", "Express", None),
    ("o5", "c4", "2020-02-29 12:00:00", "Completed", "p2", "Pen", 1, 9.0, 999.0, "Cash", "Express", None),
    ("o6", "c1", "2026-01-01 00:00:00", "Completed", "p1", "Book", 1, 10.0, 10.0, "Cash", "Express", None),
    ("o7", "c1", "2022-02-29 00:00:00", "Completed", "p1", "Book", 1, 10.0, 10.0, "Cash", "Express", None),
]


@pytest.fixture(scope="module")
def edge(spark):
    c = spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS)
    p = spark.createDataFrame(PRODUCT_ROWS, PRODUCTS)
    o = spark.createDataFrame(ORDER_ROWS, ORDERS)
    return spark, c, p, o, build_warehouse(spark, c, p, o)


def test_dimensions(edge):
    _, _, _, _, wh = edge
    cust = {r["customer_id"]: r for r in wh.dim_customers.collect()}
    assert sorted(cust) == ["c1", "c2", "c4"]  # c3 has an impossible sign-up date
    assert cust["c2"]["customer_name"] == "John Doe" and cust["c2"]["city"] == "VietNam"
    assert [cust[k]["customer_key"] for k in ("c1", "c2", "c4")] == [1, 2, 3]
    prod = {r["product_id"]: r for r in wh.dim_products.collect()}
    assert sorted(prod) == ["p1", "p2", "p3"]  # p4: its category has no known price
    assert prod["p2"]["brand"] == "No Brand"
    assert prod["p3"]["price"] == Decimal("10.01")  # mean 10.005 rounds half away from zero
    cats = {r["category_name"]: (r["category_key"], str(r["create_at"])) for r in wh.dim_categories.collect()}
    assert cats == {"Books": (1, "2018-02-03"), "Toys": (2, "2021-01-01")}


def test_fact_and_rejects(edge):
    spark, c, p, o, wh = edge
    fact = {r["order_id"]: r for r in wh.fact_orders.collect()}
    assert sorted(fact) == ["o1", "o2", "o5"]
    assert [fact[k]["order_key"] for k in ("o1", "o2", "o5")] == [1, 2, 3]
    assert fact["o1"]["total_price"] == Decimal("20.00") and fact["o1"]["date_key"] == 20171231
    assert fact["o2"]["total_price"] == Decimal("30.02")  # 3 x 10.005, rounded once
    assert (fact["o2"]["payment_method"], fact["o2"]["method"]) == ("Cash", "Buy in store")
    assert fact["o5"]["total_price"] == Decimal("9.00")
    dims = load_dimensions(spark, c, p)
    rejects = {r["order_id"]: r["reason"] for r in fact_rejects(o, p, dims).collect()}
    assert rejects == {"o3": "no_customer_key", "o4": "no_product_key"}


def test_reports(edge):
    _, _, _, _, wh = edge
    by_city = {r["city"]: r["revenue"] for r in reports.revenue_by_city(wh).collect()}
    assert by_city == {"VietNam": Decimal("30.02"), "Ha Noi": Decimal("20.00"), "Da Nang": Decimal("9.00")}
    assert [tuple(r) for r in reports.top_customers(wh).collect()] == [("Ann", Decimal("29.00"))]
    shares = {r["method"]: r["pct"] for r in reports.order_share_by_method(wh).collect()}
    assert shares == {"Express": 66.7, "Buy in store": 33.3}


def test_column_checks(edge):
    _, c, p, _, _ = edge
    found = {(r["natural_id"], r["column_name"], r["rule"]) for r in check_columns(c, p).collect()}
    assert found == {("c3", "create_at", "not_null"), ("p4", "price", "not_null")}


def test_strict_time_and_money(spark):
    df = spark.createDataFrame(
        [("2024-02-29 23:59:59", 1.005, 1, 8), ("2023-02-29 00:00:00", 2.675, 1, 3), ("2023-01-01T00:00:00", 1e20, 0, 0)],
        "s string, x double, n long, d long",
    )
    rows = df.select(
        parse_timestamp("s").alias("t"), to_money("x", 10).alias("m"), percent(F.col("n"), F.col("d"), 1).alias("p")
    ).collect()
    assert rows[0]["t"] is not None and rows[1]["t"] is None and rows[2]["t"] is None
    assert [r["m"] for r in rows] == [Decimal("1.01"), Decimal("2.68"), None]
    assert [r["p"] for r in rows] == [12.5, 33.3, None]
