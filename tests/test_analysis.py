"""Reports on stock, customers, suppliers and categories, with results worked out by hand or another way."""

from __future__ import annotations

import shutil
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from mercato import jobs
from mercato.plans import analysis
from mercato.plans.warehouse import Warehouse
from mercato.schemas import TOPIC_LOG
from tests.conftest import data_dir


def test_latest_count_decides(spark):
    # Made-up counts: the second of "a" is later, both of "b" are at one time, "c" agrees, and "d" has no valid time.
    rows = [("1", "a", 5, "2020-01-01 00:00:00"), ("2", "a", 7, "2020-01-02 00:00:00"), ("3", "b", 1, "2020-01-01 00:00:00"), ("4", "b", 2, "2020-01-01 00:00:00"), ("5", "c", 9, "2020-01-01 00:00:00"), ("6", "d", 9, "soon")]
    inventory = spark.createDataFrame(rows, "_id string, product_id string, quantity_available int, last_updated string")
    products = spark.createDataFrame([(p, p, 9) for p in "abcde"], "_id string, product_name string, stock_quantity int")
    got = {r["product_id"]: r["difference"] for r in analysis.inventory_vs_stock(inventory, products).collect()}
    assert got == {"a": -2, "b": -7}


def test_reports_follow_a_file_that_is_replaced(spark, tmp_path):
    names = ("customers", "products", "inventory", "purchases")
    for name in names:
        shutil.copy(f"{data_dir('sf0.001')}/{name}.parquet", tmp_path)
    count = lambda: jobs.customers_by_city(spark, str(tmp_path)).agg(F.sum("number_customer")).first()[0]
    before = count()
    path = tmp_path / "customers.parquet"
    some = pq.read_table(path).slice(0, 20)
    path.chmod(0o644)
    pq.write_table(some, path)
    assert 0 < count() <= 20 < before


def test_every_good_supplier_message_covers_a_brand(spark):
    """Made-up messages: a supplier that is sent again under another name."""
    fact = spark.createDataFrame([(1, Decimal(5)), (2, Decimal(7)), (3, Decimal(9))], "product_key int, total_price decimal(15,2)")
    products = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "product_key int, brand string")
    rows = [("suppliers", 0, i, b"k", text, None) for i, text in enumerate([b'{"_id": "s", "name": "x"}', b'{"_id": "s", "name": "y"}', b'{"_id": "t", "name": 3}', b'{"name": "z"}'])]
    found = analysis.supplier_brand_coverage(Warehouse(None, products, None, None, fact), spark.createDataFrame(rows, TOPIC_LOG)).collect()
    assert [tuple(r) for r in found] == [("z", 1, 1, Decimal(9))]


def test_totals_agree(spark):
    folder = data_dir("sf0.001")
    shares = jobs.revenue_by_category_year_share(spark, folder)
    assert all(abs(r["s"] - 100) < 1e-9 for r in shares.groupBy("year").agg(F.sum("share_pct").alias("s")).collect())
    fact = jobs.published(spark, folder).fact_orders
    assert shares.agg(F.sum("revenue")).first()[0] == fact.agg(F.sum("total_price")).first()[0]
    lag = jobs.customer_first_order_lag(spark, folder)
    customers = jobs.clean_customers(spark, folder).where("create_at IS NOT NULL")
    assert lag.agg(F.sum("n_customers")).first()[0] == customers.count()
    assert lag.where("n_early > n_orders OR n_buyers > n_customers").count() == 0
    brands = jobs.supplier_brand_coverage(spark, folder)
    assert brands.count() == brands.select("brand").distinct().count() and brands.where("brand = 'No Brand'").count() == 1
