"""Runnable jobs: each takes a session and the folder of landed tables.

The folder holds one Parquet dataset per landed collection (``customers``,
``products``, ``inventory``, ``purchases``, ``topic_messages``).  Jobs that
write (the lake, the warehouse, rejects) put their output in a fresh folder
under the session's checkpoint root unless ``out`` names one; that root is
shared storage on a cluster.

Report jobs run against a published warehouse.  The warehouse for a folder is
loaded once per application (by :func:`warehouse_for`), and again when a file
of the folder is added, removed or replaced; every report reads it back from Parquet.  A report can
also name a published warehouse of its own, and then nothing is loaded.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato import config as C
from mercato.config import scratch_path
from mercato.operators import cleaning
from mercato.operators.keys import current_max_key
from mercato.operators.quality import duplicate_keys
from mercato.plans import accounts, analysis, approximate, messages, reconcile, reports
from mercato.plans import warehouse as W
from mercato.plans.layout import cluster_tables, lookup_column_stats
from mercato.plans.load import WarehouseLocation, load_star_schema, load_warehouse as _load_warehouse
from mercato.plans.load import new_customers_from_log, new_orders_from_log
from mercato.sources import lake as L
from mercato.sources.tables import file_state, read_table, row_counts as _row_counts, table_path
from mercato.sources.topics import TopicSink

ENTITY_TABLES = ("customers", "products", "inventory", "purchases")


def landed(spark: SparkSession, folder: str, names=ENTITY_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


# -- the published warehouse, once per application -----------------------------

_PUBLISHED: dict[tuple, tuple[str, str]] = {}


def warehouse_for(
    spark: SparkSession, folder: str, load_date: _dt.date = C.DEFAULT_LOAD_DATE
) -> tuple[WarehouseLocation, str]:
    """Location of the warehouse (and lake) loaded from ``folder``'s present files in this application."""
    key = (spark.sparkContext.applicationId, folder, str(load_date), file_state(spark, [table_path(folder, n) for n in ENTITY_TABLES]))
    if key not in _PUBLISHED:
        lake = scratch_path(spark, "lake")
        root = scratch_path(spark, "warehouse")
        _load_warehouse(spark, landed(spark, folder), lake, root, load_date).collect()
        _PUBLISHED[key] = (root, lake)
    root, lake = _PUBLISHED[key]
    return WarehouseLocation(root), lake


def published(spark: SparkSession, folder: str) -> W.Warehouse:
    return warehouse_for(spark, folder)[0].warehouse(spark)


def _report(fn: Callable[[W.Warehouse], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
        return fn(WarehouseLocation(warehouse).warehouse(spark) if warehouse else published(spark, folder))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


customers_by_city = _report(reports.customers_by_city)
revenue_by_city = _report(reports.revenue_by_city)
top_customers = _report(reports.top_customers)
orders_by_method = _report(reports.orders_by_method)
orders_by_payment = _report(reports.orders_by_payment)
order_share_by_method = _report(reports.order_share_by_method)
order_share_by_payment = _report(reports.order_share_by_payment)
revenue_by_product = _report(reports.revenue_by_product)
top_rated_products = _report(reports.top_rated_products)
highest_stock = _report(reports.highest_stock)
lowest_stock = _report(reports.lowest_stock)
unpivot_stock_metrics = _report(reports.unpivot_stock_metrics)
brand_metric_mean = _report(reports.brand_metric_mean)
revenue_by_category_month = _report(reports.revenue_by_category_month)
revenue_by_year_status = _report(reports.revenue_by_year_status)
revenue_by_weekday = _report(reports.revenue_by_weekday)
approx_distinct_customers_by_city = _report(approximate.approx_distinct_customers_by_city)
approx_order_value_quantiles = _report(approximate.approx_order_value_quantiles)
approx_top_products = _report(approximate.approx_top_products)

revenue_by_category_year_share = _report(analysis.revenue_by_category_year_share)


def supplier_brand_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Brands sold without a supplier record in the message log."""
    return analysis.supplier_brand_coverage(published(spark, folder), read_table(spark, folder, "topic_messages"))


def inventory_vs_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose latest inventory count differs from their stock quantity."""
    return analysis.inventory_vs_stock(read_table(spark, folder, "inventory"), read_table(spark, folder, "products"))


def stock_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's stock at the end of the last year, and how many days it will last."""
    t = landed(spark, folder)
    return analysis.stock_outlook(t["inventory"], t["products"], t["purchases"])


def customer_first_order_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days between sign-up and first order per sign-up year."""
    t = landed(spark, folder, ("customers", "purchases"))
    return analysis.customer_first_order_lag(t["customers"], t["purchases"])


def link_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind every customer account, by shared emails and phone numbers."""
    return accounts.link_accounts(read_table(spark, folder, "customers"))


def merge_duplicate_customers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the star schema into ``out``, and merge each person's accounts there into one customer with all their orders."""
    root = out or scratch_path(spark, "warehouse")
    load_fact_orders(spark, folder, root)
    return accounts.merge_accounts(read_table(spark, folder, "customers"), WarehouseLocation(root))


def reconcile_orders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the star schema, and account for every landed order row and its money by year and outcome."""
    root = out or scratch_path(spark, "warehouse")
    fact = load_fact_orders(spark, folder, root)
    rejects = spark.read.parquet(WarehouseLocation(root).rejects("fact_orders"))
    return reconcile.reconcile_orders(read_table(spark, folder, "purchases"), fact, rejects)


# -- cleaning ------------------------------------------------------------------


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_customers(read_table(spark, folder, "customers"))


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_products(read_table(spark, folder, "products"))


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder, ("products", "purchases"))
    return cleaning.clean_orders(t["purchases"], t["products"])


def retype_order_date(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.retype_order_date(read_table(spark, folder, "purchases"))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    names = ENTITY_TABLES + ("topic_messages",)
    return _row_counts(landed(spark, folder, names))


# -- dimension and fact loads ---------------------------------------------------


def _write_loaded(loaded: W.Loaded, name: str, out: str) -> DataFrame:
    spark = loaded.table.sparkSession
    loaded.table.write.mode("errorifexists").parquet(f"{out}/{name}")
    loaded.rejects.write.mode("errorifexists").parquet(f"{out}/_rejects/{name}")
    return spark.read.parquet(f"{out}/{name}")


def load_dim_customers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the customer dimension and write it with its rejects; returns the written table."""
    loaded = W.load_dim_customers(read_table(spark, folder, "customers"))
    return _write_loaded(loaded, "dim_customers", out or scratch_path(spark, "dims"))


def load_dim_products(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    loaded = W.load_dim_products(read_table(spark, folder, "products"))
    return _write_loaded(loaded, "dim_products", out or scratch_path(spark, "dims"))


def load_dim_categories(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    loaded = W.load_dim_categories(read_table(spark, folder, "products"))
    return _write_loaded(loaded, "dim_categories", out or scratch_path(spark, "dims"))


def _dims(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], W.Warehouse]:
    t = landed(spark, folder, ("customers", "products", "purchases"))
    return t, W.load_dimensions(spark, t["customers"], t["products"])


def load_fact_orders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the star schema straight from the landed tables; returns the published fact.

    The fact's rejects are written beside it, and running the load again on
    the same folder appends nothing.
    """
    t = landed(spark, folder, ("customers", "products", "purchases"))
    root = out or scratch_path(spark, "warehouse")
    load_star_schema(spark, t["customers"], t["products"], t["purchases"], root).collect()
    return WarehouseLocation(root).read(spark, "fact_orders")


def fact_rejects(spark: SparkSession, folder: str) -> DataFrame:
    t, dims = _dims(spark, folder)
    return W.fact_rejects(t["purchases"], t["products"], dims)


def load_warehouse(spark: SparkSession, folder: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """Extract the lake and load the star schema; ``(table_name, n_rows, n_rejected)``."""
    root = out or scratch_path(spark, "run")
    return _load_warehouse(spark, landed(spark, folder), f"{root}/lake", f"{root}/warehouse", strict=strict)


def preview_fact(spark: SparkSession, folder: str, year: int = 2017, n: int = 5) -> DataFrame:
    t, dims = _dims(spark, folder)
    return W.preview_fact(t["purchases"], t["products"], dims, year, n)


# -- checks ----------------------------------------------------------------------


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder, ("customers", "products"))
    return W.check_columns(t["customers"], t["products"])


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_keys(landed(spark, folder), "_id")


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    t, dims = _dims(spark, folder)
    return W.check_foreign_keys(t["purchases"], t["products"], dims)


# -- lake --------------------------------------------------------------------------


def extract_to_lake(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return L.extract_to_lake(spark, landed(spark, folder), out or scratch_path(spark, "lake"))


def read_order_year(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """One year of the lake loaded from ``folder`` (pruned to that year's folder)."""
    _, lake = warehouse_for(spark, folder)
    return L.read_order_year(spark, lake, year)


def cluster_warehouse_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    wh = published(spark, folder)
    tables = {"dim_customers": wh.dim_customers, "dim_products": wh.dim_products, "fact_orders": wh.fact_orders}
    paths = cluster_tables(tables, out or scratch_path(spark, "clustered"))
    return lookup_column_stats(spark, paths)


# -- messages ------------------------------------------------------------------------


def decode_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_order_messages(read_table(spark, folder, "topic_messages"))


def quarantine_bad_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every message that can't be decoded to a dead-letter table, and return that table."""
    path = out or scratch_path(spark, "dead-letters")
    messages.bad_messages(read_table(spark, folder, "topic_messages")).write.parquet(path)
    return spark.read.parquet(path)


def publish_entities_to_topics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Encode every landed record as a message and write it to a folder topic sink."""
    sink = TopicSink(path=out or scratch_path(spark, "topics"))
    sink.write(messages.publish_entities_to_topics(landed(spark, folder)))
    return sink.read(spark)


# -- incremental loads -------------------------------------------------------------


def _append(loaded: W.Loaded, name: str, at: WarehouseLocation) -> None:
    """Append a second load's rows to the published table, and its rejects to a folder of this run."""
    loaded.table.write.mode("append").parquet(at.table(name))
    loaded.rejects.write.parquet(at.rejects(name, uuid.uuid4().hex[:12]))


def _append_log_customers(spark: SparkSession, t: dict[str, DataFrame], at: WarehouseLocation) -> DataFrame:
    new = new_customers_from_log(t["topic_messages"], t["customers"])
    _append(W.incremental_customers(at.known_customers(spark), new), "dim_customers", at)
    return at.read(spark, "dim_customers")


def incremental_customer_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Add customers first seen in the message log to the published dimension, and return all of it.

    ``out`` names the warehouse; without a customer dimension there, the landed customers are loaded first.
    """
    t = landed(spark, folder, ("customers", "topic_messages"))
    at = WarehouseLocation(out or scratch_path(spark, "warehouse"))
    if at.read(spark, "dim_customers") is None:
        _append(W.load_dim_customers(t["customers"]), "dim_customers", at)
    return _append_log_customers(spark, t, at)


def incremental_fact_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append the orders that arrived through the log to the published fact, and return the rows added.

    ``out`` names the warehouse; without a fact there, the landed tables are loaded first.  New orders resolve their
    customers against the dimension after the customers topic was loaded too.
    """
    t = landed(spark, folder, ("customers", "products", "purchases", "topic_messages"))
    at = WarehouseLocation(out or scratch_path(spark, "warehouse"))
    if at.read(spark, "fact_orders") is None:
        load_star_schema(spark, t["customers"], t["products"], t["purchases"], at.root).collect()
    last = current_max_key(at.read(spark, "fact_orders"), "order_key")
    _append_log_customers(spark, t, at)
    wh = at.warehouse(spark)
    wh.dim_customers = at.known_customers(spark)
    new_orders = new_orders_from_log(t["topic_messages"], t["purchases"])
    _append(W.incremental_fact(wh.fact_orders, new_orders, t["products"], wh), "fact_orders", at)
    return at.read(spark, "fact_orders").where(F.col("order_key") > last)
