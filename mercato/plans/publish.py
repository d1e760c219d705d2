"""The nine sales and stock reports, computed together and published together.

The fact is read once: one pass sums it by customer, by product, by method and by payment method.  Each publication is a
folder with one table per report, and a small table of publications says which one counts.  A reader therefore sees
either all old reports or all new ones.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans import reports
from mercato.plans.warehouse import Warehouse
from mercato.sources.tables import is_missing, written_once

#: Each report with the columns that serve as its label and its value.
REPORTS = {
    "customers_by_city": (reports.customers_by_city, "city", "number_customer"),
    "top_rated_products": (reports.top_rated_products, "product_id", "rating"),
    "highest_stock": (reports.highest_stock, "product_id", "quantity"),
    "lowest_stock": (reports.lowest_stock, "product_id", "quantity"),
    "revenue_by_city": (reports.revenue_by_city, "city", "revenue"),
    "top_customers": (reports.top_customers, "customer_name", "total_buy"),
    "orders_by_method": (reports.orders_by_method, "method", "count_method"),
    "orders_by_payment": (reports.orders_by_payment, "payment_method", "count_method"),
    "revenue_by_product": (reports.revenue_by_product, "product_name", "total_revenue"),
}
#: Those that can be computed from the fact's sums; the others read a dimension.
_FROM_SUMS = ("revenue_by_city", "top_customers", "orders_by_method", "orders_by_payment", "revenue_by_product")
_SUMMED_BY = ("customer_key", "product_key", "method", "payment_method")
_PUBLICATIONS = "version string, number bigint"


def fact_sums(fact: DataFrame) -> DataFrame:
    """Orders and revenue of the fact by each of its report keys, in one pass; ``by`` names the key that a row is for."""
    sets = [[F.col(c)] for c in _SUMMED_BY]
    by = F.coalesce(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in _SUMMED_BY])
    return fact.groupingSets(sets, *map(F.col, _SUMMED_BY)).agg(by.alias("by"), F.count(F.lit(1)).alias("n_orders"), F.sum("total_price").alias("revenue"))


def current_version(spark: SparkSession, root: str) -> tuple[str, int] | None:
    try:
        last = spark.read.schema(_PUBLICATIONS).parquet(f"{root.rstrip('/')}/_publications").orderBy(F.col("number").desc()).first()
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise
    return (last.version, last.number) if last else None


def publish_reports(wh: Warehouse, root: str) -> str:
    """Compute all reports of ``wh``, write them below ``root``, and let them take the earlier ones' place at once."""
    spark = wh.fact_orders.sparkSession
    sums = written_once(fact_sums(wh.fact_orders), "report-sums")
    before = current_version(spark, root)
    version = uuid.uuid4().hex[:12]
    for name, (report, _, _) in REPORTS.items():
        (report(wh, sums=sums) if name in _FROM_SUMS else report(wh)).write.parquet(f"{root.rstrip('/')}/{version}/{name}")
    spark.createDataFrame([(version, before[1] + 1 if before else 1)], _PUBLICATIONS).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_publications")
    return version


def read_report(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """A published report: of ``version``, or of the publication that counts now."""
    found = version or (current_version(spark, root) or ("none",))[0]
    return spark.read.parquet(f"{root.rstrip('/')}/{found}/{name}")


def published_reports(spark: SparkSession, root: str) -> DataFrame:
    """All nine reports of the publication that counts now, as ``(report, label, value)``."""
    version = (current_version(spark, root) or ("none",))[0]
    out = None
    for name, (_, label, value) in REPORTS.items():
        rows = read_report(spark, root, name, version).select(F.lit(name).alias("report"), F.col(label).alias("label"), F.col(value).cast("decimal(25,2)").alias("value"))
        out = rows if out is None else out.unionAll(rows)
    return out
