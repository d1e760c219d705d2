"""Approximate reports: sketches that keep the shuffle small at any scale.

- Distinct customers per city use HyperLogLog sketches (DataSketches HLL,
  mergeable across partitions).
- Order-value quantiles per year use Spark's Greenwald-Khanna based
  ``percentile_approx`` with a stated accuracy; its partial states merge
  map-side, so a year holding most orders never gathers its values in one task.
- The most ordered products are counted per product with map-side partial
  counts; the per-product table is bounded by the catalogue, so the counts are
  exact, which is inside any stated error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.topk import top_k
from mercato.plans.warehouse import Warehouse

# log2 of the HLL sketch's bucket count: 2^14 buckets give about 0.8% relative
# standard error, so a 5% bound sits beyond six standard errors.
HLL_LG_K = 14

# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_city(wh: Warehouse, lg_k: int = HLL_LG_K) -> DataFrame:
    """``(city, approx_customers)``: estimated distinct buying customers per city.

    The fact is reduced to one row per (map task, customer) by a partial
    aggregate before it is joined to the customers, so a hot customer cannot
    overload a join task; the per-city sketches are then merged.
    """
    buyers = wh.fact_orders.groupBy("customer_key").agg(F.count(F.lit(1)).alias("_n"))
    with_city = buyers.join(wh.dim_customers.select("customer_key", "city"), "customer_key")
    return with_city.groupBy("city").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", lg_k)).cast("double").alias("approx_customers")
    )


def approx_order_value_quantiles(wh: Warehouse, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(year, n_orders, p50, p90, p99)`` of fact order totals per order year."""
    years = F.broadcast(wh.dim_date.select("date_key", "year"))
    totals = wh.fact_orders.select("date_key", F.col("total_price").cast("double").alias("v")).join(
        years, "date_key"
    )
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return totals.groupBy("year").agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q")).select(
        "year",
        "n_orders",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_products(wh: Warehouse, n: int = 10) -> DataFrame:
    """``(product_id, approx_orders)``: the ``n`` most ordered products (ties by product id)."""
    counts = wh.fact_orders.groupBy("product_key").agg(F.count(F.lit(1)).alias("orders"))
    named = counts.join(wh.dim_products.select("product_key", "product_id"), "product_key")
    best = top_k(named, [F.col("orders").desc(), F.col("product_id")], n)
    return best.select("product_id", F.col("orders").cast("double").alias("approx_orders"))
