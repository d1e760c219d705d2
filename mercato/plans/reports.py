"""Reports over the loaded star schema.

Revenue includes canceled orders.  Text is grouped and sorted as stored, in
binary order.  Every report that needs a dimension attribute first reduces the
fact to one row per dimension key (a grouped aggregate with map-side partial
sums), then joins the much smaller result to the dimension.  That keeps the
join input bounded by the dimension's size and absorbs hot keys, such as one
customer holding a tenth of all orders, before any shuffle.  Reports that are
computed together can share these sums: see :mod:`mercato.plans.publish`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.config import CUSTOMER_NAME_DEFAULT
from mercato.functions.money import percent
from mercato.operators.topk import top_k
from mercato.plans.warehouse import Warehouse

TOP_N = 10


def _revenue_per(fact: DataFrame, key: str, sums: DataFrame | None = None) -> DataFrame:
    """Orders and revenue by one key of the fact, or that part of ``sums`` (``by``, the keys, ``n_orders``, ``revenue``)."""
    if sums is not None:
        return sums.filter(F.col("by") == key).select(key, "n_orders", "revenue")
    return fact.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("total_price").alias("revenue")
    )


# -- customers ---------------------------------------------------------------


def customers_by_city(wh: Warehouse) -> DataFrame:
    """``(city, number_customer)``: customers per city of the customer dimension."""
    return wh.dim_customers.groupBy("city").agg(F.count(F.lit(1)).alias("number_customer"))


def revenue_by_city(wh: Warehouse, n: int = TOP_N, sums: DataFrame | None = None) -> DataFrame:
    """``(city, revenue)``: the ``n`` cities with the highest revenue (ties by city)."""
    per_customer = _revenue_per(wh.fact_orders, "customer_key", sums)
    per_city = (
        per_customer.join(wh.dim_customers.select("customer_key", "city"), "customer_key")
        .groupBy("city")
        .agg(F.sum("revenue").cast("decimal(25,2)").alias("revenue"))
    )
    return top_k(per_city, [F.col("revenue").desc(), F.col("city")], n)


def top_customers(
    wh: Warehouse, n: int = TOP_N, placeholder: str = CUSTOMER_NAME_DEFAULT, sums: DataFrame | None = None
) -> DataFrame:
    """``(customer_name, total_buy)``: the ``n`` names with the highest spend.

    Namesakes form one group; the placeholder name is left out, along with
    any real customer of that name.
    """
    per_customer = _revenue_per(wh.fact_orders, "customer_key", sums)
    named = wh.dim_customers.filter(F.col("customer_name") != placeholder).select(
        "customer_key", "customer_name"
    )
    per_name = (
        per_customer.join(named, "customer_key")
        .groupBy("customer_name")
        .agg(F.sum("revenue").cast("decimal(25,2)").alias("total_buy"))
    )
    return top_k(per_name, [F.col("total_buy").desc(), F.col("customer_name")], n)


# -- orders ------------------------------------------------------------------


def orders_by_method(wh: Warehouse, sums: DataFrame | None = None) -> DataFrame:
    """``(method, count_method)``: fact orders per fulfilment method."""
    return _revenue_per(wh.fact_orders, "method", sums).select("method", F.col("n_orders").alias("count_method"))


def orders_by_payment(wh: Warehouse, sums: DataFrame | None = None) -> DataFrame:
    """``(payment_method, count_method)``: fact orders per payment method."""
    return _revenue_per(wh.fact_orders, "payment_method", sums).select("payment_method", F.col("n_orders").alias("count_method"))


def order_share(counts: DataFrame, label: str, count_col: str = "count_method") -> DataFrame:
    """``(label, pct)``: each group's share of the total, in percent to one decimal.

    ``counts`` is already one row per group, so the total is a one-row
    aggregate cross-joined back by broadcast; no window over a single
    partition is needed.
    """
    total = counts.agg(F.sum(count_col).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        label, percent(F.col(count_col), F.col("_total"), 1).alias("pct")
    )


def order_share_by_method(wh: Warehouse) -> DataFrame:
    """``(method, pct)``."""
    return order_share(orders_by_method(wh), "method")


def order_share_by_payment(wh: Warehouse) -> DataFrame:
    """``(payment_method, pct)``."""
    return order_share(orders_by_payment(wh), "payment_method")


def revenue_by_year_status(wh: Warehouse) -> DataFrame:
    """``(year, status, n_orders, revenue, share_pct)``; share of the year's revenue in percent."""
    per_day = wh.fact_orders.groupBy("date_key", "status").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("total_price").alias("revenue")
    )
    years = F.broadcast(wh.dim_date.select("date_key", "year"))
    per_year = (
        per_day.join(years, "date_key")
        .groupBy("year", "status")
        .agg(F.sum("n_orders").alias("n_orders"), F.sum("revenue").alias("revenue"))
    )
    year_total = per_year.groupBy("year").agg(F.sum("revenue").alias("_year_revenue"))
    return per_year.join(year_total, "year").select(
        "year",
        "status",
        "n_orders",
        F.col("revenue").cast("decimal(25,2)").alias("revenue"),
        percent(F.col("revenue"), F.col("_year_revenue"), 2).alias("share_pct"),
    )


def revenue_by_weekday(wh: Warehouse) -> DataFrame:
    """``(day_of_week, day_name, weekend, n_orders, revenue)`` per ISO weekday with orders."""
    per_day = _revenue_per(wh.fact_orders, "date_key")
    days = F.broadcast(wh.dim_date.select("date_key", "day_of_week", "day_name", "is_weekend"))
    return (
        per_day.join(days, "date_key")
        .groupBy("day_of_week", "day_name", F.col("is_weekend").alias("weekend"))
        .agg(F.sum("n_orders").alias("n_orders"), F.sum("revenue").cast("decimal(25,2)").alias("revenue"))
    )


def revenue_by_category_month(wh: Warehouse) -> DataFrame:
    """``(category_name, year, month_number, n_orders, revenue)`` for every month with orders."""
    per_key = wh.fact_orders.groupBy("category_key", "date_key").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("total_price").alias("revenue")
    )
    days = F.broadcast(wh.dim_date.select("date_key", "year", "month_number"))
    categories = wh.dim_categories.select("category_key", "category_name")
    return (
        per_key.join(days, "date_key")
        .join(categories, "category_key")
        .groupBy("category_name", "year", "month_number")
        .agg(F.sum("n_orders").alias("n_orders"), F.sum("revenue").cast("decimal(25,2)").alias("revenue"))
    )


# -- products ----------------------------------------------------------------


def revenue_by_product(
    wh: Warehouse, n: int = TOP_N, order_by: str = "name", sums: DataFrame | None = None
) -> DataFrame:
    """``(product_name, total_revenue)`` for the ``n`` greatest product names.

    Products sharing a name form one group.  By default the groups kept are
    the ones whose names sort last; ``order_by="revenue"`` keeps the best
    sellers instead (ties by name).
    """
    per_product = _revenue_per(wh.fact_orders, "product_key", sums)
    per_name = (
        per_product.join(wh.dim_products.select("product_key", "product_name"), "product_key")
        .groupBy("product_name")
        .agg(F.sum("revenue").cast("decimal(25,2)").alias("total_revenue"))
    )
    if order_by == "revenue":
        order = [F.col("total_revenue").desc(), F.col("product_name")]
    else:
        order = [F.col("product_name").desc()]
    return top_k(per_name, order, n)


def top_rated_products(wh: Warehouse, n: int = TOP_N) -> DataFrame:
    """``(rank, product_id, product_name, rating, brand)``: best ratings, ties by product id."""
    best = top_k(wh.dim_products, [F.col("rating").desc(), F.col("product_id")], n, rank_name="rank")
    return best.select(F.col("rank").cast("int"), "product_id", "product_name", "rating", "brand")


def _stock(wh: Warehouse, side: str, n: int) -> DataFrame:
    qty = F.col("quantity").desc() if side == "highest" else F.col("quantity").asc()
    best = top_k(wh.dim_products, [qty, F.col("product_id")], n, rank_name="rank")
    return best.select(F.col("rank").cast("int"), "product_id", "brand", "quantity", "rating")


def highest_stock(wh: Warehouse, n: int = TOP_N) -> DataFrame:
    """``(rank, product_id, brand, quantity, rating)``: most stock first; a brand may repeat."""
    return _stock(wh, "highest", n)


def lowest_stock(wh: Warehouse, n: int = TOP_N) -> DataFrame:
    """``(rank, product_id, brand, quantity, rating)``: least stock first; a brand may repeat."""
    return _stock(wh, "lowest", n)


def unpivot_stock_metrics(wh: Warehouse, side: str = "highest", n: int = TOP_N) -> DataFrame:
    """``(rank, brand, metric, value)``: quantity and rating of the stock top-``n`` as doubles."""
    if side not in ("highest", "lowest"):
        raise ValueError(f"side must be 'highest' or 'lowest', not {side!r}")
    rows = _stock(wh, side, n).select(
        "rank",
        "brand",
        F.col("quantity").cast("double").alias("quantity"),
        F.col("rating").cast("double").alias("rating"),
    )
    return rows.unpivot(["rank", "brand"], ["quantity", "rating"], "metric", "value")


def brand_metric_mean(wh: Warehouse, side: str = "highest", n: int = TOP_N) -> DataFrame:
    """``(brand, metric, value)``: mean of each metric per brand over the melted stock rows."""
    melted = unpivot_stock_metrics(wh, side, n)
    return melted.groupBy("brand", "metric").agg(F.avg("value").alias("value"))
