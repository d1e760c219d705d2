"""Reports that follow stock, customers, suppliers and categories beyond the sales figures."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato import config as C
from mercato.functions.timeparse import parse_timestamp
from mercato.operators.cleaning import clean_customers, prepare_orders
from mercato.plans.messages import decoded_messages
from mercato.plans.warehouse import Warehouse


def latest_counts(inventory: DataFrame) -> DataFrame:
    """``product_id`` and ``latest``: each product's last inventory count, with its time, ``_id`` and quantity.

    Of counts at the same time, the one with the greatest ``_id`` is the latest; counts without a valid time are ignored.
    """
    counted = inventory.withColumn("last_updated", parse_timestamp("last_updated")).where("last_updated IS NOT NULL")
    return counted.groupBy("product_id").agg(F.max(F.struct("last_updated", "_id", "quantity_available")).alias("latest"))


def inventory_vs_stock(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose latest inventory count differs from their stock quantity."""
    difference = F.col("quantity_available") - F.col("stock_quantity")
    return (
        products.select(F.col("_id").alias("product_id"), "product_name", "stock_quantity").join(latest_counts(inventory), "product_id")
        .select("product_id", "product_name", "stock_quantity", "latest.quantity_available", "latest.last_updated")
        .withColumn("difference", difference).where("difference <> 0")
        .select("product_id", "product_name", "stock_quantity", "quantity_available", "difference", "last_updated")
    )


def stock_outlook(inventory: DataFrame, products: DataFrame, purchases: DataFrame, year: int = C.LAST_YEAR) -> DataFrame:
    """Each counted product's stock at the end of ``year``, and for how many days it lasts at that year's mean daily sales.

    Only completed orders take from stock, and only those later than the count.  Sales are first summed by product and day,
    so that a product with very many orders reaches no task whole; just the day of its count is told apart by the time.
    ``days_left`` is 0 without stock, and null if nothing was sold in ``year``.
    """
    counts = latest_counts(inventory).select("product_id", "latest.last_updated", "latest.quantity_available")
    count_days = counts.select("product_id", F.to_date("last_updated").alias("day"), "last_updated")
    sold = prepare_orders(purchases).where("status = 'Completed'").dropDuplicates(["order_id"])
    later = F.when(F.col("order_date") > F.col("last_updated"), F.col("quantity"))
    days = (
        sold.withColumn("day", F.to_date("order_date")).join(count_days, ["product_id", "day"], "left")
        .groupBy("product_id", "day").agg(F.sum("quantity").alias("sold"), F.sum(later).alias("later"))
    )
    since = F.when(F.col("day") > F.to_date("last_updated"), F.col("sold")).when(F.col("day") == F.to_date("last_updated"), F.col("later"))
    sales = days.join(counts, "product_id").groupBy("product_id").agg(
        F.sum(since).alias("since"), F.sum(F.when(F.year("day") == year, F.col("sold"))).alias("in_year")
    )
    days_of_year = (_dt.date(year + 1, 1, 1) - _dt.date(year, 1, 1)).days
    left = F.when(F.col("on_hand") <= 0, 0.0).when(F.col("in_year") > 0, F.col("on_hand") / (F.col("in_year") / days_of_year))
    return (
        products.select(F.col("_id").alias("product_id")).join(counts, "product_id").join(sales, "product_id", "left")
        .withColumn("sold_since", F.coalesce("since", F.lit(0).cast("long")))
        .withColumn("on_hand", F.col("quantity_available") - F.col("sold_since"))
        .select("product_id", F.col("quantity_available").alias("counted"), F.col("last_updated").alias("counted_at"), "sold_since", "on_hand", left.alias("days_left"))
    )


def supplier_brand_coverage(wh: Warehouse, log: DataFrame) -> DataFrame:
    """Brands in the fact that no record of the suppliers topic names, with what depends on them.

    Every good message counts: a supplier that is sent again under another name covers both.
    """
    per_product = wh.fact_orders.groupBy("product_key").agg(F.count("*").alias("n"), F.sum("total_price").alias("revenue"))
    supplied = decoded_messages(log, "suppliers").select(F.col("name").alias("brand")).distinct()
    return (
        per_product.join(wh.dim_products.select("product_key", "brand"), "product_key")
        .groupBy("brand").agg(F.count("*").alias("n_products"), F.sum("n").alias("n_orders"), F.sum("revenue").cast("decimal(25,2)").alias("revenue"))
        .join(supplied, "brand", "left_anti")
    )


def revenue_by_category_year_share(wh: Warehouse) -> DataFrame:
    """Each category's revenue, share and rank in every year of the fact."""
    revenue = (
        wh.fact_orders.groupBy("category_key", F.year("create_at").alias("year")).agg(F.sum("total_price").alias("revenue"))
        .join(wh.dim_categories.select("category_key", "category_name"), "category_key")
        .select("year", "category_name", F.col("revenue").cast("decimal(25,2)").alias("revenue"))
    )
    year = Window.partitionBy("year")
    total = F.sum("revenue").over(year).cast("double")
    share = F.when(total != 0, 100 * F.col("revenue").cast("double") / total)
    rank = F.rank().over(year.orderBy(F.col("revenue").desc()))
    return revenue.select("year", "category_name", "revenue", share.alias("share_pct"), rank.alias("revenue_rank"))


def customer_first_order_lag(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Days from sign-up to the first order per sign-up year, and how many orders came before their customer signed up."""
    signed = clean_customers(customers).where("create_at IS NOT NULL").select(F.col("_id").alias("customer_id"), F.col("create_at").alias("signup"))
    day = F.to_date("order_date")
    days = prepare_orders(purchases).dropDuplicates(["order_id"]).groupBy("customer_id", day.alias("day")).agg(F.count("*").alias("n"))
    early = F.sum(F.when(F.col("day") < F.col("signup"), F.col("n")).otherwise(0))
    buyers = days.join(signed, "customer_id").groupBy("customer_id").agg(F.min("day").alias("first"), F.sum("n").alias("n"), early.alias("early"))
    none = F.lit(0).cast("long")
    return (
        signed.join(buyers, "customer_id", "left").groupBy(F.year("signup").alias("signup_year"))
        .agg(
            F.count("*").alias("n_customers"), F.count("first").alias("n_buyers"), F.avg(F.datediff("first", "signup")).alias("mean_days"),
            F.coalesce(F.sum("n"), none).alias("n_orders"), F.coalesce(F.sum("early"), none).alias("n_early"),
        )
    )
