"""Customer accounts and the people behind them."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.components import components
from mercato.plans.load import WarehouseLocation
from mercato.sources.partitions import finish_replacements, replace_table
from mercato.sources.tables import written_once


def link_accounts(customers: DataFrame) -> DataFrame:
    """``(customer_id, person_id, n_accounts)``: accounts that share an email or a phone number, directly or through others.

    The case of A-Z in emails doesn't matter; null and empty values link nothing.  A person is named after the smallest
    ``_id``.  Every account is linked to the first one with the same value only, so that a very common number gives no more
    links than it has accounts.
    """
    links = None
    for value in (F.translate("email", string.ascii_uppercase, string.ascii_lowercase), F.col("phone_number")):
        used = customers.select(F.col("_id").alias("a"), value.alias("value")).where("value <> ''")
        first = used.groupBy("value").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
        found = used.join(first, "value").select("a", "b")
        links = found if links is None else links.unionAll(found)
    persons = components(links).withColumnRenamed("component", "person_id")
    rows = customers.select(F.col("_id").alias("customer_id")).join(persons, F.col("customer_id") == F.col("node"), "left")
    rows = rows.select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id"))
    return rows.join(rows.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_accounts")), "person_id").select("customer_id", "person_id", "n_accounts")


def merge_accounts(customers: DataFrame, at: WarehouseLocation) -> DataFrame:
    """Keep one customer of each person in the loaded warehouse ``at``, and give it the orders of that person's other accounts.

    The account with the smallest ``customer_id`` stays, with its key and values; ``customers`` are all accounts, so that
    those missing from the dimension still link others.  Later loads know the merged accounts.  If the job stops half way,
    run it again before anything else reads or loads the warehouse.

    Returns ``(customer_key, customer_id, n_merged, n_orders, revenue)`` of every customer that stays.
    """
    spark, journal = customers.sparkSession, f"{at.root.rstrip('/')}/_replaced"
    paths = {"dim_customers": at.table("dim_customers"), "fact_orders": at.table("fact_orders"), "merged": at.merged_customers}
    for name, path in paths.items():
        finish_replacements(spark, path, f"{journal}/{name}")

    dimension = at.read(spark, "dim_customers")
    persons = link_accounts(customers).where("n_accounts > 1").select("customer_id", "person_id")
    linked = dimension.select("customer_id", "customer_key").join(persons, "customer_id")
    stays = linked.groupBy("person_id").agg(F.min_by("customer_key", "customer_id").alias("new_key"))
    moved = linked.join(stays, "person_id").where("customer_key <> new_key")
    moved = written_once(moved.select("customer_id", "customer_key", "new_key"), "merged-accounts")
    if moved.take(1):
        keys = moved.select("customer_key", "new_key")
        new_key = F.coalesce("new_key", "customer_key")
        # What was merged before may now go on to another account.
        known = at.known_customers(spark).select("customer_id", "customer_key").join(dimension.select("customer_id"), "customer_id", "left_anti")
        known = known.join(keys, "customer_key", "left").select("customer_id", new_key.alias("customer_key"))
        known = known.unionAll(moved.select("customer_id", "new_key")).distinct()
        fact = at.read(spark, "fact_orders")
        orders = fact.join(keys, "customer_key", "left").withColumn("customer_key", new_key).select(*fact.columns)
        # The dimension comes last: until then, every account to merge can be found again.
        replace_table(known, paths["merged"], f"{journal}/merged")
        replace_table(orders, paths["fact_orders"], f"{journal}/fact_orders")
        replace_table(dimension.join(moved, "customer_id", "left_anti").select(*dimension.columns), paths["dim_customers"], f"{journal}/dim_customers")

    dimension = at.read(spark, "dim_customers").select("customer_key", "customer_id")
    accounts = at.known_customers(spark).groupBy("customer_key").agg((F.count(F.lit(1)) - 1).alias("n_merged"))
    orders = at.read(spark, "fact_orders").groupBy("customer_key").agg(F.count(F.lit(1)).alias("n_orders"), F.sum("total_price").alias("revenue"))
    return dimension.join(accounts, "customer_key").join(orders, "customer_key", "left").select(
        "customer_key",
        "customer_id",
        "n_merged",
        F.coalesce("n_orders", F.lit(0)).alias("n_orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(25,2)").alias("revenue"),
    )
