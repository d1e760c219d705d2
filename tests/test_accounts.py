"""People behind accounts, orders accounted for, and deliveries that leave out columns."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from mercato import jobs
from mercato.config import scratch_path
from mercato.plans.accounts import link_accounts, merge_accounts
from mercato.plans.load import LoadCheckError, WarehouseLocation, append_delivery, load_star_schema
from mercato.plans.reconcile import UnexplainedOrders, reconcile_orders
from tests.conftest import data_dir


def _persons(rows: list[tuple]) -> set[tuple]:
    person = {r[0]: r[0] for r in rows}
    changed = True
    while changed:
        changed = False
        for column, fold in ((1, True), (2, False)):
            least: dict = {}
            for r in rows:
                if r[column]:
                    value = "".join(c.lower() if c.isascii() else c for c in r[column]) if fold else r[column]
                    least[value] = min(least.get(value, person[r[0]]), person[r[0]])
            for r in rows:
                if r[column]:
                    value = "".join(c.lower() if c.isascii() else c for c in r[column]) if fold else r[column]
                    if least[value] < person[r[0]]:
                        person[r[0]], changed = least[value], True
    sizes = Counter(person.values())
    return {(i, p, sizes[p]) for i, p in person.items()}


def test_accounts_are_linked_through_chains_and_common_values(spark):
    """Made-up accounts: a chain of twelve, a phone number of 300, and values that must not match."""
    rows = [(f"c{i:02}", f"e{i // 2}@x", f"p{(i + 1) // 2}") for i in range(12)] + [(f"h{i:03}", None, "0") for i in range(300)]
    rows += [("x1", "A@x", ""), ("x2", "a@X", ""), ("x3", "É@x", None), ("x4", "é@x", None), ("x5", "p1", "a@x"), ("x6", "", None)]
    found = link_accounts(spark.createDataFrame(rows, "_id string, email string, phone_number string").repartition(3))
    assert {tuple(r) for r in found.collect()} == _persons(rows)
    landed = spark.read.parquet(f"{data_dir('sf0.01')}/customers.parquet").select("_id", "email", "phone_number")
    assert {tuple(r) for r in link_accounts(landed).collect()} == _persons([tuple(r) for r in landed.collect()])


def _tables(spark, at) -> tuple[list, list]:
    return sorted(at.read(spark, "dim_customers").collect()), sorted(at.read(spark, "fact_orders").collect())


def test_merged_accounts_leave_the_dimension_and_hand_over_their_orders(spark):
    t = jobs.landed(spark, data_dir("sf0.001"), ("customers", "products", "purchases"))
    at = WarehouseLocation(scratch_path(spark, "warehouse"))
    # Made-up links: every fifth account shares its phone number with others, the first of all included.
    shared = t["customers"].withColumn("phone_number", F.when(F.crc32("_id") % 5 == 0, F.concat(F.lit("p"), F.crc32("_id") % 3)).otherwise(F.col("_id")))
    shared = shared.withColumn("email", F.lit(None).cast("string")).checkpoint()
    load_star_schema(spark, shared, t["products"], t["purchases"], at.root).collect()
    customers, orders = _tables(spark, at)

    person = {i: p for i, p, _ in _persons([tuple(r) for r in shared.select("_id", "email", "phone_number").collect()])}
    stays: dict = {}
    for c in customers:  # in the order of their ids
        stays.setdefault(person[c.customer_id], c)
    key = {c.customer_key: stays[person[c.customer_id]].customer_key for c in customers}
    for _ in range(2):
        found = merge_accounts(shared, at).collect()
        kept, moved = _tables(spark, at)
        assert kept == sorted(stays.values()) and len(kept) < len(customers)
        assert moved == sorted(Row(*o.__fields__)(*[key[o.customer_key] if f == "customer_key" else o[f] for f in o.__fields__]) for o in orders)
        assert {r.customer_key: (r.n_merged + 1, r.n_orders) for r in found} == {
            c.customer_key: (list(key.values()).count(c.customer_key), sum(o.customer_key == c.customer_key for o in moved)) for c in kept
        }
        load_star_schema(spark, shared, t["products"], t["purchases"], at.root).collect()
        assert _tables(spark, at) == (kept, moved)


def test_every_order_row_is_accounted_for(spark):
    out = scratch_path(spark, "warehouse")
    rows = jobs.reconcile_orders(spark, data_dir("odd"), out).collect()
    purchases = spark.read.parquet(f"{data_dir('odd')}/purchases.parquet")
    fact = spark.read.parquet(f"{out}/fact_orders")
    assert sum(r.n_rows for r in rows) == purchases.count()
    assert sum(r.n_rows for r in rows if r.outcome == "loaded") == fact.count()
    assert sum(r.fact_total for r in rows) == fact.groupBy().sum("total_price").first()[0]
    with pytest.raises(UnexplainedOrders):
        reconcile_orders(purchases, fact.where("order_key > 3"), spark.read.parquet(f"{out}/_rejects/fact_orders"))


def test_omitted_columns_take_defaults_and_sent_nulls_stay(spark):
    at, day = WarehouseLocation(scratch_path(spark, "warehouse")), dt.date(2026, 1, 31)
    append_delivery(spark.createDataFrame([("a", 1, dt.date(2020, 1, 1))], "category_name string, category_key int, create_at date"), at, "dim_categories", day)
    append_delivery(spark.createDataFrame([(2, "b", None, None)], "category_key int, category_name string, create_at date, end_date date"), at, "dim_categories", day)
    assert sorted(tuple(r) for r in at.read(spark, "dim_categories").collect()) == [(1, "a", dt.date(2020, 1, 1), day), (2, "b", None, None)]
    with pytest.raises(LoadCheckError, match="category_name"):
        append_delivery(spark.createDataFrame([(3,)], "category_key int"), at, "dim_categories", day)
    calendar = jobs.W.build_dim_date(spark, day, day)
    append_delivery(calendar.drop("is_holiday"), at, "dim_date", day)
    assert at.read(spark, "dim_date").collect() == calendar.collect()
