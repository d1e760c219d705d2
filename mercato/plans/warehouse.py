"""Loading the star schema: four dimensions, the order fact and their rejects.

Dimensions and the fact get dense surrogate keys numbered by natural key
(see :mod:`mercato.operators.keys`).  Candidates that break a column rule, or
orders whose dimension keys do not all resolve, are kept out and returned as
rejects with the rule or reason that failed, so accepted plus rejected always
adds up to the candidates.

All joins are on single keys.  Product lookups (price back-fill, product key
and category key) are combined into one table so each order joins products
once; the calendar dimension is broadcast because its size is fixed by the
calendar range, not by the data.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato import config as C
from mercato.functions.calendar import build_dim_date
from mercato.functions.money import to_decimal, to_money
from mercato.operators.cleaning import clean_customers, clean_products, prepare_orders
from mercato.operators.keys import append_new_keys, assign_dense_keys
from mercato.operators.quality import ColumnRule, column_violations, missing_references, split_by_rules

DIM_CUSTOMER_COLUMNS = [
    "customer_key",
    "customer_id",
    "customer_name",
    "sex",
    "phone_number",
    "email",
    "city",
    "create_at",
    "end_date",
]
DIM_PRODUCT_COLUMNS = [
    "product_key",
    "product_id",
    "product_name",
    "rating",
    "quantity",
    "price",
    "brand",
    "create_at",
    "end_date",
]
DIM_CATEGORY_COLUMNS = ["category_key", "category_name", "create_at", "end_date"]
FACT_COLUMNS = [
    "order_key",
    "order_id",
    "customer_key",
    "product_key",
    "category_key",
    "date_key",
    "quantity",
    "total_price",
    "method",
    "payment_method",
    "status",
    "create_at",
    "end_date",
]
FACT_KEYS = ["customer_key", "product_key", "category_key", "date_key"]

# Column rules of the warehouse schema (maximum lengths count characters).
CUSTOMER_RULES = [
    ColumnRule("customer_id", max_length=50),
    ColumnRule("customer_name", max_length=200),
    ColumnRule("sex", max_length=10),
    ColumnRule("phone_number", max_length=30),
    ColumnRule("email", max_length=50),
    ColumnRule("city", max_length=30),
    ColumnRule("create_at"),
]
PRODUCT_RULES = [
    ColumnRule("product_id"),
    ColumnRule("product_name", max_length=100),
    ColumnRule("rating", source="raw_rating"),
    ColumnRule("quantity"),
    ColumnRule("price", source="raw_price"),
    ColumnRule("brand", max_length=50),
    ColumnRule("create_at"),
]
CATEGORY_RULES = [ColumnRule("category_name", max_length=50), ColumnRule("create_at")]

# Order rejection reasons, in the order they are tested.
FACT_REASONS = [
    ("customer_key", "no_customer_key"),
    ("product_key", "no_product_key"),
    ("category_key", "no_category_key"),
    ("date_key", "no_date_key"),
    ("total_price", "no_total"),
]


@dataclass
class Loaded:
    """A loaded table and the candidates it rejected (natural id plus ``reason``)."""

    table: DataFrame
    rejects: DataFrame


@dataclass
class Warehouse:
    """The star schema as DataFrames, with the rejects of each load."""

    dim_customers: DataFrame
    dim_products: DataFrame
    dim_categories: DataFrame
    dim_date: DataFrame
    fact_orders: DataFrame
    rejects: dict[str, DataFrame] = field(default_factory=dict)


def first_reason(failed: Column) -> Column:
    first = F.element_at(failed, 1)
    return F.concat_ws(":", first.getField("column_name"), first.getField("rule"))


def _load_date(load_date: _dt.date) -> Column:
    return F.lit(load_date).cast("date")


# -- customers ---------------------------------------------------------------


def customer_candidates(customers: DataFrame) -> DataFrame:
    """Cleaned customers in the dimension's columns, before the column rules."""
    return clean_customers(customers).select(
        F.col("_id").alias("customer_id"),
        "customer_name",
        "sex",
        "phone_number",
        "email",
        F.col("address.city").alias("city"),
        "create_at",
    )


def _accepted_customers(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted, rejected = split_by_rules(candidates, CUSTOMER_RULES)
    rejects = rejected.select("customer_id", first_reason(F.col("failed_rules")).alias("reason"))
    return accepted, rejects


def load_dim_customers(customers: DataFrame, load_date: _dt.date = C.DEFAULT_LOAD_DATE) -> Loaded:
    """The customer dimension, keyed 1..n by ``customer_id``, and its rejected candidates."""
    accepted, rejects = _accepted_customers(customer_candidates(customers))
    dim = assign_dense_keys(accepted, "customer_id", "customer_key")
    return Loaded(dim.withColumn("end_date", _load_date(load_date)).select(*DIM_CUSTOMER_COLUMNS), rejects)


# -- products ----------------------------------------------------------------


def product_candidates(products: DataFrame) -> DataFrame:
    """Cleaned products in the dimension's columns and money types, before the column rules.

    ``raw_price`` and ``raw_rating`` keep the doubles so a value that does not
    fit its decimal type can be told apart from a missing one.
    """
    return clean_products(products).select(
        F.col("_id").alias("product_id"),
        "product_name",
        to_decimal("rating", 4, 2).alias("rating"),
        F.col("stock_quantity").alias("quantity"),
        to_money("price", 10).alias("price"),
        "brand",
        "create_at",
        F.col("price").alias("raw_price"),
        F.col("rating").alias("raw_rating"),
    )


def load_dim_products(products: DataFrame, load_date: _dt.date = C.DEFAULT_LOAD_DATE) -> Loaded:
    """The product dimension, keyed 1..n by ``product_id``, and its rejected candidates."""
    accepted, rejected = split_by_rules(product_candidates(products), PRODUCT_RULES)
    rejects = rejected.select("product_id", first_reason(F.col("failed_rules")).alias("reason"))
    dim = assign_dense_keys(accepted.drop("raw_price", "raw_rating"), "product_id", "product_key")
    return Loaded(dim.withColumn("end_date", _load_date(load_date)).select(*DIM_PRODUCT_COLUMNS), rejects)


# -- categories --------------------------------------------------------------


def first_seen_categories(products: DataFrame) -> DataFrame:
    """``(category_name, create_at)``: each category with its earliest parsed product date."""
    return (
        clean_products(products)
        .groupBy(F.col("category").alias("category_name"))
        .agg(F.min("create_at").alias("create_at"))
    )


def load_dim_categories(products: DataFrame, load_date: _dt.date = C.DEFAULT_LOAD_DATE) -> Loaded:
    """The category dimension, keyed 1..n by ``category_name``, and its rejected categories."""
    accepted, rejected = split_by_rules(first_seen_categories(products), CATEGORY_RULES)
    rejects = rejected.select("category_name", first_reason(F.col("failed_rules")).alias("reason"))
    dim = assign_dense_keys(accepted, "category_name", "category_key")
    return Loaded(dim.withColumn("end_date", _load_date(load_date)).select(*DIM_CATEGORY_COLUMNS), rejects)


# -- order fact --------------------------------------------------------------


def product_lookup(products: DataFrame, dim_products: DataFrame, dim_categories: DataFrame) -> DataFrame:
    """One row per product: its cleaned price, product key and category key (NULL when unknown)."""
    categories = dim_categories.select(F.col("category_name").alias("category"), "category_key")
    return (
        clean_products(products)
        .select(F.col("_id").alias("product_id"), "category", F.col("price").alias("product_price"))
        .join(dim_products.select("product_id", "product_key"), "product_id", "left")
        .join(categories, "category", "left")
        .drop("category")
    )


def fact_candidates(
    purchases: DataFrame,
    products: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    dim_categories: DataFrame,
    dim_date: DataFrame,
    first_year: int = C.FIRST_YEAR,
    last_year: int = C.LAST_YEAR,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Clean in-range orders with every dimension key looked up (NULL when it does not resolve).

    Repeated landed rows are still present; ``total_price`` is the clean,
    unrounded total.  ``orders`` may replace the landed purchases with rows of
    the same schema (for example orders decoded from the message log).
    """
    source = orders if orders is not None else purchases
    prepared = prepare_orders(source, first_year, last_year)
    lookup = product_lookup(products, dim_products, dim_categories)
    calendar = F.broadcast(dim_date.select("date_key", F.lit(True).alias("_known_day")))
    return (
        prepared.join(lookup, "product_id", "left")
        .withColumn("price", F.coalesce(F.col("price"), F.col("product_price")))
        .withColumn("total_price", F.col("quantity") * F.col("price"))
        .join(dim_customers.select("customer_id", "customer_key"), "customer_id", "left")
        .join(calendar, "date_key", "left")
        .withColumn("date_key", F.when(F.col("_known_day"), F.col("date_key")))
        .drop("_known_day", "product_price")
    )


def _reason(df: DataFrame) -> Column:
    expr = None
    for column, reason in FACT_REASONS:
        expr = (F.when if expr is None else expr.when)(F.col(column).isNull(), F.lit(reason))
    return expr


def split_fact(candidates: DataFrame, load_date: _dt.date) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejects)`` of fact candidates; accepted rows are in fact columns without keys.

    Money becomes ``decimal(15,2)`` first so a total that does not fit counts
    as missing.
    """
    typed = candidates.withColumn("total_price", to_money("total_price", 15))
    reason = _reason(typed)
    accepted = typed.filter(reason.isNull()).select(
        "order_id",
        *FACT_KEYS,
        "quantity",
        "total_price",
        "method",
        "payment_method",
        "status",
        F.col("order_date").cast("date").alias("create_at"),
        _load_date(load_date).alias("end_date"),
    )
    rejects = typed.filter(reason.isNotNull()).select("order_id", reason.alias("reason"))
    return accepted, rejects


def load_fact_orders(
    purchases: DataFrame,
    products: DataFrame,
    dims: Warehouse,
    load_date: _dt.date = C.DEFAULT_LOAD_DATE,
) -> Loaded:
    """The order fact, keyed 1..n by ``order_id``, and its rejects (``order_id, reason``).

    Each order id appears once in the fact or once in the rejects: landed
    copies are identical, so the copies are dropped where the rows are already
    partitioned by order id.
    """
    candidates = fact_candidates(
        purchases, products, dims.dim_customers, dims.dim_products, dims.dim_categories, dims.dim_date
    )
    accepted, rejects = split_fact(candidates, load_date)
    fact = assign_dense_keys(accepted, "order_id", "order_key", key_type="bigint", distinct=True)
    return Loaded(fact.select(*FACT_COLUMNS), rejects.dropDuplicates(["order_id"]))


def fact_rejects(
    purchases: DataFrame, products: DataFrame, dims: Warehouse, load_date: _dt.date = C.DEFAULT_LOAD_DATE
) -> DataFrame:
    """Every in-range order kept out of the fact, with the first reason it failed."""
    candidates = fact_candidates(
        purchases, products, dims.dim_customers, dims.dim_products, dims.dim_categories, dims.dim_date
    )
    _, rejects = split_fact(candidates, load_date)
    return rejects.dropDuplicates(["order_id"])


def load_dimensions(
    spark: SparkSession,
    customers: DataFrame,
    products: DataFrame,
    load_date: _dt.date = C.DEFAULT_LOAD_DATE,
    calendar: tuple[_dt.date, _dt.date] = (C.CALENDAR_START, C.CALENDAR_END),
) -> Warehouse:
    """The four dimensions (the fact is left empty) and their rejects."""
    cust = load_dim_customers(customers, load_date)
    prod = load_dim_products(products, load_date)
    cats = load_dim_categories(products, load_date)
    dim_date = build_dim_date(spark, *calendar)
    empty_fact = spark.createDataFrame([], "order_key bigint")
    return Warehouse(
        cust.table,
        prod.table,
        cats.table,
        dim_date,
        empty_fact,
        {"dim_customers": cust.rejects, "dim_products": prod.rejects, "dim_categories": cats.rejects},
    )


def build_warehouse(
    spark: SparkSession,
    customers: DataFrame,
    products: DataFrame,
    purchases: DataFrame,
    load_date: _dt.date = C.DEFAULT_LOAD_DATE,
) -> Warehouse:
    """Dimensions and fact of one first load, as DataFrames (nothing is written)."""
    wh = load_dimensions(spark, customers, products, load_date)
    fact = load_fact_orders(purchases, products, wh, load_date)
    wh.fact_orders = fact.table
    wh.rejects["fact_orders"] = fact.rejects
    return wh


# -- checks over candidates --------------------------------------------------


def check_columns(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every (table, natural id, column, rule) broken by a dimension candidate."""
    return column_violations(
        customer_candidates(customers), CUSTOMER_RULES, "dim_customers", "customer_id"
    ).unionAll(column_violations(product_candidates(products), PRODUCT_RULES, "dim_products", "product_id"))


def check_foreign_keys(purchases: DataFrame, products: DataFrame, dims: Warehouse) -> DataFrame:
    """``(order_id, key_name)`` for each fact key of a clean order that has no dimension row."""
    candidates = fact_candidates(
        purchases, products, dims.dim_customers, dims.dim_products, dims.dim_categories, dims.dim_date
    ).dropDuplicates(["order_id"])
    return missing_references(candidates, "order_id", FACT_KEYS)


def preview_fact(
    purchases: DataFrame, products: DataFrame, dims: Warehouse, year: int, n: int = 5
) -> DataFrame:
    """Dry run of year ``year``: the ``n`` smallest order ids with keys looked up, nothing rejected.

    The ids are chosen first, so that only ``n`` orders meet the dimensions.
    """
    ids = prepare_orders(purchases, year, year).select("order_id").distinct().orderBy("order_id").limit(n)
    candidates = fact_candidates(
        purchases.join(F.broadcast(ids), F.col("_id").eqNullSafe(F.col("order_id")), "left_semi"),
        products,
        dims.dim_customers,
        dims.dim_products,
        dims.dim_categories,
        dims.dim_date,
        first_year=year,
        last_year=year,
    )
    rows = candidates.select(
        "order_id",
        "category_key",
        "product_key",
        "customer_key",
        "date_key",
        "method",
        "payment_method",
        "total_price",
        "quantity",
        "status",
        F.col("order_date").alias("create_at"),
    )
    return rows.dropDuplicates(["order_id"]).orderBy("order_id").limit(n)


# -- incremental loads -------------------------------------------------------


def incremental_customers(
    dim_customers: DataFrame,
    new_customers: DataFrame,
    load_date: _dt.date = C.DEFAULT_LOAD_DATE,
) -> Loaded:
    """Customers first seen in ``new_customers`` appended after the current maximum key.

    ``new_customers`` has the landed customers schema.  Rows whose
    ``customer_id`` is already in the dimension are ignored, so existing rows
    keep their keys and values.
    """
    accepted, rejects = _accepted_customers(customer_candidates(new_customers))
    added = append_new_keys(dim_customers, accepted, "customer_id", "customer_key")
    added = added.withColumn("end_date", _load_date(load_date)).select(*DIM_CUSTOMER_COLUMNS)
    return Loaded(added, rejects)


def incremental_fact(
    fact: DataFrame,
    new_orders: DataFrame,
    products: DataFrame,
    dims: Warehouse,
    load_date: _dt.date = C.DEFAULT_LOAD_DATE,
) -> Loaded:
    """Orders of ``new_orders`` (landed orders schema) not yet in ``fact``, keyed after its maximum."""
    candidates = fact_candidates(
        new_orders,
        products,
        dims.dim_customers,
        dims.dim_products,
        dims.dim_categories,
        dims.dim_date,
    )
    accepted, rejects = split_fact(candidates, load_date)
    added = append_new_keys(fact, accepted, "order_id", "order_key", key_type="bigint", distinct=True)
    return Loaded(added.select(*FACT_COLUMNS), rejects.dropDuplicates(["order_id"]))
