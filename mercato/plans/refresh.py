"""Bringing a loaded warehouse up to date with what has landed since.

Orders that are in the fact are not looked at again.  Those that were kept out of it wait in a ledger, with all their
columns.  A refresh tries the waiting orders and the newly landed ones against the dimensions of now, appends those that
fit, and writes a new ledger with the rest.

Each refresh ends with one row in a table of refreshes, which says up to when landed records are taken in and which ledger
counts.  If it stops before that, the next one starts from the same place and adds only what is missing.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato import config as C
from mercato.operators.keys import assign_dense_keys, current_max_key
from mercato.operators.quality import split_by_rules
from mercato.plans import warehouse as W
from mercato.plans.load import KEYS, WarehouseLocation, check_unique, new_rows
from mercato.schemas import ORDERS, TOPIC_OF_TABLE
from mercato.sources import lake as L
from mercato.sources.tables import is_missing, written_once
from mercato.streaming.ingest import LandingStore

DIMENSIONS = ("dim_customers", "dim_products", "dim_categories")

_REFRESHES = "run string, number bigint, landed_up_to bigint"
_LEDGER = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDERS.fields) + ", reason string"


def _refreshes(at: WarehouseLocation) -> str:
    return f"{at.root.rstrip('/')}/_refreshes"


def _ledger(at: WarehouseLocation, run: str) -> str:
    return f"{at.root.rstrip('/')}/_waiting_orders/run={run}"


def _last_refresh(spark: SparkSession, at: WarehouseLocation):
    try:
        return spark.read.schema(_REFRESHES).parquet(_refreshes(at)).orderBy(F.col("number").desc()).first()
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise


def waiting_orders(spark: SparkSession, at: WarehouseLocation, purchases: DataFrame | None = None) -> DataFrame:
    """Orders kept out of the fact, in the landed columns, with the first ``reason``.

    Before the first refresh they are the first load's rejects, looked up in ``purchases``.
    """
    last = _last_refresh(spark, at)
    if last is not None:
        return spark.read.schema(_LEDGER).parquet(_ledger(at, last.run))
    if purchases is None:
        return spark.createDataFrame([], _LEDGER)
    rejects = spark.read.parquet(at.rejects("fact_orders")).groupBy(F.col("order_id").alias("_id")).agg(F.min("reason").alias("reason"))
    return purchases.join(rejects, "_id").dropDuplicates(["_id"]).select(*ORDERS.fieldNames(), "reason")


def _new_dimension_rows(spark: SparkSession, at: WarehouseLocation, tables: dict[str, DataFrame], load_date: _dt.date) -> dict[str, tuple]:
    """For each dimension: the rows to add, and the candidates that break a rule, with the first one."""
    end = F.lit(load_date).cast("date")
    categories = W.first_seen_categories(tables["products"].where("category IS NOT NULL"))
    parts = {
        "dim_customers": (W.customer_candidates(tables["customers"]), W.CUSTOMER_RULES, W.DIM_CUSTOMER_COLUMNS),
        "dim_products": (W.product_candidates(tables["products"]), W.PRODUCT_RULES, W.DIM_PRODUCT_COLUMNS),
        "dim_categories": (categories, W.CATEGORY_RULES, W.DIM_CATEGORY_COLUMNS),
    }
    out = {}
    for name, (candidates, rules, columns) in parts.items():
        natural = KEYS[name][0]
        loaded = at.known_customers(spark) if name == "dim_customers" else at.read(spark, name)
        unloaded = candidates.join(loaded.select(natural), natural, "left_anti")
        accepted, rejected = split_by_rules(unloaded, rules)
        accepted = accepted.drop("raw_price", "raw_rating").withColumn("end_date", end)
        rejects = rejected.select(natural, W.first_reason(F.col("failed_rules")).alias("reason"))
        out[name] = written_once(new_rows(loaded, accepted, name, columns), name), rejects
    return out


def _append_to_lake(new_orders: DataFrame, lake: str, first_year: int, last_year: int) -> None:
    """Add newly landed orders to the order lake, unless a refresh that stopped has done so."""
    spark = new_orders.sparkSession
    rows = L.lake_orders(new_orders, first_year, last_year)
    there = L.read_order_lake(spark, lake).select("_id").join(rows.select("_id"), "_id", "left_semi")
    missing = written_once(rows.join(there, "_id", "left_anti"), "lake-orders")
    missing.write.mode("append").partitionBy("year").parquet(f"{lake.rstrip('/')}/orders")


def refresh_warehouse(
    spark: SparkSession,
    landing: LandingStore,
    at: WarehouseLocation,
    lake: str,
    load_date: _dt.date = C.DEFAULT_LOAD_DATE,
    first_year: int = C.FIRST_YEAR,
    last_year: int = C.LAST_YEAR,
) -> DataFrame:
    """Take everything that ``landing`` holds into the lake and the loaded warehouse ``at``.

    Loaded rows keep their keys and values.  Returns ``(table_name, n_before, n_after, n_rejected)`` for the three loaded
    dimensions and the fact; rejected are the candidates that are not in the table afterwards.  Running it again without
    newly landed records changes nothing.
    """
    names = (*DIMENSIONS, "fact_orders")
    before = {name: at.read(spark, name).count() for name in names}
    last = _last_refresh(spark, at)
    since = last.landed_up_to if last is not None else -1
    tables = landing.tables(spark)

    landed = landing.records(spark, "orders").where(F.col("_landed_at") > since)
    up_to = landed.agg(F.max("_landed_at")).first()[0] or since
    new_orders = written_once(landed.where(F.col("_landed_at") <= up_to).select(*ORDERS.fieldNames()), "new-orders")
    _append_to_lake(new_orders, lake, first_year, last_year)
    for name in L.SNAPSHOT_TABLES:
        L.snapshot_parquet(tables[name], f"{lake.rstrip('/')}/{name}")

    # Dimensions first, so that every key of the fact has its row already.
    run = uuid.uuid4().hex
    added = _new_dimension_rows(spark, at, tables, load_date)
    check_unique({name: rows for name, (rows, _) in added.items()})
    n_rejected = {}
    for name, (rows, rejects) in added.items():
        rejects.write.parquet(at.rejects(name, run))
        n_rejected[name] = spark.read.schema(rejects.schema).parquet(at.rejects(name, run)).count()
        rows.write.mode("append").parquet(at.table(name))

    base = landing.base.get(TOPIC_OF_TABLE["purchases"])
    waiting = waiting_orders(spark, at, base).select(*ORDERS.fieldNames())
    orders = written_once(waiting.unionByName(new_orders), "open-orders")
    wh = at.warehouse(spark)
    candidates = W.fact_candidates(orders, tables["products"], at.known_customers(spark), wh.dim_products, wh.dim_categories, wh.dim_date, first_year, last_year)
    accepted, rejected = W.split_fact(written_once(candidates, "fact-candidates"), load_date)
    # Only ids that are at stake are read from the fact: a refresh that stopped may have added some of them.
    loaded = wh.fact_orders.select("order_id").join(accepted.select("order_id"), "order_id", "left_semi")
    facts = accepted.join(loaded, "order_id", "left_anti")
    natural, key, kind = KEYS["fact_orders"]
    start = current_max_key(wh.fact_orders, key)
    facts = written_once(assign_dense_keys(facts, natural, key, start, kind, distinct=True).select(*W.FACT_COLUMNS), "facts")
    check_unique({"fact_orders": facts})
    facts.write.mode("append").parquet(at.table("fact_orders"))

    reasons = rejected.groupBy(F.col("order_id").alias("_id")).agg(F.min("reason").alias("reason"))
    left = orders.join(reasons, "_id").dropDuplicates(["_id"]).select(*ORDERS.fieldNames(), "reason")
    left.write.parquet(_ledger(at, run))
    n_rejected["fact_orders"] = spark.read.schema(_LEDGER).parquet(_ledger(at, run)).count()
    spark.createDataFrame([(run, (last.number if last is not None else 0) + 1, up_to)], _REFRESHES).coalesce(1).write.mode("append").parquet(_refreshes(at))

    rows = [(name, before[name], at.read(spark, name).count(), n_rejected[name]) for name in names]
    return spark.createDataFrame(rows, "table_name string, n_before bigint, n_after bigint, n_rejected bigint")
