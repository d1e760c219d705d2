"""One warehouse run: landed collections -> lake -> star schema on disk.

``load_warehouse`` extracts the lake, then loads the calendar, the three
dimensions and the fact from it.  Every table is loaded incrementally: rows
whose natural key is already in the published table are skipped and new rows
get keys after the current maximum, so a rerun on the same input changes no
table, key or count.  Rejected candidates of the run are written per table
with the rule or reason that failed, in a folder of its own per run.

Before anything is appended the run checks what it is about to publish:
natural and surrogate keys stay unique, and (in strict mode) no candidate was
rejected.  A failed check raises and leaves the published tables as they were.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato import config as C
from mercato.functions.calendar import build_dim_date
from mercato.operators.cleaning import column_defaults
from mercato.operators.keys import append_new_keys, assign_dense_keys
from mercato.sources.tables import is_missing
from mercato.operators.quality import split_by_rules
from mercato.plans.messages import first_records
from mercato.plans.warehouse import (
    CATEGORY_RULES,
    DIM_CATEGORY_COLUMNS,
    DIM_CUSTOMER_COLUMNS,
    DIM_PRODUCT_COLUMNS,
    FACT_COLUMNS,
    PRODUCT_RULES,
    Warehouse,
    _accepted_customers,
    first_reason,
    customer_candidates,
    fact_candidates,
    first_seen_categories,
    product_candidates,
    split_fact,
)
from mercato.sources.lake import extract_to_lake, read_order_lake

TABLES = ("dim_customers", "dim_products", "dim_categories", "dim_date", "fact_orders")

# (natural key, surrogate key, surrogate type) per table.
KEYS = {
    "dim_customers": ("customer_id", "customer_key", "int"),
    "dim_products": ("product_id", "product_key", "int"),
    "dim_categories": ("category_name", "category_key", "int"),
    "dim_date": ("full_date", "date_key", "int"),
    "fact_orders": ("order_id", "order_key", "bigint"),
}


class LoadCheckError(RuntimeError):
    """A table failed a check before publishing."""


@dataclass(frozen=True)
class WarehouseLocation:
    """Folders of a published warehouse."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def rejects(self, name: str, run_id: str | None = None) -> str:
        """Rejects of ``name``; each run writes its own ``run=`` folder."""
        base = f"{self.root.rstrip('/')}/_rejects/{name}"
        return base if run_id is None else f"{base}/run={run_id}"

    def read(self, spark: SparkSession, name: str) -> DataFrame | None:
        try:
            return spark.read.parquet(self.table(name))
        except AnalysisException as error:
            if is_missing(error):
                return None
            raise

    @property
    def merged_customers(self) -> str:
        """Accounts merged into another one: ``customer_id`` and the ``customer_key`` that their orders take."""
        return f"{self.root.rstrip('/')}/_merged_customers"

    def known_customers(self, spark: SparkSession) -> DataFrame | None:
        """The customer dimension and, with nulls in the other columns, the accounts merged into its rows.

        Loads look customers up here, so that a merged account isn't added again and its orders go to the one that stays.
        """
        customers = self.read(spark, "dim_customers")
        try:
            merged = spark.read.schema("customer_id string, customer_key int").parquet(self.merged_customers)
        except AnalysisException as error:
            if is_missing(error):
                return customers
            raise
        return customers.unionByName(merged, allowMissingColumns=True)

    def warehouse(self, spark: SparkSession) -> Warehouse:
        """The published tables as a :class:`Warehouse` (Parquet scans, so columns are pruned)."""
        t = {name: spark.read.parquet(self.table(name)) for name in TABLES}
        return Warehouse(t["dim_customers"], t["dim_products"], t["dim_categories"], t["dim_date"], t["fact_orders"])


def new_rows(
    existing: DataFrame | None, accepted: DataFrame, table: str, columns: list[str], distinct: bool = False
) -> DataFrame:
    natural, key, key_type = KEYS[table]
    if existing is None:
        # First load: nothing to skip, keys start at 1.
        return assign_dense_keys(accepted, natural, key, 0, key_type, distinct).select(*columns)
    return append_new_keys(existing, accepted, natural, key, key_type, distinct).select(*columns)


def check_unique(new: dict[str, DataFrame]) -> None:
    """Natural and surrogate keys of the rows about to be appended are unique, in one job.

    The published rows were checked when they were appended; new rows hold
    only natural keys absent from them and surrogate keys above their
    maximum, so checking the new rows covers the whole table without
    rescanning it.
    """
    parts = []
    for table, df in new.items():
        natural, key, _ = KEYS[table]
        for column in (natural, key):
            parts.append(df.select(F.lit(f"{table}.{column}").alias("table_name"), F.col(column).cast("string").alias("k")))
    keys = parts[0]
    for part in parts[1:]:
        keys = keys.unionAll(part)
    # All checked columns share one shuffle; the result has at most one row per column.
    dup = keys.groupBy("table_name", "k").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    found = dup.groupBy("table_name").agg(F.min("k").alias("k")).collect()
    if found:
        raise LoadCheckError(f"duplicate key {found[0]['k']!r} in {found[0]['table_name']}")


def load_warehouse(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    lake: str,
    warehouse: str,
    load_date: _dt.date = C.DEFAULT_LOAD_DATE,
    strict: bool = False,
    first_year: int = C.FIRST_YEAR,
    last_year: int = C.LAST_YEAR,
    calendar: tuple[_dt.date, _dt.date] = (C.CALENDAR_START, C.CALENDAR_END),
) -> DataFrame:
    """Extract the lake, then load the star schema from it; ``(table_name, n_rows, n_rejected)``."""
    extract_to_lake(spark, tables, lake, first_year, last_year)
    root = lake.rstrip("/")
    return load_star_schema(
        spark,
        spark.read.parquet(f"{root}/customers"),
        spark.read.parquet(f"{root}/products"),
        read_order_lake(spark, lake).drop("year"),
        warehouse,
        load_date,
        strict,
        first_year,
        last_year,
        calendar,
    )


def load_star_schema(
    spark: SparkSession,
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    warehouse: str,
    load_date: _dt.date = C.DEFAULT_LOAD_DATE,
    strict: bool = False,
    first_year: int = C.FIRST_YEAR,
    last_year: int = C.LAST_YEAR,
    calendar: tuple[_dt.date, _dt.date] = (C.CALENDAR_START, C.CALENDAR_END),
) -> DataFrame:
    """Load the calendar, dimensions and fact into ``warehouse``; ``(table_name, n_rows, n_rejected)``.

    Rejects are written first and counted from the written files; in strict
    mode any reject stops the run before a table is appended to.
    """
    loc = WarehouseLocation(warehouse)
    end = F.lit(load_date).cast("date")

    # Candidates and rejects of every dimension.
    cust_ok, cust_rej = _accepted_customers(customer_candidates(customers))
    prod_ok, prod_rej = split_by_rules(product_candidates(products), PRODUCT_RULES)
    prod_rej = prod_rej.select("product_id", first_reason(F.col("failed_rules")).alias("reason"))
    prod_ok = prod_ok.drop("raw_price", "raw_rating")
    cat_ok, cat_rej = split_by_rules(first_seen_categories(products), CATEGORY_RULES)
    cat_rej = cat_rej.select("category_name", first_reason(F.col("failed_rules")).alias("reason"))
    days = build_dim_date(spark, *calendar)

    existing = {name: loc.read(spark, name) for name in TABLES}
    existing["dim_customers"] = loc.known_customers(spark)
    new = {
        "dim_customers": new_rows(existing["dim_customers"], cust_ok.withColumn("end_date", end), "dim_customers", DIM_CUSTOMER_COLUMNS),
        "dim_products": new_rows(existing["dim_products"], prod_ok.withColumn("end_date", end), "dim_products", DIM_PRODUCT_COLUMNS),
        "dim_categories": new_rows(existing["dim_categories"], cat_ok.withColumn("end_date", end), "dim_categories", DIM_CATEGORY_COLUMNS),
    }
    new["dim_date"] = days if existing["dim_date"] is None else days.join(
        existing["dim_date"].select("date_key"), "date_key", "left_anti"
    )
    # New rows are read by the fact lookups, the checks and the writes: keep
    # them (memory, spilling to disk) rather than recomputing their pipelines.
    for name in ("dim_customers", "dim_products", "dim_categories"):
        new[name] = new[name].persist(StorageLevel.MEMORY_AND_DISK)

    def full(name: str) -> DataFrame:
        return new[name] if existing[name] is None else existing[name].unionByName(new[name])

    dims = Warehouse(full("dim_customers"), full("dim_products"), full("dim_categories"), full("dim_date"), None)
    # The candidates feed both the accepted rows and the rejects: keep them
    # (memory, spilling to disk) instead of joining everything twice.
    candidates = fact_candidates(
        orders, products, dims.dim_customers, dims.dim_products, dims.dim_categories, dims.dim_date,
        first_year, last_year,
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fact_ok, fact_rej = split_fact(candidates, load_date)
        rejects = {
            "dim_customers": cust_rej,
            "dim_products": prod_rej,
            "dim_categories": cat_rej,
            "dim_date": spark.createDataFrame([], "date_key int, reason string"),
            "fact_orders": fact_rej.dropDuplicates(["order_id"]),
        }
        run_id = uuid.uuid4().hex
        for name, df in rejects.items():
            df.write.mode("errorifexists").parquet(loc.rejects(name, run_id))
        written = [
            spark.read.parquet(loc.rejects(name, run_id)).agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("t"), "n"
            )
            for name in rejects
        ]
        union = written[0]
        for part in written[1:]:
            union = union.unionAll(part)
        n_rejected = {r["t"]: r["n"] for r in union.collect()}
        if strict and any(n_rejected.values()):
            bad = {k: v for k, v in n_rejected.items() if v}
            raise LoadCheckError(f"rejected candidates: {bad}")
        new["fact_orders"] = new_rows(existing["fact_orders"], fact_ok, "fact_orders", FACT_COLUMNS, distinct=True)
    finally:
        candidates.unpersist()

    # Checks before publishing.
    check_unique({name: new[name] for name in ("dim_customers", "dim_products", "dim_categories", "fact_orders")})

    # Publish: dimensions first, so every fact key already has its row.
    for name in TABLES:
        new[name].write.mode("append").parquet(loc.table(name))
    for name in TABLES:
        new[name].unpersist()

    counts = [
        spark.read.parquet(loc.table(name))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "n_rows", F.lit(n_rejected[name]).cast("bigint").alias("n_rejected"))
        for name in TABLES
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


# -- deliveries that leave out columns -------------------------------------------

COLUMNS = {
    "dim_customers": DIM_CUSTOMER_COLUMNS,
    "dim_products": DIM_PRODUCT_COLUMNS,
    "dim_categories": DIM_CATEGORY_COLUMNS,
    "fact_orders": FACT_COLUMNS,
}


def append_delivery(rows: DataFrame, at: WarehouseLocation, table: str, load_date: _dt.date = C.DEFAULT_LOAD_DATE) -> None:
    """Append keyed rows to a warehouse table; columns that ``rows`` leaves out take their defaults.

    ``end_date``, and ``create_at`` of the fact, default to the load date, and ``is_holiday`` of the calendar to false.  Sent
    nulls stay, and the order of the columns doesn't matter.  Leaving out any other column raises ``LoadCheckError``.
    """
    end = F.lit(load_date).cast("date")
    columns = build_dim_date(rows.sparkSession, load_date, load_date).columns if table == "dim_date" else COLUMNS[table]
    defaults = {"dim_date": {"is_holiday": F.lit(False)}, "fact_orders": {"create_at": end, "end_date": end}}.get(table, {"end_date": end})
    rows = column_defaults(rows, defaults)
    if missing := [c for c in columns if c not in rows.columns]:
        raise LoadCheckError(f"{table} needs {', '.join(missing)}")
    rows.select(*columns).write.mode("append").parquet(at.table(table))


# -- incremental loads from the message log ------------------------------------


def new_customers_from_log(log: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers first seen in the log: the first good message per id, id not yet landed."""
    return first_records(log, "customers").join(customers.select("_id"), "_id", "left_anti").drop(
        "partition_id", "offset_id"
    )


def new_orders_from_log(log: DataFrame, purchases: DataFrame) -> DataFrame:
    """Orders first seen in the log: the first good message per id, id not in the landed orders."""
    return first_records(log, "orders").join(purchases.select("_id"), "_id", "left_anti").drop(
        "partition_id", "offset_id"
    )
