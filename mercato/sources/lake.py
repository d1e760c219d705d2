"""The Parquet lake: collection snapshots and the year-partitioned order history.

Layout under the lake root::

    customers/  products/  inventory/      whole snapshots, replaced on each extract
    orders/year=2017/ ... orders/year=2025/ one folder per order year

``order_date`` is stored as ``timestamp_ntz``.  Orders whose date does not
parse, or falls outside the year range, are counted but not written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mercato import config as C
from mercato.operators.cleaning import retype_order_date
from mercato.sources.documents import DocumentCollection, in_year

SNAPSHOT_TABLES = ("customers", "products", "inventory")


def snapshot_parquet(df: DataFrame, path: str, files: int | None = None) -> None:
    """Replace the snapshot at ``path`` with ``df`` as Snappy Parquet.

    ``files`` optionally fixes the number of output files (a round-robin
    repartition); by default every task writes its own file.
    """
    out = df if files is None else df.repartition(files)
    out.write.mode("overwrite").option("compression", "snappy").parquet(path)


def orders_with_year(purchases: DataFrame) -> DataFrame:
    """Landed orders with ``order_date`` as a timestamp and its ``year`` (NULL when it does not parse)."""
    return retype_order_date(purchases).withColumn("year", F.year("order_date"))


def scan_year_range(orders: DataFrame, year: int, column: str = "order_date") -> DataFrame:
    """Orders with ``Jan 1 <= column < next Jan 1`` of ``year``; the bounds reach the source as filters.

    ``column`` must already be a timestamp (see :func:`orders_with_year`).
    """
    lo = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return orders.filter((F.col(column) >= lo) & (F.col(column) < hi))


def lake_orders(purchases: DataFrame, first_year: int = C.FIRST_YEAR, last_year: int = C.LAST_YEAR) -> DataFrame:
    """The rows the order lake holds: in-range orders, repeats included, with ``year``."""
    return orders_with_year(purchases).filter(F.col("year").between(first_year, last_year))


def write_year_partitions(orders: DataFrame, path: str) -> None:
    """Replace the whole order history at ``path`` with ``orders``, one folder per ``year``.

    The rows are not shuffled by year (that would put a whole year in one
    task); each task writes its rows of each year, sorted locally by year.
    A failure in any year fails the job.
    """
    orders.write.mode("overwrite").partitionBy("year").parquet(path)


def year_path(lake: str, year: int) -> str:
    return f"{lake.rstrip('/')}/orders/year={int(year)}"


def read_order_lake(spark: SparkSession, lake: str) -> DataFrame:
    """The whole order history with its ``year`` partition column."""
    return spark.read.parquet(f"{lake.rstrip('/')}/orders")


def read_order_year(spark: SparkSession, lake: str, year: int) -> DataFrame:
    """One year's orders; the filter on the partition column prunes to that year's folder."""
    return read_order_lake(spark, lake).filter(F.col("year") == int(year)).drop("year")


def rewrite_order_year(
    purchases: DataFrame, lake: str, year: int
) -> None:
    """Replace only the ``year=`` folder of ``year`` with that year's landed orders.

    The folder is written directly, so every other year's files are never
    touched, and a year with no orders is left holding no rows.
    """
    rows = scan_year_range(retype_order_date(purchases), year)
    rows.write.mode("overwrite").parquet(year_path(lake, year))


def extract_order_year(orders: DocumentCollection, lake: str, year: int) -> DataFrame:
    """Replace one year of the order lake with that year's documents, and return them as they lie there.

    The year's bounds are filters of the document reader.  Repeated documents are all kept; those with other dates or
    none are left out.  Extracting a year again gives the same, and no other year is touched.
    """
    spark = SparkSession.active()
    rewrite_order_year(orders.read(spark).where(in_year("order_date", year)), lake, year)
    return read_order_year(spark, lake, year)


def year_counts(
    spark: SparkSession, lake: str, first_year: int = C.FIRST_YEAR, last_year: int = C.LAST_YEAR
) -> DataFrame:
    """``(year, n_rows)`` read back from the lake for every year of the range (0 when empty)."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    counts = read_order_lake(spark, lake).groupBy("year").agg(F.count(F.lit(1)).alias("n_rows"))
    return years.join(counts, "year", "left").select(
        "year", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def extract_to_lake(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    lake: str,
    first_year: int = C.FIRST_YEAR,
    last_year: int = C.LAST_YEAR,
) -> DataFrame:
    """Copy the landed collections into the lake and report what was written.

    ``tables`` holds ``customers``, ``products``, ``inventory`` and
    ``purchases``.  Returns ``(dataset, year, n_rows)``: one row per snapshot
    (year NULL), one per order year (0 when the year has no orders), and
    ``orders_skipped`` for rows that do not parse or fall outside the range.
    Rows are counted while they are written; neither the source nor the lake is
    read again.
    """
    root = lake.rstrip("/")
    counts = []
    for name in SNAPSHOT_TABLES:
        seen = Observation()
        snapshot_parquet(tables[name].observe(seen, F.count(F.lit(1)).alias("n")), f"{root}/{name}")
        counts.append((name, None, seen.get.get("n", 0)))

    seen, years = Observation(), range(first_year, last_year + 1)
    orders = orders_with_year(tables["purchases"]).observe(
        seen, F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("year") == y).alias(str(y)) for y in years]
    )
    write_year_partitions(orders.filter(F.col("year").between(first_year, last_year)), f"{root}/orders")
    per_year = [seen.get.get(str(y), 0) for y in years]
    counts += [("orders", y, n) for y, n in zip(years, per_year)]
    counts.append(("orders_skipped", None, seen.get.get("n", 0) - sum(per_year)))
    return spark.createDataFrame(counts, "dataset string, year int, n_rows bigint")
