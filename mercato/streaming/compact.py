"""Merging the small files that a stream leaves in the order lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.sources.partitions import replace_partitions
from mercato.streaming.ingest import LAKE_ORDER_SCHEMA, OrderLake

MAX_FILES = 4


def files_by_year(spark: SparkSession, lake: OrderLake) -> DataFrame:
    """``(year, n_files)``: data files in each year's folder, from their names alone."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(lake.orders_path)
    year = F.regexp_extract("path", r"/year=(\d+)/[^/]*$", 1)
    return files.select(year.alias("year")).where("year <> ''").groupBy(F.col("year").cast("int").alias("year")).agg(F.count(F.lit(1)).cast("int").alias("n_files"))


def compact_order_lake(spark: SparkSession, lake: OrderLake, max_files: int = MAX_FILES) -> DataFrame:
    """Rewrite each year with more than ``max_files`` data files, so that at most that many remain.

    Rows keep all their columns, their log position included, so a stream goes on appending afterwards; it must not run
    meanwhile.  A run that stopped is finished by the next one, or by the stream's next start.  Years with few files stay
    untouched.  Returns ``(year, n_rows, n_files)`` for every year of the lake, also those without orders.
    """
    lake.prepare(spark)
    # One row for each year.
    if years := [r.year for r in files_by_year(spark, lake).where(F.col("n_files") > max_files).collect()]:
        rows = lake.orders(spark).where(F.col("year").isin(years)).select(*LAKE_ORDER_SCHEMA.fieldNames())
        replace_partitions(rows, lake.orders_path, "year", years, lake.journal, max_files)
    counts = lake.orders(spark).groupBy("year").agg(F.count(F.lit(1)).alias("n_rows"))
    span = spark.range(lake.first_year, lake.last_year + 1).select(F.col("id").cast("int").alias("year"))
    return span.join(counts, "year", "left").join(files_by_year(spark, lake), "year", "left").na.fill(0).select("year", "n_rows", "n_files")
