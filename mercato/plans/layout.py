"""Physical layout of the warehouse tables for fast lookups.

Instead of secondary indexes, each table is rewritten along a space-filling
order over all its lookup columns.  Every Parquet file then covers a part of
each column's range, so min/max statistics let a filter on any of them skip
files.  The first column takes two steps of the order for each step of the
others, so files are narrowest there.  Text columns with too many values for a
dictionary get Bloom filters, which skip row groups that could hold a name by
its range but don't.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookup columns per table, most selective first.
LOOKUP_COLUMNS = {
    "dim_customers": ["customer_name"],
    "dim_products": ["product_name", "rating", "quantity", "price", "brand"],
    "fact_orders": ["quantity", "total_price"],
}

SAMPLE_ROWS = 10_000  # the columns' ranges are estimated from so many rows; they steer the layout, never the content
ORDER_BITS = 18
MAX_COLUMN_BITS = 8


def _bounds(values: list, ranges: int) -> list:
    """Values that cut ``values`` into at most ``ranges`` ranges of about equal size."""
    values = sorted(v for v in values if v is not None)
    return sorted({values[i * len(values) // ranges] for i in range(1, ranges)}) if values else []


def _range_number(column: Column, bounds: list, low: int, high: int) -> Column:
    """How many of the ascending ``bounds`` are at most ``column``, found by halving; 0 for null."""
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    return F.when(column >= F.lit(bounds[middle]), _range_number(column, bounds, middle + 1, high)).otherwise(
        _range_number(column, bounds, low, middle)
    )


def with_position(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Add ``name``: the row's place in an order in which neighbours are close in all ``columns``.

    Each column's values are numbered by range, and the bits of these numbers are interleaved.
    """
    turns = [columns[0], *columns]
    left = {c: min(MAX_COLUMN_BITS, turns.count(c) * -(-ORDER_BITS // len(turns))) for c in columns}
    sample = df.select(*columns).orderBy(F.rand(7)).limit(SAMPLE_ROWS).collect()
    ranges = {}
    for i, c in enumerate(columns):
        bounds = _bounds([row[i] for row in sample], 1 << left[c])
        ranges[f"{name}_{i}"] = _range_number(F.col(c), bounds, 0, len(bounds))
    position = F.lit(0)
    while any(left.values()):
        for c in turns:
            if left[c]:
                left[c] -= 1
                bit = F.shiftright(F.col(f"{name}_{columns.index(c)}"), left[c]).bitwiseAND(F.lit(1))
                position = position * 2 + bit
    return df.withColumns(ranges).withColumn(name, position).drop(*ranges)


def clustered_write(df: DataFrame, path: str, columns: list[str], files: int | None = None) -> None:
    """Write ``df`` to the new folder ``path`` so that filters on any of ``columns`` skip files.

    Rows are unchanged.  ``path`` must not exist yet: the clustered copy is
    written beside the table it lays out, never over it.
    """
    order = columns
    if len(columns) > 1:
        df, order = with_position(df, columns, "__position"), ["__position", *columns]
    ranged = df.repartitionByRange(files, *order) if files else df.repartitionByRange(*order)
    writer = ranged.sortWithinPartitions(*order).drop("__position").write.mode("errorifexists")
    for name, kind in df.select(*columns).dtypes:
        if kind == "string":
            writer = writer.option(f"parquet.bloom.filter.enabled#{name}", "true")
    writer.option("parquet.bloom.filter.adaptive.enabled", "true").parquet(path)


def cluster_tables(tables: dict[str, DataFrame], root: str, files: int | None = None) -> dict[str, str]:
    """Clustered copies of the lookup tables under ``root``; returns their paths."""
    paths = {}
    for name, columns in LOOKUP_COLUMNS.items():
        paths[name] = f"{root.rstrip('/')}/{name}"
        clustered_write(tables[name], paths[name], columns, files)
    return paths


def lookup_column_stats(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``(table_name, column_name, n_rows, n_distinct)`` read back from the clustered tables.

    One aggregate per table computes its row count and every lookup column's
    distinct non-NULL count together.
    """
    parts = []
    for name, columns in LOOKUP_COLUMNS.items():
        df = spark.read.parquet(paths[name])
        stats = df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.count_distinct(F.col(c)).alias(f"d_{i}") for i, c in enumerate(columns)],
        )
        stacked = stats.select(
            "n_rows",
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"d_{i}").alias("n_distinct"))
                        for i, c in enumerate(columns)
                    ]
                )
            ).alias("s"),
        )
        parts.append(
            stacked.select(
                F.lit(name).alias("table_name"), "s.column_name", "n_rows", F.col("s.n_distinct").cast("bigint").alias("n_distinct")
            )
        )
    return reduce(DataFrame.unionAll, parts)
