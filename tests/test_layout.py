"""Clustered tables: unchanged rows, and files that lookups on any column can skip."""

from __future__ import annotations

import random

import duckdb

from mercato.config import scratch_path
from mercato.plans.layout import clustered_write

COLUMNS = ["name", "rating", "quantity"]


def test_filters_on_every_lookup_column_skip_files(spark):
    draw = random.Random(3)
    rows = [(i, f"n{draw.randrange(5000):05}", draw.random() * 5, draw.randrange(1000)) for i in range(20_000)]
    rows += [(-1, None, None, None), (-1, None, None, None), (-2, "", float("nan"), 7)]
    table, path = spark.createDataFrame(rows, "id int, name string, rating double, quantity int"), scratch_path(spark, "clustered")
    clustered_write(table, path, COLUMNS, files=64)
    assert spark.read.parquet(path).exceptAll(table).isEmpty() and spark.read.parquet(path).count() == len(rows)

    chunks = duckdb.sql(
        f"SELECT path_in_schema, stats_min_value, stats_max_value FROM parquet_metadata('{path.removeprefix('file:')}/*.parquet')"
    ).fetchall()
    for column, value, most in (("name", "n02500", 0.35), ("rating", 2.5, 0.7), ("quantity", 500, 0.7)):
        ranges = [(low, high) for name, low, high in chunks if name == column]
        read = sum(low is None or type(value)(low) <= value <= type(value)(high) for low, high in ranges)
        assert 0 < read <= most * len(ranges), (column, read, len(ranges))


def test_names_too_many_for_a_dictionary_get_bloom_filters(spark):
    path = scratch_path(spark, "clustered")
    clustered_write(spark.range(30_000).selectExpr("repeat(sha2(string(id), 256), 2) AS name", "id"), path, ["name"], files=1)
    chunks = duckdb.sql(f"SELECT path_in_schema AS c, bloom_filter_offset AS b FROM parquet_metadata('{path.removeprefix('file:')}/*.parquet')").fetchall()
    assert {c for c, b in chunks if b is not None} == {"name"}


def test_empty_and_constant_tables_are_laid_out(spark):
    for rows in ([], [(1, "a", 1.0, 1)] * 5):
        path = scratch_path(spark, "clustered")
        clustered_write(spark.createDataFrame(rows, "id int, name string, rating double, quantity int"), path, COLUMNS)
        assert [tuple(r) for r in spark.read.parquet(path).collect()] == rows
