"""Dense surrogate keys and the calendar dimension."""

from __future__ import annotations

import datetime as dt


from pyspark.sql import functions as F

from mercato.functions.calendar import build_dim_date
from mercato.operators.keys import append_new_keys, assign_dense_keys


def _words(n: int) -> list[str]:
    # Keys made up for this test: mixed lengths, shared prefixes and non-ASCII text.
    out = []
    for i in range(n):
        out.append(f"{'k' * (i % 5)}{i * 7919 % 1000:03d}")
        if i % 17 == 0:
            out.append(f"é{i}")
    return sorted(set(out))


def test_dense_keys_follow_binary_order(spark):
    words = _words(2000)
    df = spark.createDataFrame([(w, len(w)) for w in reversed(words)], "k string, n int").repartition(7)
    got = {r["k"]: r["key"] for r in assign_dense_keys(df, "k", "key").collect()}
    expected = {w: i + 1 for i, w in enumerate(sorted(words, key=lambda s: s.encode("utf-8")))}
    assert got == expected


def test_dense_keys_do_not_depend_on_partitioning(spark):
    words = _words(500)
    df = spark.createDataFrame([(w,) for w in words], "k string")
    a = {r["k"]: r["key"] for r in assign_dense_keys(df.repartition(1), "k", "key").collect()}
    b = {r["k"]: r["key"] for r in assign_dense_keys(df.repartition(13), "k", "key").collect()}
    assert a == b


def test_dense_keys_drop_copies(spark):
    rows = [("b", 1), ("a", 2), ("b", 1), ("c", 3), ("a", 2)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(3)
    got = sorted(tuple(r) for r in assign_dense_keys(df, "k", "key", distinct=True).collect())
    assert got == [(1, "a", 2), (2, "b", 1), (3, "c", 3)]


def test_rows_being_keyed_are_kept_by_column(spark):
    keyed = assign_dense_keys(spark.range(9).selectExpr("CAST(id AS string) AS k"), "k", "key")
    assert keyed.inputFiles() and all(f.endswith(".parquet") for f in keyed.inputFiles())


def test_new_keys_continue_after_existing(spark):
    existing = spark.createDataFrame([("b", 1), ("d", 2)], "k string, key int")
    candidates = spark.createDataFrame([("a",), ("b",), ("c",), ("e",)], "k string")
    got = sorted((r["k"], r["key"]) for r in append_new_keys(existing, candidates, "k", "key").collect())
    assert got == [("a", 3), ("c", 4), ("e", 5)]
    again = existing.unionByName(append_new_keys(existing, candidates, "k", "key"))
    assert append_new_keys(again, candidates, "k", "key").count() == 0


def test_calendar(spark):
    days = build_dim_date(spark)
    assert days.count() == 3653
    assert days.filter("is_weekend").count() == 1044
    row = days.filter(F.col("full_date") == dt.date(2016, 1, 3)).first()
    assert (row["day_of_week"], row["week_of_year"], row["year"], row["day_name"]) == (7, 53, 2016, "Sunday   ")
    assert row["date_key"] == 20160103 and row["quarter_name"] == "Q1" and row["month_name"] == "January  "
    assert days.select(F.max(F.length("month_name"))).first()[0] == 9
    assert days.filter("is_holiday or holiday_name is not null").count() == 0
