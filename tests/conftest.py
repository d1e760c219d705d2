"""Shared fixtures: one local Spark session and DuckDB views over the same tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

from mercato.config import RECOMMENDED_SETTINGS

LANDED = ("customers", "products", "inventory", "purchases", "topic_messages")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="mercato-tests-")
    builder = SparkSession.builder
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, value)
    session = (
        builder.master("local[4]")
        .appName("mercato-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LANDED:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    """Plain Python values so Spark and DuckDB rows compare."""
    if isinstance(value, Row):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return ("num", float(value))
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float)):
        return ("num", float(value))
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) == 2 and a and a[0] == "num" and b[0] == "num":
            x, y = a[1], b[1]
            return x == y or (math.isfinite(x) and math.isfinite(y) and abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y)))
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    left = sorted((normalise(r) for r in spark_rows), key=repr)
    right = sorted((normalise(tuple(r)) for r in duck_rows), key=repr)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for a, b in zip(left, right):
        if not _close(a, b):
            return False, f"first difference:\n spark  {a}\n duckdb {b}"
    return True, ""
