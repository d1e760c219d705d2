"""Message decoding, dead letters and publishing, checked against plain Python."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from mercato import jobs
from mercato.plans import messages
from mercato.schemas import CUSTOMERS, INVENTORY, ORDERS, PRODUCTS
from tests.conftest import data_dir, normalise

FOLDERS = ["sf0.01", "odd"]


def python_reason(value: bytes | None) -> str | None:
    if value is None:
        return "null_value"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    if not isinstance(obj.get("_id"), str):
        return "no_id"
    return None


def _typed(obj: dict, name: str, kind: str):
    v = obj.get(name)
    if kind == "string":
        return v if isinstance(v, str) else None
    if kind == "int":
        return v if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31 else None
    if kind == "double":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    raise ValueError(kind)


ORDER_FIELDS = [
    ("_id", "string"),
    ("customer_id", "string"),
    ("order_date", "string"),
    ("status", "string"),
    ("product_id", "string"),
    ("product_name", "string"),
    ("quantity", "int"),
    ("price", "double"),
    ("total_price", "double"),
    ("payment_method", "string"),
    ("method", "string"),
    ("delivery_date", "string"),
]


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_matches_python(spark, folder):
    log = spark.read.parquet(f"{data_dir(folder)}/topic_messages.parquet")
    expected = sorted(
        (r["topic"], r["partition_id"], r["offset_id"], reason)
        for r in log.collect()
        if (reason := python_reason(None if r["msg_value"] is None else bytes(r["msg_value"]))) is not None
    )
    got = sorted(
        (r["topic"], r["partition_id"], r["offset_id"], r["reason"])
        for r in messages.bad_messages(log).collect()
    )
    assert got == expected
    assert len(expected) > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_orders_matches_python(spark, folder):
    log = spark.read.parquet(f"{data_dir(folder)}/topic_messages.parquet")
    expected = []
    for r in log.filter(F.col("topic") == "orders").collect():
        value = None if r["msg_value"] is None else bytes(r["msg_value"])
        if python_reason(value) is not None:
            continue
        obj = json.loads(value.decode("utf-8"))
        expected.append(tuple(_typed(obj, n, k) for n, k in ORDER_FIELDS) + (r["partition_id"], r["offset_id"]))
    got = [tuple(r) for r in jobs.decode_order_messages(spark, data_dir(folder)).collect()]
    assert sorted(map(normalise, got), key=repr) == sorted(map(normalise, expected), key=repr)


def test_made_up_messages(spark):
    # Values made up for this test: damaged, oddly typed and well-formed messages.
    values = [
        b'{"_id": "a", "quantity": 3, "price": 0, "total_price": 1.5}',
        b'{"_id": "b", "quantity": "3", "price": "1.0"}',
        b'{"_id": "c", "quantity": 2.5, "customer_id": 7}',
        b'{"_id": "d"} trailing',
        b'{"_id": "e"}{"_id": "f"}',
        b'{"_id": 5}',
        b'[{"_id": "g"}]',
        b'\xff\xfe{"_id": "h"}',
        b'{"_id": "i", "quantity": 1',
        None,
        b'  {"_id": "j", "order_date": "2020-01-01 00:00:00"}  ',
    ]
    rows = [("orders", 0, i, b"k", v) for i, v in enumerate(values)]
    log = spark.createDataFrame(rows, "topic string, partition_id int, offset_id bigint, msg_key binary, msg_value binary")
    reasons = {r["offset_id"]: r["reason"] for r in messages.bad_messages(log).collect()}
    assert reasons == {3: "not_json", 4: "not_json", 5: "no_id", 6: "not_json", 7: "not_utf8", 8: "not_json", 9: "null_value"}
    decoded = {r["order_id"]: r for r in messages.decode_order_messages(log).collect()}
    assert set(decoded) == {"a", "b", "c", "j"}
    assert decoded["a"]["quantity"] == 3 and decoded["a"]["price"] == 0.0 and decoded["a"]["total_price"] == 1.5
    assert decoded["b"]["quantity"] is None and decoded["b"]["price"] is None
    assert decoded["c"]["quantity"] is None and decoded["c"]["customer_id"] is None
    assert decoded["j"]["order_date"] == "2020-01-01 00:00:00"


@pytest.mark.parametrize("folder", FOLDERS)
def test_publish_round_trip(spark, folder):
    tables = {n: spark.read.parquet(f"{data_dir(folder)}/{n}.parquet") for n in ("customers", "products", "inventory", "purchases")}
    msgs = messages.publish_entities_to_topics(tables).cache()
    schemas = {"customers": CUSTOMERS, "products": PRODUCTS, "inventory": INVENTORY, "orders": ORDERS}
    names = {"customers": "customers", "products": "products", "inventory": "inventory", "orders": "purchases"}
    for topic, schema in schemas.items():
        source = tables[names[topic]]
        decoded = msgs.filter(F.col("topic") == topic).select(F.from_json("msg_value", schema).alias("r")).select("r.*")
        assert sorted(map(normalise, decoded.collect()), key=repr) == sorted(
            map(normalise, source.select(*schema.fieldNames()).collect()), key=repr
        ), topic
        keys = msgs.filter(F.col("topic") == topic).groupBy("msg_key").count()
        expected = source.groupBy(F.col("_id").alias("msg_key")).count()
        assert keys.exceptAll(expected).count() == 0 and expected.exceptAll(keys).count() == 0
    msgs.unpersist()
