"""Batch views of the message log: decoding, dead letters and publishing.

The log has one row per message: ``topic, partition_id, offset_id, msg_key,
msg_value, sent_at``.  A given key always goes to the same partition, so the
first message of a record is the one with the lowest ``(partition_id,
offset_id)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.messages import classify, decode_fields, encode_value
from mercato.operators.cleaning import first_per_key
from mercato.schemas import TOPIC_OF_TABLE, TOPIC_SCHEMAS
from mercato.sources.documents import DocumentCollection
from mercato.sources.lake import snapshot_parquet

POSITION = ["partition_id", "offset_id"]


def bad_messages(log: DataFrame) -> DataFrame:
    """Every message that cannot be decoded, with its position, reason and raw value.

    Redeliveries each count.  ``reason`` is the first of ``null_value``,
    ``not_utf8``, ``not_json``, ``no_id`` that applies.
    """
    return (
        classify(log)
        .filter(F.col("reason").isNotNull())
        .select("topic", "partition_id", "offset_id", "reason", F.col("msg_value").alias("raw_value"))
    )


def decoded_messages(log: DataFrame, topic: str, schema: T.StructType | None = None) -> DataFrame:
    """Good messages of ``topic`` as typed records plus their ``partition_id`` and ``offset_id``.

    Every good message gives one row, redeliveries included.  Fields are read
    by name from the JSON object; see :mod:`mercato.functions.messages`.
    """
    schema = schema or TOPIC_SCHEMAS[topic]
    good = classify(log.filter(F.col("topic") == topic)).filter(F.col("reason").isNull())
    return good.select(*decode_fields(F.col("doc"), schema), *POSITION)


def first_records(log: DataFrame, topic: str, schema: T.StructType | None = None) -> DataFrame:
    """Per ``_id``, the good message of ``topic`` with the lowest position, decoded."""
    return first_per_key(decoded_messages(log, topic, schema), "_id", POSITION)


def decode_order_messages(log: DataFrame) -> DataFrame:
    """Every good orders message as a typed order row with its log position."""
    orders = decoded_messages(log, "orders")
    return orders.select(
        F.col("_id").alias("order_id"),
        "customer_id",
        "order_date",
        "status",
        "product_id",
        "product_name",
        "quantity",
        "price",
        "total_price",
        "payment_method",
        "method",
        "delivery_date",
        *POSITION,
    )


def new_records(log: DataFrame, topic: str, landed: DataFrame) -> DataFrame:
    """First records of ``topic`` whose ``_id`` is not already in ``landed``."""
    return first_records(log, topic).join(landed.select("_id"), "_id", "left_anti")


def append_new_customers(log: DataFrame, collection: DocumentCollection, lake: str) -> DataFrame:
    """Append the log's new customers to their collection, and replace the lake's snapshot with all of it.

    The first good message of each ``_id`` counts, unless the collection holds that customer already, with whatever
    values.  Returns the snapshot as it was written; the same messages again change nothing.
    """
    collection.append(first_records(log, "customers"), key="_id")
    path = f"{lake.rstrip('/')}/customers"
    snapshot_parquet(collection.read(log.sparkSession), path)
    return log.sparkSession.read.parquet(path)


def encode_messages(df: DataFrame, topic: str) -> DataFrame:
    """``(topic, msg_key, msg_value)``: one JSON message per row, keyed by the row's ``_id``.

    Every column is written by name, NULLs as JSON null, nested structs as
    nested objects and text exactly as stored.
    """
    return df.select(
        F.lit(topic).alias("topic"),
        F.col("_id").alias("msg_key"),
        encode_value(df.columns).alias("msg_value"),
    )


def publish_entities_to_topics(tables: dict[str, DataFrame]) -> DataFrame:
    """Messages for every row of the landed tables, each on its entity's topic.

    ``tables`` maps landed table names (``customers``, ``products``,
    ``inventory``, ``purchases``) to DataFrames; purchases go to ``orders``.
    """
    parts = [encode_messages(df, TOPIC_OF_TABLE[name]) for name, df in tables.items()]
    return reduce(DataFrame.unionAll, parts)
