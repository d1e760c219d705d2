"""Schemas of the landed collections, the message log and the topics.

Landed tables keep their raw types: ids and timestamps are text, money is a
double.  The seven topics carry one JSON object per record; each topic's
record schema is listed in ``TOPIC_SCHEMAS``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

ADDRESS = T.StructType(
    [T.StructField("street", S), T.StructField("city", S), T.StructField("zip_code", S)]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("_id", S),
        T.StructField("customer_name", S),
        T.StructField("email", S),
        T.StructField("phone_number", S),
        T.StructField("sex", S),
        T.StructField("address", ADDRESS),
        T.StructField("create_at", S),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("_id", S),
        T.StructField("product_name", S),
        T.StructField("brand", S),
        T.StructField("category", S),
        T.StructField("description", S),
        T.StructField("price", T.DoubleType()),
        T.StructField("stock_quantity", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("create_at", S),
    ]
)

INVENTORY = T.StructType(
    [
        T.StructField("_id", S),
        T.StructField("product_id", S),
        T.StructField("quantity_available", T.IntegerType()),
        T.StructField("last_updated", S),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("_id", S),
        T.StructField("customer_id", S),
        T.StructField("order_date", S),
        T.StructField("status", S),
        T.StructField("product_id", S),
        T.StructField("product_name", S),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("total_price", T.DoubleType()),
        T.StructField("payment_method", S),
        T.StructField("method", S),
        T.StructField("delivery_date", S),
    ]
)

CATEGORIES = T.StructType(
    [T.StructField("_id", S), T.StructField("category_name", S), T.StructField("description", S)]
)

SUPPLIERS = T.StructType(
    [
        T.StructField("_id", S),
        T.StructField("name", S),
        T.StructField("contact_person", S),
        T.StructField("phone_number", S),
        T.StructField("email", S),
        T.StructField("address", S),
    ]
)

EMPLOYEES = T.StructType(
    [
        T.StructField("_id", S),
        T.StructField("employee_name", S),
        T.StructField("postition", T.ArrayType(S)),
        T.StructField("email", S),
        T.StructField("phone_number", S),
        T.StructField("hired_date", S),
    ]
)

# The message log as landed from the brokers: one row per message.
TOPIC_LOG = T.StructType(
    [
        T.StructField("topic", S),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("offset_id", T.LongType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)

# Record schema of each topic.  The orders topic carries purchases.
TOPIC_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "inventory": INVENTORY,
    "orders": ORDERS,
    "categories": CATEGORIES,
    "suppliers": SUPPLIERS,
    "employees": EMPLOYEES,
}

TOPICS = tuple(TOPIC_SCHEMAS)

# Landed table that each entity topic feeds.
TOPIC_OF_TABLE = {
    "customers": "customers",
    "products": "products",
    "inventory": "inventory",
    "purchases": "orders",
}
