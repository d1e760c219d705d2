"""Cleaning of the landed customers, products and orders.

Only NULLs are replaced: empty strings and all other text pass through exactly
as stored (no trimming, case folding or Unicode normalisation), because the
reports compare text as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato import config as C
from mercato.functions.timeparse import date_key, in_year_range, parse_date, parse_timestamp

CLEAN_ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "status",
    "quantity",
    "price",
    "total_price",
    "payment_method",
    "method",
    "date_key",
]


# -- customers ---------------------------------------------------------------


def fill_nested_city(customers: DataFrame, default: str = C.CITY_DEFAULT) -> DataFrame:
    """A NULL ``address.city`` (or a NULL address) becomes ``default``; street and zip stay.

    The struct is rebuilt rather than patched with ``withField``, because
    ``withField`` leaves a NULL struct NULL.
    """
    addr = F.col("address")
    return customers.withColumn(
        "address",
        F.struct(
            addr.getField("street").alias("street"),
            F.coalesce(addr.getField("city"), F.lit(default)).alias("city"),
            addr.getField("zip_code").alias("zip_code"),
        ),
    )


def fill_customer_defaults(
    customers: DataFrame,
    name: str = C.CUSTOMER_NAME_DEFAULT,
    email: str = C.EMAIL_DEFAULT,
    phone: str = C.PHONE_DEFAULT,
) -> DataFrame:
    """NULL name, email and phone take fixed placeholders."""
    return customers.na.fill({"customer_name": name, "email": email, "phone_number": phone})


def clean_customers(customers: DataFrame) -> DataFrame:
    """Fill missing customer fields and cut the sign-up time to a date (NULL when it does not parse)."""
    out = fill_customer_defaults(fill_nested_city(customers))
    return out.select(
        "_id",
        "customer_name",
        "email",
        "phone_number",
        "sex",
        "address",
        parse_date("create_at").alias("create_at"),
    )


# -- products ----------------------------------------------------------------


def fill_brand(products: DataFrame, default: str = C.BRAND_DEFAULT) -> DataFrame:
    """A NULL brand becomes ``default``."""
    return products.withColumn("brand", F.coalesce(F.col("brand"), F.lit(default)))


def category_mean_prices(products: DataFrame) -> DataFrame:
    """``(category, avg_price_by_category)``: unrounded mean of the known prices per category.

    A grouped aggregate with map-side partial sums, so a category holding most
    products is combined before the shuffle.  Categories without any known
    price get NULL.
    """
    return products.groupBy("category").agg(F.avg("price").alias("avg_price_by_category"))


def impute_price_by_category(products: DataFrame) -> DataFrame:
    """A NULL price takes its category's mean of known prices; keeps ``avg_price_by_category``.

    The per-category means form one row per category; joining them back is a
    shuffle of the products by category, or a broadcast when Spark's size
    estimate (or AQE at run time) shows the means are small.
    """
    means = category_mean_prices(products)
    return (
        products.join(means, "category", "left")
        .withColumn("price", F.coalesce(F.col("price"), F.col("avg_price_by_category")))
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Fill brands, impute prices from the category mean and cut the creation time to a date."""
    out = impute_price_by_category(fill_brand(products))
    return out.select(
        "_id",
        "product_name",
        "brand",
        "category",
        "description",
        "price",
        "stock_quantity",
        "rating",
        parse_date("create_at").alias("create_at"),
        "avg_price_by_category",
    )


# -- orders ------------------------------------------------------------------


def retype_order_date(orders: DataFrame) -> DataFrame:
    """``order_date`` text becomes ``timestamp_ntz`` (NULL when it does not parse).

    Idempotent: an ``order_date`` that is already a timestamp is left alone.
    ``delivery_date`` stays text.
    """
    if dict(orders.dtypes).get("order_date") == "string":
        return orders.withColumn("order_date", parse_timestamp("order_date"))
    return orders


def in_range_orders(
    purchases: DataFrame, first_year: int = C.FIRST_YEAR, last_year: int = C.LAST_YEAR
) -> DataFrame:
    """Landed orders whose strictly parsed ``order_date`` falls in the year range.

    Rows keep every landed column; ``order_date`` becomes a timestamp.  Repeated
    rows are not removed here.
    """
    return retype_order_date(purchases).filter(in_year_range("order_date", first_year, last_year))


def fill_order_defaults(
    orders: DataFrame, payment: str = C.PAYMENT_DEFAULT, method: str = C.METHOD_DEFAULT
) -> DataFrame:
    """NULL ``payment_method`` and ``method`` take their defaults."""
    return orders.na.fill({"payment_method": payment, "method": method})


def backfill_price(orders: DataFrame, product_prices: DataFrame) -> DataFrame:
    """A NULL order price takes the product's cleaned price; the order's own price wins.

    ``product_prices`` holds ``(product_id, product_price)``, one row per
    product.  Product popularity is skewed, so this is a left join that AQE
    may split per hot product; when the price table is small Spark broadcasts
    it instead.
    """
    return orders.join(product_prices, "product_id", "left").withColumn(
        "price", F.coalesce(F.col("price"), F.col("product_price"))
    ).drop("product_price")


def recompute_total(orders: DataFrame) -> DataFrame:
    """``total_price`` becomes quantity times price on every row (NULL when price is NULL)."""
    return orders.withColumn("total_price", F.col("quantity") * F.col("price"))


def prepare_orders(
    purchases: DataFrame, first_year: int = C.FIRST_YEAR, last_year: int = C.LAST_YEAR
) -> DataFrame:
    """In-range orders renamed to the warehouse's names, with defaults and ``date_key``.

    Price back-fill, total and de-duplication are left to the caller so that a
    single join to the product lookup can serve both the price and the keys.
    """
    out = fill_order_defaults(in_range_orders(purchases, first_year, last_year))
    return out.select(
        F.col("_id").alias("order_id"),
        "customer_id",
        "product_id",
        "order_date",
        "status",
        "quantity",
        "price",
        "payment_method",
        "method",
        date_key("order_date").alias("date_key"),
    )


def product_prices(products: DataFrame) -> DataFrame:
    """``(product_id, product_price)`` from the cleaned (imputed, unrounded) product prices."""
    return clean_products(products).select(
        F.col("_id").alias("product_id"), F.col("price").alias("product_price")
    )


def clean_orders(
    purchases: DataFrame,
    products: DataFrame,
    first_year: int = C.FIRST_YEAR,
    last_year: int = C.LAST_YEAR,
) -> DataFrame:
    """One row per distinct in-range order, with defaults, back-filled price, total and date key.

    Repeated rows of an order are identical copies, so ``dropDuplicates`` on
    the id keeps any one of them; it runs after the year filter so the shuffle
    carries only in-range rows.
    """
    orders = prepare_orders(purchases, first_year, last_year).dropDuplicates(["order_id"])
    orders = recompute_total(backfill_price(orders, product_prices(products)))
    return orders.select(*CLEAN_ORDER_COLUMNS)


def column_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Add each column of ``defaults`` that ``df`` lacks, holding the default value.

    Columns that are present are left alone, even where they hold NULLs: a
    default applies to an omitted column, as a table's column default does.
    """
    present = set(df.columns)
    for name, value in defaults.items():
        if name not in present:
            df = df.withColumn(name, value if isinstance(value, Column) else F.lit(value))
    return df


def first_per_key(df: DataFrame, key: str | list[str], order_cols: list[str]) -> DataFrame:
    """Keep, per ``key``, the row with the smallest ``order_cols``.

    Implemented as ``min`` over a struct led by the ordering columns: an
    aggregate with map-side partial results, so a key repeated millions of
    times is reduced before the shuffle instead of landing whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.min(F.struct(*[F.col(c) for c in order_cols + others])).alias("_first")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order_cols + others]).select(*df.columns)


__all__ = [
    "backfill_price",
    "clean_customers",
    "clean_orders",
    "clean_products",
    "fill_brand",
    "fill_customer_defaults",
    "fill_nested_city",
    "fill_order_defaults",
    "first_per_key",
    "impute_price_by_category",
    "in_range_orders",
    "prepare_orders",
    "product_prices",
    "recompute_total",
    "retype_order_date",
]
