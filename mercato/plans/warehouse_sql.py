"""The warehouse and its reports restated as DuckDB SQL over the landed tables.

Each statement reads views named after the landed tables (``customers``,
``products``, ``inventory``, ``purchases``) and computes what the Spark job of
the same name returns, by plain means: window ``row_number()`` for keys,
``DISTINCT ON`` for copies, joins for lookups.  The test suite runs both and
compares them.  The load date is 2026-01-31 and the years 2017-2025.
"""

from __future__ import annotations

# Strict parse of ``yyyy-MM-dd HH:mm:ss`` text into a timestamp (NULL otherwise).
def _ts(col: str) -> str:
    return (
        f"(CASE WHEN length({col}) = 19 AND regexp_full_match({col}, "
        f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)"
    )


def _money(col: str, precision: int) -> str:
    return f"TRY_CAST(TRY_CAST({col} AS DECIMAL(24,8)) AS DECIMAL({precision},2))"


def _pct(num: str, den: str, digits: int) -> str:
    """Half-away-from-zero percentage of two non-negative integers."""
    scale = 10 ** (digits + 2)
    return (
        f"(CASE WHEN {den} <> 0 THEN CAST((2 * {scale} * CAST({num} AS HUGEINT) + {den}) // (2 * CAST({den} AS HUGEINT)) AS DOUBLE)"
        f" / {10 ** digits} END)"
    )


_CLEAN = f"""
c_clean AS (
  SELECT _id,
         coalesce(customer_name, 'John Doe') AS customer_name,
         coalesce(email, 'unknown@example.com') AS email,
         coalesce(phone_number, '0000000000') AS phone_number,
         sex,
         {{'street': address.street, 'city': coalesce(address.city, 'VietNam'), 'zip_code': address.zip_code}} AS address,
         CAST({_ts('create_at')} AS DATE) AS create_at
  FROM customers
),
p_mean AS (SELECT category, avg(price) AS avg_price FROM products GROUP BY category),
p_clean AS (
  SELECT p._id, p.product_name, coalesce(p.brand, 'No Brand') AS brand, p.category, p.description,
         coalesce(p.price, m.avg_price) AS price, p.stock_quantity, p.rating,
         CAST({_ts('p.create_at')} AS DATE) AS create_at, m.avg_price AS avg_price_by_category
  FROM products p LEFT JOIN p_mean m ON p.category = m.category
),
o_in AS (
  SELECT *, {_ts('order_date')} AS ts FROM purchases
  WHERE year({_ts('order_date')}) BETWEEN 2017 AND 2025
),
o_one AS (SELECT DISTINCT ON (_id) * FROM o_in),
o_clean AS (
  SELECT o._id AS order_id, o.customer_id, o.product_id, CAST(o.ts AS TIMESTAMP) AS order_date, o.status, o.quantity,
         coalesce(o.price, p.price) AS price,
         o.quantity * coalesce(o.price, p.price) AS total_price,
         coalesce(o.payment_method, 'Cash') AS payment_method,
         coalesce(o.method, 'Buy in store') AS method,
         CAST(strftime(o.ts, '%Y%m%d') AS INTEGER) AS date_key
  FROM o_one o LEFT JOIN p_clean p ON o.product_id = p._id
)"""

_DIMS = _CLEAN + f""",
cust_cand AS (
  SELECT _id AS customer_id, customer_name, sex, phone_number, email, address.city AS city, create_at FROM c_clean
),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS customer_key, customer_id, customer_name, sex,
         phone_number, email, city, create_at, DATE '2026-01-31' AS end_date
  FROM cust_cand
  WHERE customer_id IS NOT NULL AND length(customer_id) <= 50
    AND customer_name IS NOT NULL AND length(customer_name) <= 200
    AND sex IS NOT NULL AND length(sex) <= 10
    AND phone_number IS NOT NULL AND length(phone_number) <= 30
    AND email IS NOT NULL AND length(email) <= 50
    AND city IS NOT NULL AND length(city) <= 30
    AND create_at IS NOT NULL
),
prod_cand AS (
  SELECT _id AS product_id, product_name, TRY_CAST(rating AS DECIMAL(4,2)) AS rating, stock_quantity AS quantity,
         {_money('price', 10)} AS price, brand, create_at, price AS raw_price, rating AS raw_rating
  FROM p_clean
),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS product_key, product_id, product_name, rating,
         quantity, price, brand, create_at, DATE '2026-01-31' AS end_date
  FROM prod_cand
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND length(product_name) <= 100
    AND rating IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
    AND brand IS NOT NULL AND length(brand) <= 50 AND create_at IS NOT NULL
),
cat_cand AS (SELECT category AS category_name, min(create_at) AS create_at FROM p_clean GROUP BY category),
dim_categories AS (
  SELECT CAST(row_number() OVER (ORDER BY category_name) AS INTEGER) AS category_key, category_name, create_at,
         DATE '2026-01-31' AS end_date
  FROM cat_cand WHERE category_name IS NOT NULL AND length(category_name) <= 50 AND create_at IS NOT NULL
),
days AS (SELECT CAST(d AS DATE) AS full_date FROM range(DATE '2016-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
dim_date AS (
  SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
         CAST(isodow(full_date) AS INTEGER) AS day_of_week,
         rpad(dayname(full_date), 9, ' ') AS day_name,
         CAST(day(full_date) AS INTEGER) AS day_of_month,
         CAST(dayofyear(full_date) AS INTEGER) AS day_of_year,
         CAST(week(full_date) AS INTEGER) AS week_of_year,
         CAST(month(full_date) AS INTEGER) AS month_number,
         rpad(monthname(full_date), 9, ' ') AS month_name,
         CAST(quarter(full_date) AS INTEGER) AS quarter_number,
         'Q' || quarter(full_date) AS quarter_name,
         CAST(year(full_date) AS INTEGER) AS year,
         isodow(full_date) IN (6, 7) AS is_weekend,
         false AS is_holiday,
         CAST(NULL AS VARCHAR) AS holiday_name
  FROM days
)"""

_FACT = _DIMS + f""",
cand AS (
  SELECT o.*, c.customer_key, dp.product_key, dc.category_key,
         CASE WHEN dd.date_key IS NOT NULL THEN o.date_key END AS known_date_key,
         {_money('o.total_price', 15)} AS total_money
  FROM o_clean o
  LEFT JOIN dim_customers c ON c.customer_id = o.customer_id
  LEFT JOIN dim_products dp ON dp.product_id = o.product_id
  LEFT JOIN p_clean pc ON pc._id = o.product_id
  LEFT JOIN dim_categories dc ON dc.category_name = pc.category
  LEFT JOIN dim_date dd ON dd.date_key = o.date_key
),
rejected AS (
  SELECT order_id,
         CASE WHEN customer_key IS NULL THEN 'no_customer_key'
              WHEN product_key IS NULL THEN 'no_product_key'
              WHEN category_key IS NULL THEN 'no_category_key'
              WHEN known_date_key IS NULL THEN 'no_date_key'
              WHEN total_money IS NULL THEN 'no_total' END AS reason
  FROM cand
),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY order_id) AS BIGINT) AS order_key, order_id, customer_key, product_key,
         category_key, known_date_key AS date_key, quantity, total_money AS total_price, method, payment_method, status,
         CAST(order_date AS DATE) AS create_at, DATE '2026-01-31' AS end_date
  FROM cand
  WHERE customer_key IS NOT NULL AND product_key IS NOT NULL AND category_key IS NOT NULL
    AND known_date_key IS NOT NULL AND total_money IS NOT NULL
)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


CLEAN_CUSTOMERS_SQL = _with(_CLEAN, "SELECT * FROM c_clean")
CLEAN_PRODUCTS_SQL = _with(_CLEAN, "SELECT * FROM p_clean")
CLEAN_ORDERS_SQL = _with(_CLEAN, "SELECT * FROM o_clean")
RETYPE_ORDER_DATE_SQL = f"""
SELECT _id, customer_id, CAST({_ts('order_date')} AS TIMESTAMP) AS order_date, status, product_id, product_name, quantity,
       price, total_price, payment_method, method, delivery_date
FROM purchases
"""
ROW_COUNTS_SQL = """
SELECT 'customers' AS table_name, count(*) AS n_rows FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'inventory', count(*) FROM inventory
UNION ALL SELECT 'purchases', count(*) FROM purchases
UNION ALL SELECT 'topic_messages', count(*) FROM topic_messages
"""
CHECK_UNIQUE_SQL = """
SELECT 'customers' AS table_name, _id AS key_value, count(*) AS n_rows FROM customers GROUP BY _id HAVING count(*) > 1
UNION ALL SELECT 'products', _id, count(*) FROM products GROUP BY _id HAVING count(*) > 1
UNION ALL SELECT 'inventory', _id, count(*) FROM inventory GROUP BY _id HAVING count(*) > 1
UNION ALL SELECT 'purchases', _id, count(*) FROM purchases GROUP BY _id HAVING count(*) > 1
"""
CHECK_COLUMNS_SQL = _with(
    _DIMS,
    """
SELECT 'dim_customers' AS table_name, customer_id AS natural_id, v.column_name, v.rule
FROM cust_cand, LATERAL (
  SELECT * FROM (VALUES
    ('customer_id', 'not_null', customer_id IS NULL), ('customer_id', 'max_length', length(customer_id) > 50),
    ('customer_name', 'not_null', customer_name IS NULL), ('customer_name', 'max_length', length(customer_name) > 200),
    ('sex', 'not_null', sex IS NULL), ('sex', 'max_length', length(sex) > 10),
    ('phone_number', 'not_null', phone_number IS NULL), ('phone_number', 'max_length', length(phone_number) > 30),
    ('email', 'not_null', email IS NULL), ('email', 'max_length', length(email) > 50),
    ('city', 'not_null', city IS NULL), ('city', 'max_length', length(city) > 30),
    ('create_at', 'not_null', create_at IS NULL)
  ) t(column_name, rule, broken) WHERE broken
) v
UNION ALL
SELECT 'dim_products', product_id, v.column_name, v.rule
FROM prod_cand, LATERAL (
  SELECT * FROM (VALUES
    ('product_id', 'not_null', product_id IS NULL),
    ('product_name', 'not_null', product_name IS NULL), ('product_name', 'max_length', length(product_name) > 100),
    ('rating', 'not_null', raw_rating IS NULL), ('rating', 'decimal_range', raw_rating IS NOT NULL AND rating IS NULL),
    ('quantity', 'not_null', quantity IS NULL),
    ('price', 'not_null', raw_price IS NULL), ('price', 'decimal_range', raw_price IS NOT NULL AND price IS NULL),
    ('brand', 'not_null', brand IS NULL), ('brand', 'max_length', length(brand) > 50),
    ('create_at', 'not_null', create_at IS NULL)
  ) t(column_name, rule, broken) WHERE broken
) v
""",
)
LOAD_DIM_CUSTOMERS_SQL = _with(_DIMS, "SELECT * FROM dim_customers")
LOAD_DIM_PRODUCTS_SQL = _with(_DIMS, "SELECT * FROM dim_products")
LOAD_DIM_CATEGORIES_SQL = _with(_DIMS, "SELECT * FROM dim_categories")
LOAD_FACT_ORDERS_SQL = _with(_FACT, "SELECT * FROM fact")
FACT_REJECTS_SQL = _with(_FACT, "SELECT order_id, reason FROM rejected WHERE reason IS NOT NULL")
CHECK_FOREIGN_KEYS_SQL = _with(
    _FACT,
    """
SELECT order_id, 'customer_key' AS key_name FROM cand WHERE customer_key IS NULL
UNION ALL SELECT order_id, 'product_key' FROM cand WHERE product_key IS NULL
UNION ALL SELECT order_id, 'category_key' FROM cand WHERE category_key IS NULL
UNION ALL SELECT order_id, 'date_key' FROM cand WHERE known_date_key IS NULL
""",
)
PREVIEW_FACT_SQL = _with(
    _FACT,
    """
SELECT order_id, category_key, product_key, customer_key, known_date_key AS date_key, method, payment_method,
       total_price, quantity, status, order_date AS create_at
FROM cand WHERE year(order_date) = 2017 ORDER BY order_id LIMIT 5
""",
)
_YEARS = "(SELECT CAST(y AS INTEGER) AS year FROM range(2017, 2026) t(y))"
_LAKE_COUNTS = f"""
SELECT y.year, count(p.ts) AS n_rows
FROM {_YEARS} y LEFT JOIN (SELECT {_ts('order_date')} AS ts FROM purchases) p ON year(p.ts) = y.year
GROUP BY y.year
"""
EXTRACT_TO_LAKE_SQL = f"""
SELECT 'customers' AS dataset, CAST(NULL AS INTEGER) AS year, count(*) AS n_rows FROM customers
UNION ALL SELECT 'products', NULL, count(*) FROM products
UNION ALL SELECT 'inventory', NULL, count(*) FROM inventory
UNION ALL SELECT 'orders', year, n_rows FROM ({_LAKE_COUNTS}) c
UNION ALL SELECT 'orders_skipped', NULL, count(*) FROM purchases
  WHERE coalesce(year({_ts('order_date')}) NOT BETWEEN 2017 AND 2025, true)
"""
REWRITE_ORDER_YEAR_SQL = _LAKE_COUNTS
READ_ORDER_YEAR_SQL = f"""
SELECT _id, customer_id, CAST({_ts('order_date')} AS TIMESTAMP) AS order_date, status, product_id, product_name, quantity,
       price, total_price, payment_method, method, delivery_date
FROM purchases WHERE year({_ts('order_date')}) = 2019
"""
CUSTOMERS_BY_CITY_SQL = _with(_DIMS, "SELECT city, count(*) AS number_customer FROM dim_customers GROUP BY city")
TOP_RATED_PRODUCTS_SQL = _with(
    _DIMS,
    """
SELECT CAST(row_number() OVER (ORDER BY rating DESC, product_id) AS INTEGER) AS rank, product_id, product_name, rating, brand
FROM dim_products ORDER BY rating DESC, product_id LIMIT 10
""",
)
HIGHEST_STOCK_SQL = _with(
    _DIMS,
    """
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, product_id) AS INTEGER) AS rank, product_id, brand, quantity, rating
FROM dim_products ORDER BY quantity DESC, product_id LIMIT 10
""",
)
LOWEST_STOCK_SQL = _with(
    _DIMS,
    """
SELECT CAST(row_number() OVER (ORDER BY quantity, product_id) AS INTEGER) AS rank, product_id, brand, quantity, rating
FROM dim_products ORDER BY quantity, product_id LIMIT 10
""",
)
_STOCK_MELTED = """
hs AS (
  SELECT CAST(row_number() OVER (ORDER BY quantity DESC, product_id) AS INTEGER) AS rank, brand, quantity, rating
  FROM dim_products ORDER BY quantity DESC, product_id LIMIT 10
),
melted AS (
  SELECT rank, brand, 'quantity' AS metric, CAST(quantity AS DOUBLE) AS value FROM hs
  UNION ALL SELECT rank, brand, 'rating', CAST(rating AS DOUBLE) FROM hs
)"""
UNPIVOT_STOCK_METRICS_SQL = _with(_DIMS + "," + _STOCK_MELTED, "SELECT * FROM melted")
BRAND_METRIC_MEAN_SQL = _with(
    _DIMS + "," + _STOCK_MELTED, "SELECT brand, metric, avg(value) AS value FROM melted GROUP BY brand, metric"
)
REVENUE_BY_CITY_SQL = _with(
    _FACT,
    """
SELECT c.city, CAST(sum(f.total_price) AS DECIMAL(25,2)) AS revenue
FROM fact f JOIN dim_customers c USING (customer_key)
GROUP BY c.city ORDER BY revenue DESC, c.city LIMIT 10
""",
)
TOP_CUSTOMERS_SQL = _with(
    _FACT,
    """
SELECT c.customer_name, CAST(sum(f.total_price) AS DECIMAL(25,2)) AS total_buy
FROM fact f JOIN dim_customers c USING (customer_key)
WHERE c.customer_name <> 'John Doe'
GROUP BY c.customer_name ORDER BY total_buy DESC, c.customer_name LIMIT 10
""",
)
ORDERS_BY_METHOD_SQL = _with(_FACT, "SELECT method, count(*) AS count_method FROM fact GROUP BY method")
ORDERS_BY_PAYMENT_SQL = _with(
    _FACT, "SELECT payment_method, count(*) AS count_method FROM fact GROUP BY payment_method"
)
ORDER_SHARE_BY_METHOD_SQL = _with(
    _FACT,
    f"""
SELECT method, {_pct('n', 'total', 1)} AS pct
FROM (SELECT method, count(*) AS n, sum(count(*)) OVER () AS total FROM fact GROUP BY method)
""",
)
ORDER_SHARE_BY_PAYMENT_SQL = _with(
    _FACT,
    f"""
SELECT payment_method, {_pct('n', 'total', 1)} AS pct
FROM (SELECT payment_method, count(*) AS n, sum(count(*)) OVER () AS total FROM fact GROUP BY payment_method)
""",
)
REVENUE_BY_PRODUCT_SQL = _with(
    _FACT,
    """
SELECT p.product_name, CAST(sum(f.total_price) AS DECIMAL(25,2)) AS total_revenue
FROM fact f JOIN dim_products p USING (product_key)
GROUP BY p.product_name ORDER BY p.product_name DESC LIMIT 10
""",
)
REVENUE_BY_CATEGORY_MONTH_SQL = _with(
    _FACT,
    """
SELECT c.category_name, d.year, d.month_number, count(*) AS n_orders, CAST(sum(f.total_price) AS DECIMAL(25,2)) AS revenue
FROM fact f JOIN dim_categories c USING (category_key) JOIN dim_date d USING (date_key)
GROUP BY c.category_name, d.year, d.month_number
""",
)
REVENUE_BY_YEAR_STATUS_SQL = _with(
    _FACT,
    f"""
SELECT year, status, n_orders, CAST(revenue AS DECIMAL(25,2)) AS revenue, {_pct('cents', 'year_cents', 2)} AS share_pct
FROM (
  SELECT d.year, f.status, count(*) AS n_orders, sum(f.total_price) AS revenue,
         CAST(sum(f.total_price) * 100 AS HUGEINT) AS cents,
         sum(CAST(sum(f.total_price) * 100 AS HUGEINT)) OVER (PARTITION BY d.year) AS year_cents
  FROM fact f JOIN dim_date d USING (date_key)
  GROUP BY d.year, f.status
)
""",
)
REVENUE_BY_WEEKDAY_SQL = _with(
    _FACT,
    """
SELECT d.day_of_week, d.day_name, d.is_weekend AS weekend, count(*) AS n_orders,
       CAST(sum(f.total_price) AS DECIMAL(25,2)) AS revenue
FROM fact f JOIN dim_date d USING (date_key)
GROUP BY d.day_of_week, d.day_name, d.is_weekend
""",
)
LOAD_WAREHOUSE_SQL = _with(
    _FACT,
    """
SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM dim_customers) AS n_rows,
       (SELECT count(*) FROM cust_cand) - (SELECT count(*) FROM dim_customers) AS n_rejected
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products),
       (SELECT count(*) FROM prod_cand) - (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'dim_categories', (SELECT count(*) FROM dim_categories),
       (SELECT count(*) FROM cat_cand) - (SELECT count(*) FROM dim_categories)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date), 0
UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM fact), (SELECT count(*) FROM rejected WHERE reason IS NOT NULL)
""",
)
STOCK_OUTLOOK_SQL = _with(
    _CLEAN + f""",
latest AS (
  SELECT DISTINCT ON (product_id) product_id, quantity_available AS counted, {_ts('last_updated')} AS counted_at
  FROM inventory WHERE {_ts('last_updated')} IS NOT NULL ORDER BY product_id, {_ts('last_updated')} DESC, _id DESC
),
sales AS (
  SELECT l.product_id, sum(quantity) FILTER (order_date > counted_at) AS since, sum(quantity) FILTER (year(order_date) = 2025) AS in_year
  FROM latest l JOIN o_clean o ON o.product_id = l.product_id AND o.status = 'Completed' GROUP BY l.product_id
),
stock AS (
  SELECT p._id AS product_id, counted, counted_at, CAST(coalesce(since, 0) AS BIGINT) AS sold_since,
         CAST(counted - coalesce(since, 0) AS BIGINT) AS on_hand, in_year
  FROM products p JOIN latest l ON p._id = l.product_id LEFT JOIN sales s ON s.product_id = p._id
)""",
    """
SELECT product_id, counted, counted_at, sold_since, on_hand,
       CASE WHEN on_hand <= 0 THEN 0 WHEN in_year > 0 THEN on_hand / (in_year / 365) END AS days_left
FROM stock
""",
)

QUERIES = {
    "stock_outlook": STOCK_OUTLOOK_SQL,
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "clean_products": CLEAN_PRODUCTS_SQL,
    "clean_orders": CLEAN_ORDERS_SQL,
    "retype_order_date": RETYPE_ORDER_DATE_SQL,
    "row_counts": ROW_COUNTS_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_columns": CHECK_COLUMNS_SQL,
    "load_dim_customers": LOAD_DIM_CUSTOMERS_SQL,
    "load_dim_products": LOAD_DIM_PRODUCTS_SQL,
    "load_dim_categories": LOAD_DIM_CATEGORIES_SQL,
    "load_fact_orders": LOAD_FACT_ORDERS_SQL,
    "fact_rejects": FACT_REJECTS_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "preview_fact": PREVIEW_FACT_SQL,
    "extract_to_lake": EXTRACT_TO_LAKE_SQL,
    "rewrite_order_year": REWRITE_ORDER_YEAR_SQL,
    "read_order_year": READ_ORDER_YEAR_SQL,
    "customers_by_city": CUSTOMERS_BY_CITY_SQL,
    "top_rated_products": TOP_RATED_PRODUCTS_SQL,
    "highest_stock": HIGHEST_STOCK_SQL,
    "lowest_stock": LOWEST_STOCK_SQL,
    "unpivot_stock_metrics": UNPIVOT_STOCK_METRICS_SQL,
    "brand_metric_mean": BRAND_METRIC_MEAN_SQL,
    "revenue_by_city": REVENUE_BY_CITY_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "orders_by_method": ORDERS_BY_METHOD_SQL,
    "orders_by_payment": ORDERS_BY_PAYMENT_SQL,
    "order_share_by_method": ORDER_SHARE_BY_METHOD_SQL,
    "order_share_by_payment": ORDER_SHARE_BY_PAYMENT_SQL,
    "revenue_by_product": REVENUE_BY_PRODUCT_SQL,
    "revenue_by_category_month": REVENUE_BY_CATEGORY_MONTH_SQL,
    "revenue_by_year_status": REVENUE_BY_YEAR_STATUS_SQL,
    "revenue_by_weekday": REVENUE_BY_WEEKDAY_SQL,
    "load_warehouse": LOAD_WAREHOUSE_SQL,
}
