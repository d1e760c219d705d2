"""mercato: a retail warehouse built on Spark.

Landed customer, product, inventory and order collections (and the message log
that feeds them) become a Parquet lake, a validated star schema with dense
surrogate keys and a calendar dimension, and a set of revenue, customer, stock
and payment reports.  Every step is a DataFrame-to-DataFrame function; the
caller owns the SparkSession and all paths.

Subpackages:

- ``functions``: column-level building blocks (strict time parsing, money
  rounding, calendar attributes, JSON message encoding and decoding).
- ``operators``: table-level steps (cleaning, dense keys, data-quality checks,
  top-k, dimension joins).
- ``plans``: composite jobs (the warehouse load, incremental loads, reports,
  approximate reports, physical layout).
- ``sources``: reading landed tables, the Parquet lake, JDBC export and the
  message topics.
- ``streaming``: Structured Streaming consumers of the message log.
- ``jobs``: one runnable job per task, ``(spark, folder) -> DataFrame``.
"""

__version__ = "0.1.0"
