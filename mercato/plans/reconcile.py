"""Accounting for every landed order row on its way into the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato import config as C
from mercato.functions.timeparse import parse_timestamp
from mercato.sources.tables import written_once


class UnexplainedOrders(RuntimeError):
    """Orders are neither in the fact nor rejected for a reason."""


def reconcile_orders(
    purchases: DataFrame, fact: DataFrame, rejects: DataFrame, first_year: int = C.FIRST_YEAR, last_year: int = C.LAST_YEAR
) -> DataFrame:
    """``(order_year, outcome, n_rows, sent_total, fact_total)`` of all landed rows.

    Of rows with one ``_id`` one stands for the order, the others are ``repeat``.  An order is ``bad_date``,
    ``out_of_range``, ``loaded`` if the written ``fact`` has it, or has the reason in ``rejects``.  Raises if one has none.
    """
    year = F.year(parse_timestamp("order_date"))
    orders = purchases.groupBy("_id").agg(F.count(F.lit(1)).alias("n"), F.first("order_date").alias("order_date"), F.first("total_price").alias("sent"))
    reasons = rejects.groupBy(F.col("order_id").alias("r")).agg(F.min("reason").alias("reason"))
    orders = (
        orders.withColumn("order_year", year)
        .join(fact.select(F.col("order_id").alias("f"), F.col("total_price").alias("loaded")), F.col("_id") == F.col("f"), "left")
        .join(reasons, F.col("_id") == F.col("r"), "left")
    )
    outcome = (
        F.when(F.col("order_year").isNull(), "bad_date")
        .when(~F.col("order_year").between(first_year, last_year), "out_of_range")
        .when(F.col("f").isNotNull(), "loaded").otherwise(F.col("reason"))
    )
    nothing = F.lit(0).cast("decimal(15,2)")
    one = F.struct(outcome.alias("outcome"), F.lit(1).cast("long").alias("n"), F.col("sent").alias("sent"), F.when(outcome == "loaded", F.col("loaded")).otherwise(nothing).alias("loaded"))
    more = F.struct(F.lit("repeat").alias("outcome"), (F.col("n") - 1).alias("n"), (F.col("sent") * (F.col("n") - 1)).alias("sent"), nothing.alias("loaded"))
    rows = orders.select("order_year", F.explode(F.array(one, more)).alias("x")).select("order_year", "x.*").where("n > 0")
    out = written_once(rows.groupBy("order_year", "outcome").agg(
        F.sum("n").alias("n_rows"), F.sum("sent").alias("sent_total"), F.sum("loaded").cast("decimal(25,2)").alias("fact_total")
    ), "reconciled")
    if lost := out.where("outcome IS NULL").agg(F.sum("n_rows")).first()[0]:
        raise UnexplainedOrders(f"{lost} orders are neither in the fact nor rejected")
    return out
