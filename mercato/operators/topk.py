"""Top-k with a deterministic order and a rank column.

``orderBy(...).limit(k)`` becomes Spark's ``TakeOrderedAndProject``: every
partition keeps only its own best ``k`` rows and the driver merges those, so
no full sort or shuffle of the input happens.  The rank is numbered over the
``k`` survivors only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int = 10, rank_name: str | None = None) -> DataFrame:
    """The first ``k`` rows under ``order`` (which must be a total order), optionally ranked 1..k."""
    best = df.orderBy(*order).limit(k)
    if rank_name is None:
        return best
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
