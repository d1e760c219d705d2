"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.sources.tables import written_once


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node in ``links`` (``a``, ``b``).

    In each round, every node's larger neighbours and then its smaller ones are hung under its smallest neighbour, until
    all nodes hang directly under the smallest of their component.  A node's neighbours are never gathered in one row.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct()
    edges = written_once(edges, "links")
    state = None
    while True:
        both = edges.union(edges.select("u", "v")).toDF("n", "other")
        least = both.groupBy("n").agg(F.least(F.min("other"), F.min("n")).alias("m"))
        large = both.join(least, "n").where("other > n").select(F.col("other").alias("v"), F.col("m").alias("u")).distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v").where("u <> m").select(F.col("u").alias("v"), F.col("m").alias("u"))
        edges = written_once(small.union(least.select("v", F.col("m").alias("u"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).union(edges.select("u", "u").distinct())
