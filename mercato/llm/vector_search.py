"""Exact top-k inner products: candidates in buckets of similar length, pruned by a bound for each query and bucket.

The longest vectors are searched first.  A query's k-th best score there, divided by the query's and a bucket's length,
is the least cosine that a candidate of that bucket needs.  Above 1, the query skips the bucket (length pruning).  A high
cosine leaves a short interval for the query's largest coordinate, and only candidates inside it are multiplied out
(coordinate pruning).  For a low one it is cheaper to multiply all candidates that are long enough.  Nothing is skipped
that could be in the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.tables import written

#: Candidates in a bucket, queries in a block, and the cosine from which coordinates prune better than lengths.
BUCKET = 8192
QUERIES = 2048
COORDINATE_COSINE = 0.7

_AT_ONCE = 256
_FOUND = "query_id long, vec_id long, score long"


def scaled_vectors(vectors: DataFrame, scale: float = 64.0) -> DataFrame:
    """``vec_id`` and ``v``: each component of ``embedding`` as ``floor(scale * x)``.

    Vectors that are null or hold null, NaN or infinity are left out, and repeated rows count once.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        "vec_id", F.transform(x, lambda c: F.floor(c * scale).cast("double")).alias("v")
    ).distinct()


def top_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``v`` with whole numbers, and ``is_query`` is a condition on ``vec_id``.  Ties go to
    the smaller ``vec_id``; a query with fewer candidates gets them all.  Vectors with the query's id are no candidates.
    Shorter arrays count as filled up with zeros.
    """
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, c: a + c * c))
    rows = vectors.count()
    bucketed = written(
        vectors.withColumn("length", length)
        .repartitionByRange(max(1, -(-rows // BUCKET)), F.col("length").desc(), "vec_id")
        .withColumn("bucket", F.spark_partition_id()),
        "vector-buckets",
    )
    # One number for each bucket, longest first.
    longest = [(r["bucket"], r["l"]) for r in bucketed.groupBy("bucket").agg(F.max("length").alias("l")).orderBy("bucket").collect()]
    if not longest:
        return _ranked(vectors.sparkSession.createDataFrame([], _FOUND), k)
    names, lengths = np.array([b for b, _ in longest]), np.array([l for _, l in longest])

    queries = bucketed.where(is_query).select("vec_id", "v", "length")
    blocks = max(1, -(-queries.count() // QUERIES))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    first = written(
        _searched(queries.withColumns({"least": F.lit(float("-inf")), "bucket": F.lit(int(names[0]))}), bucketed.where(F.col("bucket") == int(names[0])), blocks, k),
        "first-products",
    )
    least = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least"))

    @F.pandas_udf("array<int>")
    def worth_searching(length: pd.Series, least: pd.Series) -> pd.Series:
        reach = lengths[None, 1:] * length.to_numpy()[:, None] * (1 + 1e-9) >= least.to_numpy()[:, None]
        return pd.Series([names[1:][r] for r in reach])

    bounded = (
        queries.join(least, F.col("query_id") == F.col("vec_id"), "left").drop("query_id")
        .withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
        .withColumn("bucket", F.explode(worth_searching("length", "least")))
    )
    rest = _searched(bounded, bucketed.where(F.col("bucket") != int(names[0])), blocks, k)
    return _ranked(first.unionByName(rest), k)


def _searched(queries: DataFrame, candidates: DataFrame, blocks: int, k: int) -> DataFrame:
    """The best ``k`` of each bucket for each query that goes there, a block of queries and a bucket at a time."""
    everywhere = candidates.select(
        # New names' columns differ from the queries', which may come from the same table.
        *[F.col(c).alias(c) for c in ("bucket", "vec_id", "v", "length")],
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )

    def search(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        return best_in_bucket(q, c, k)

    return (
        queries.groupBy("block", "bucket").cogroup(everywhere.groupBy("block", "bucket")).applyInPandas(search, _FOUND)
    )


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out


def best_in_bucket(q: pd.DataFrame, c: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best candidates that reach its ``least`` score."""
    none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    if not len(q) or not len(c):
        return none
    c = c.sort_values("vec_id")
    width = max(1, int(q["v"].map(len).max()), int(c["v"].map(len).max()))
    queries, matrix, ids = _matrix(q["v"], width), _matrix(c["v"], width), c["vec_id"].to_numpy()
    lengths, own, least = c["length"].to_numpy(), q["vec_id"].to_numpy(), q["least"].to_numpy()
    size = q["length"].to_numpy()
    exact = size.max() * lengths.max() < 2.0**53  # else doubles could round a product
    units = matrix / np.maximum(lengths, 1e-300)[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.nan_to_num(least / (size * lengths.max()), nan=-1.0, posinf=2.0, neginf=-1.0)
    by_coordinate = (cosine >= COORDINATE_COSINE) & (size > 0)
    out = []

    def take(i: int, scores: np.ndarray, among: np.ndarray | None) -> None:
        names = ids if among is None else ids[among]
        good = np.flatnonzero((names != own[i]) & (scores >= least[i]))
        if len(good) > k:
            good = good[scores[good] >= np.partition(scores[good], len(good) - k)[len(good) - k]]
        good = good[np.lexsort((names[good], -scores[good]))][:k]
        out.append((np.full(len(good), own[i]), names[good], scores[good].astype("int64")))

    def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a @ b.T if exact else a.astype("int64") @ b.T.astype("int64")

    for i in np.flatnonzero(by_coordinate):
        t, unit = min(cosine[i], 1.0), queries[i] / size[i]
        f = int(np.abs(unit).argmax())
        spread = np.sqrt(max(0.0, (1 - t * t) * (1 - unit[f] ** 2))) + 1e-9
        # At an angle of at most arccos(t) to the query, a unit vector's coordinate f lies between these.
        low = unit[f] * t - spread if unit[f] < 1 and -unit[f] < t else -1.0
        high = unit[f] * t + spread if unit[f] < t else 1.0
        among = np.flatnonzero((units[:, f] >= low) & (units[:, f] <= high) & (lengths * size[i] * (1 + 1e-9) >= least[i]))
        take(i, products(queries[i], matrix[among]), among)
    rest = np.flatnonzero(~by_coordinate)
    for at in range(0, len(rest), _AT_ONCE):
        rows = rest[at : at + _AT_ONCE]
        with np.errstate(divide="ignore", invalid="ignore"):
            shortest = np.nan_to_num(least[rows] / size[rows], nan=0.0, posinf=0.0, neginf=0.0).min()
        among = np.flatnonzero(lengths * (1 + 1e-9) >= shortest)
        for i, scores in zip(rows, products(queries[rows], matrix[among]), strict=True):
            take(i, scores, among)
    return pd.DataFrame({n: np.concatenate([x[j] for x in out]) for j, n in enumerate(none.columns)})
