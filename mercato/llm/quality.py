"""Quality classifier: regularised quadratic discriminant analysis over statistics of the whole text.

Each class is a normal distribution of transformed statistics.  Its covariance is shrunk towards a multiple of the
identity, so that a class of few examples still has a usable inverse.  A document's score comes from the difference of
the two log densities, whose Mahalanobis distances are computed with Cholesky factors that are made once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm import textbytes
from mercato.llm.tables import written

SHRINKAGE = 0.05
CUTOFF = 0.3

STATISTICS = (
    "words", "word_length", "upper", "digits", "symbols", "stops", "bars", "other_letters", "lines", "repeats",
    "second_repeats", "shouts",
)

_CLASS = np.full(256, 3, np.uint8)  # symbols
_CLASS[0x80:] = 5
_CLASS[ord("a") : ord("z") + 1] = 0
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[ord("0") : ord("9") + 1] = 2
_CLASS[[ord(c) for c in ".,;:'?"]] = 4
_CLASS[textbytes.WHITE] = 6


def statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The ``STATISTICS`` of each row of flat text, each on a scale where classes look roughly normal."""
    counts = np.zeros((len(bounds) - 1, 10))
    kinds = _CLASS[data]
    marks = [kinds == i for i in range(1, 6)] + [data == ord("|"), data == ord("\n"), data == ord("!")]
    for i, mark in enumerate(marks):
        at = np.flatnonzero(mark)
        counts[:, i] = np.diff(np.searchsorted(at, bounds))
    starts, ends, rows = textbytes.words(data, bounds)
    hashes = textbytes.span_hashes(data, starts, ends)
    for i, apart in ((8, 1), (9, 2)):
        at = np.flatnonzero(hashes[apart:] == hashes[:-apart])
        counts[:, i] = np.diff(np.searchsorted(at, rows))
    n, size = np.diff(rows).astype(float), np.diff(bounds).astype(float)
    upper, digits, symbols, stops, other, bars, lines, shouts, repeats, second = counts.T
    share = lambda x, of: np.sqrt((x + 0.01) / (of + 1))
    return np.column_stack([
        np.log1p(n), np.log1p(size / np.maximum(n, 1)), share(upper, size), share(digits, size), share(symbols, size), share(stops, n),
        share(bars, n), share(other, size), share(lines, n), share(repeats, n), share(second, n), share(shouts, n),
    ])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x``, the statistics of the whole text; null counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in textbytes.chunks(batch.column("text")):
                x = statistics(data, bounds)
                values = pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), values], ["doc_id", "x"])

    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, x array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Means, inverse Cholesky factors and constants of the two classes, and the log odds of class 1."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray
    log_odds: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        logs = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for m, f, c in zip(self.means, self.factors, self.constants, strict=True)]
        return 1 / (1 + np.exp(-np.clip(logs[1] - logs[0] + self.log_odds, -500, 500)))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant | float:
    """Fit to all rows of ``x`` and ``label`` (0 or 1).

    Counts, sums and products are aggregated where the rows are; one row for each class reaches the driver.  With
    examples of fewer than two classes it returns a constant score: that of the only class, or 1 without any.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    sums = labelled.where("label IN (0, 1)").groupBy("label").agg(
        F.count("*").alias("n"), F.array(*[F.sum(F.col("x")[i]) for i in range(d)]).alias("s"),
        F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs]).alias("p"),
    )
    rows = {r["label"]: r for r in sums.collect()}
    if len(rows) < 2:
        return float(next(iter(rows), 1))
    means, factors, constants = [], [], []
    for label in (0, 1):
        n, mean, second = rows[label]["n"], np.array(rows[label]["s"]) / rows[label]["n"], np.zeros((d, d))
        for (i, j), p in zip(pairs, rows[label]["p"], strict=True):
            second[i, j] = second[j, i] = p / n
        covariance = second - np.outer(mean, mean)
        level = max(np.trace(covariance) / d, 1e-6)
        lower = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * level * np.eye(d))
        means.append(mean)
        factors.append(np.linalg.inv(lower))
        constants.append(-np.log(np.diag(lower)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(constants), float(np.log(rows[1]["n"] / rows[0]["n"])))


def learn(measured: DataFrame, labels: DataFrame, learn_from: Column) -> Discriminant | float:
    """Fit to the ``quality`` in ``labels`` of documents for which ``learn_from``, a condition on ``doc_id``, holds."""
    known = labels.where(learn_from).select("doc_id", F.col("quality").alias("label")).dropna()
    return fit(measured.join(known, "doc_id").select("x", "label"))


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, cutoff: float = CUTOFF) -> DataFrame:
    """Score every document: ``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``cutoff``).

    Only the text is an input of a score.  One row comes out for each row of ``docs``; empty and null texts get the score
    of their statistics, all near zero.  Labels other than 0 and 1 are ignored, as are other columns.
    """
    measured = written(document_statistics(docs), "statistics")
    model = learn(measured, labels, learn_from)

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(_scores(model, np.stack(x.to_list()))) if len(x) else pd.Series([], dtype="float64")

    return measured.select("doc_id", score("x").alias("score")).withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, learn_from: Column, cutoff: float = CUTOFF) -> DataFrame:
    """The rows of ``docs`` whose text scores ``cutoff`` or more, with all their columns.  Texts stay where they are read."""
    model = learn(written(document_statistics(docs), "statistics"), labels, learn_from)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        found = [_scores(model, statistics(data, bounds)) for _, _, data, bounds in textbytes.chunks(text)]
        return pa.array(np.concatenate([*found, np.zeros(0)]))

    return docs.where(score("text") >= cutoff)


def _scores(model: Discriminant | float, x: np.ndarray) -> np.ndarray:
    return np.full(len(x), model) if isinstance(model, float) else model.scores(x)
