"""Exact duplicates: sorted runs of text digests, merged in rounds until one record is left for each text.

Every partition starts as a run of its own.  In each round, groups of runs merge: equal digests become one record that
keeps the count and the best document so far.  A text with very many copies has shrunk to one record for each run
before its records meet in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.tables import written

#: Runs at the start (partitions share them in turn), and runs merged into one in each round.
RUNS = 256
MERGED_AT_ONCE = 16


def bare_text(text: Column) -> Column:
    """Text without blanks, tabs, newlines, vertical tabs, form feeds and carriage returns; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` (SHA-256 of the bare text) and ``chars`` (code points of the original text)."""
    return docs.select(
        "doc_id", F.unhex(F.sha2(bare_text(F.col("text")), 256)).alias("digest"),
        F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
    )


def merge_runs(digested: DataFrame) -> DataFrame:
    """One row for each text: ``digest``, ``keep_id``, ``keep_chars`` and ``group_size``.

    The longest original text stays, then the smallest ``doc_id``; a null id only if no copy has another.
    """
    order = F.struct((-F.col("chars")).alias("less"), F.col("doc_id").isNull().alias("none"), F.col("doc_id"))
    runs = digested.select(
        "digest", F.pmod(F.spark_partition_id(), F.lit(RUNS)).alias("run"), order.alias("best"), F.lit(1).cast("long").alias("n")
    )
    count = RUNS
    while True:
        merged = runs.groupBy("digest", "run").agg(F.min("best").alias("best"), F.sum("n").alias("n"))
        if count == 1:
            break
        count = -(-count // MERGED_AT_ONCE)
        runs = merged.withColumn("run", F.pmod("run", F.lit(count)))
    return merged.select(
        "digest", F.col("best.doc_id").alias("keep_id"), (-F.col("best.less")).alias("keep_chars"), F.col("n").alias("group_size")
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with the copy that stays for it.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, one row for each row of ``docs``
    (``doc_id``, ``text``; other columns are ignored).  Texts without a visible character, null included, are copies of
    each other.  Rows that repeat an id and its text are all marked as kept; ``distinct_documents`` keeps one of them.
    """
    own = written(digests(docs), "digests")
    return own.join(merge_runs(own), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: exactly one for each text."""
    def keyed(df: DataFrame, digest: Column, chars: Column, doc_id: str) -> DataFrame:
        keys = {"__digest": digest, "__chars": chars, "__id": F.coalesce(F.col(doc_id).cast("string"), F.lit(""))}
        return df.withColumns(keys | {"__none": F.col(doc_id).isNull()})

    best = written(merge_runs(digests(docs)), "kept-texts")
    own = keyed(docs, F.unhex(F.sha2(bare_text(F.col("text")), 256)), F.coalesce(F.length("text"), F.lit(0)), "doc_id")
    keys = ["__digest", "__chars", "__id", "__none"]  # also for the last step, so that texts move only once
    return (
        own.join(keyed(best, F.col("digest"), F.col("keep_chars"), "keep_id"), keys, "left_semi")
        .dropDuplicates(keys).select(*docs.columns)
    )
