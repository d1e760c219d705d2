"""Replacing whole partitions of a partitioned Parquet table, or all of a table without partitions.

The new content is written in full beside the table before a partition is touched, and noted in a small log.  If the job
stops while it replaces partitions, ``finish_replacements`` copies that content again, so that no row is lost or doubled.
A reader should not read a partition while it is replaced.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.sources.tables import is_missing

_LOG = "content string, column string, value string, files int, done boolean"


def _log_path(journal: str) -> str:
    return f"{journal.rstrip('/')}/log"


def _note(spark: SparkSession, journal: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(_log_path(journal))


def _copy(spark: SparkSession, path: str, content: str, column: str, value: str, files: int) -> None:
    rows = spark.read.parquet(f"{content}/rows").where(F.col("__partition") == value).drop("__partition")
    rows = rows.repartition(files) if files else rows
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}" if column else path)


def replace_partitions(rows: DataFrame, path: str, column: str, values: list, journal: str, files: int = 0) -> None:
    """Make the partitions ``values`` of the table at ``path``, which is partitioned by ``column``, hold exactly ``rows``.

    A value without rows leaves an empty partition.  ``rows`` may read the same table.  ``files`` sets how many files each
    partition gets; otherwise that follows from how the rows were written.
    """
    spark = rows.sparkSession
    content = f"{journal.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    # The value stays a column: a folder for each would be missing where a partition has no rows.
    rows.withColumn("__partition", F.col(column).cast("string")).drop(column).sortWithinPartitions("__partition").write.parquet(f"{content}/rows")
    _replace(spark, path, journal, [(content, column, str(v), files) for v in values])


def replace_table(rows: DataFrame, path: str, journal: str) -> None:
    """Make the table at ``path``, which has no partitions, hold exactly ``rows``; they may be read from it."""
    content = f"{journal.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    rows.withColumn("__partition", F.lit("")).write.parquet(f"{content}/rows")
    _replace(rows.sparkSession, path, journal, [(content, "", "", 0)])


def _replace(spark: SparkSession, path: str, journal: str, steps: list[tuple]) -> None:
    _note(spark, journal, [(*s, False) for s in steps])
    for step in steps:
        _copy(spark, path, *step)
    _note(spark, journal, [(*s, True) for s in steps])


def finish_replacements(spark: SparkSession, path: str, journal: str) -> int:
    """Do again what a stopped job left unfinished in ``path``; returns how many partitions that were."""
    try:
        log = spark.read.schema(_LOG).parquet(_log_path(journal))
    except AnalysisException as error:
        if is_missing(error):
            return 0
        raise
    # One row for each partition of a replacement that stopped half-way.
    left = log.groupBy("content", "column", "value", "files").agg(F.max("done").alias("done")).where("NOT done").collect()
    for r in left:
        _copy(spark, path, r.content, r.column, r.value, r.files)
    if left:
        _note(spark, journal, [(r.content, r.column, r.value, r.files, True) for r in left])
    return len(left)
