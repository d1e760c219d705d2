"""Reading the landed collections.

Each collection is a Parquet dataset named after it inside one folder (the
export of the document store).  Other formats are read through
``spark.read.format(...)`` with an explicit schema so nothing is inferred.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.config import scratch_path

LANDED_TABLES = ("customers", "products", "inventory", "purchases", "topic_messages")


def table_path(folder: str, name: str) -> str:
    """Location of a landed table inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is at the path yet; other errors are real ones."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or one without rows if nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if is_missing(error):
            # Known to be empty while a query is planned, so that joins and unions with it take no job.
            return spark.createDataFrame([], schema).limit(0)
        raise


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table from ``folder`` (Parquet)."""
    return spark.read.parquet(table_path(folder, name))


def scan_collection(
    spark: SparkSession,
    path: str | list[str],
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A whole collection export in any Spark-readable format (JSON lines, Parquet, ...)."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def document_sink(df: DataFrame, path: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Append records (nested structs kept) to a collection export in any Spark-writable format."""
    df.write.format(fmt).options(**(options or {})).mode("append").save(path)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table of its own under the checkpoint root.

    Unlike cached rows, it isn't computed again when an executor is lost, or when a table that it was read from changes.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_state(spark: SparkSession, paths: list[str]) -> tuple:
    """Number, size and a digest of the files below ``paths``; any change to a file gives another result."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum("length"), F.sum(each)).first())


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, n_rows)``: all rows of each table, repeats included.

    Each count is a global aggregate with no columns read, which Parquet
    answers from file footers.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionAll, parts)
