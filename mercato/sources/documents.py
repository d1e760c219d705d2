"""Document collections: nested records as JSON, one document a line, appended delivery by delivery.

Every delivery is a folder of its own, and counts once it stands in the collection's list of deliveries.  What a stopped
delivery leaves behind is never read, and a delivery that is repeated adds nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.timeparse import parse_timestamp
from mercato.sources.tables import document_sink, is_missing, scan_collection

_DELIVERIES = "delivery string, number bigint"
#: Holds the text of a line that isn't a document.
DAMAGED = "_damaged"


@dataclass(frozen=True)
class DocumentCollection:
    """A collection of documents with the fields of ``schema`` in the folder ``root``."""

    root: str
    schema: T.StructType
    fmt: str = "json"

    @property
    def _list(self) -> str:
        return f"{self.root.rstrip('/')}/_deliveries"

    def _path(self, delivery: str) -> str:
        return f"{self.root.rstrip('/')}/{delivery}"

    def deliveries(self, spark: SparkSession) -> list[str]:
        """The deliveries that count, in order; one name for each append."""
        try:
            return [r.delivery for r in spark.read.schema(_DELIVERIES).parquet(self._list).orderBy("number").collect()]
        except AnalysisException as error:
            if is_missing(error):
                return []
            raise

    def _lines(self, spark: SparkSession) -> DataFrame | None:
        paths = [self._path(d) for d in self.deliveries(spark)]
        if not paths:
            return None
        options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": DAMAGED} if self.fmt == "json" else {}
        schema = T.StructType([*self.schema.fields, T.StructField(DAMAGED, T.StringType())]) if self.fmt == "json" else self.schema
        return scan_collection(spark, paths, self.fmt, schema, options)

    def read(self, spark: SparkSession) -> DataFrame:
        """All documents.  Missing fields are null, and so is a missing nested record; text is as it was stored.

        Filters and column choices reach the reader.  Lines that aren't documents are left out: see :meth:`damaged`.
        """
        lines = self._lines(spark)
        if lines is None:
            return spark.createDataFrame([], self.schema)
        return lines.where(F.col(DAMAGED).isNull()).drop(DAMAGED) if DAMAGED in lines.columns else lines

    def damaged(self, spark: SparkSession) -> DataFrame:
        """The lines that can't be read as documents of the schema, as text (``line``)."""
        lines = self._lines(spark)
        if lines is None or DAMAGED not in lines.columns:
            return spark.createDataFrame([], "line string")
        # The reader gives the damaged text only beside other columns, so the condition, which always holds, uses them all.
        fields = F.length(F.to_json(F.struct(*self.schema.fieldNames()))) >= 0
        return lines.where(F.col(DAMAGED).isNotNull() & fields).select(F.col(DAMAGED).alias("line"))

    def append(self, documents: DataFrame, key: str | None = None) -> int:
        """Add documents, and return how many that were.

        With ``key``, those whose key the collection already holds are left out, as it stands then.  ``documents`` must hold
        each key once.  Null fields are written as such.
        """
        spark = documents.sparkSession
        rows = documents.select(*self.schema.fieldNames())
        if key:
            rows = rows.join(self.read(spark).select(key), key, "left_anti").select(*self.schema.fieldNames())
        delivery = f"delivery-{uuid.uuid4().hex[:12]}"
        document_sink(rows, self._path(delivery), self.fmt, {"ignoreNullFields": "false"} if self.fmt == "json" else None)
        added = scan_collection(spark, self._path(delivery), self.fmt, self.schema).count()
        if added:
            row = [(delivery, len(self.deliveries(spark)))]
            spark.createDataFrame(row, _DELIVERIES).coalesce(1).write.mode("append").parquet(self._list)
        return added


def in_year(column: str, year: int) -> Column:
    """Whether the text timestamp in ``column`` falls in ``year``.

    Such text sorts as its times do, so the bounds can be compared as text, which a document reader does while it parses.
    What has another layout is ruled out afterwards.
    """
    text = F.col(column)
    return (text >= f"{year:04d}-01-01 00:00:00") & (text < f"{year + 1:04d}-01-01 00:00:00") & parse_timestamp(column).isNotNull()
