"""Draining a log whose messages are taken into tables that grow.

Looking ids up in such a table costs about as much for one micro-batch as for many.  So each micro-batch only writes its
messages down, in one job, and they are taken on together, many batches at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mercato.sources.tables import read_or_empty

TAKEN = "part string"


@dataclass
class Backlog:
    """Messages under ``path`` that were received, and those of them that still wait for ``take``.

    A batch that is run again is written down again, and a run that stops may have taken on messages without noting it.
    So ``take`` must know a message that it has seen by its position.
    """

    path: str
    schema: str
    take: Callable[[DataFrame], None]
    waiting: list[str] = field(default_factory=list)

    def add(self, messages: DataFrame) -> None:
        part = f"p{uuid.uuid4().hex}"
        messages.write.parquet(f"{self.path}/parts/part={part}")
        self.waiting.append(part)

    def take_on(self, spark: SparkSession) -> None:
        """Take on all waiting messages."""
        if self.waiting:
            self.take(spark.read.schema(self.schema).parquet(*[f"{self.path}/parts/part={part}" for part in self.waiting]))
            spark.createDataFrame([(part,) for part in self.waiting], TAKEN).coalesce(1).write.mode("append").parquet(f"{self.path}/taken")
            self.waiting = []

    def resume(self, spark: SparkSession) -> None:
        """Take on what a run that stopped left waiting."""
        parts = read_or_empty(spark, f"{self.path}/parts", f"{self.schema}, part string").select("part").distinct()
        # One row for each batch since messages were last taken on.
        self.waiting = [r.part for r in parts.join(read_or_empty(spark, f"{self.path}/taken", TAKEN), "part", "left_anti").collect()]
        self.take_on(spark)


@dataclass
class DrainingQuery:
    """A stream that ends with the log.  Waiting for its end also takes on the last messages; else the next start does."""

    query: StreamingQuery
    backlog: Backlog
    spark: SparkSession

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        ended = self.query.awaitTermination(timeout)
        if timeout is None or ended:
            self.backlog.take_on(self.spark)
        return ended

    def __getattr__(self, name: str):
        return getattr(self.query, name)
