"""Publishing records to the topics.

A message is ``(topic, msg_key, msg_value)`` with the record's ``_id`` as key,
so every version of a record lands in the same broker partition.  The sink is
either the brokers (``format("kafka")``, one topic per entity through the
``topic`` column) or a folder of Parquet files partitioned by topic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TopicSink:
    """Where messages go: broker options, or a folder partitioned by topic."""

    path: str | None = None
    kafka_options: dict[str, str] | None = None

    def write(self, messages: DataFrame) -> None:
        if self.kafka_options is not None:
            (
                messages.select(
                    "topic",
                    F.col("msg_key").cast("binary").alias("key"),
                    F.col("msg_value").cast("binary").alias("value"),
                )
                .write.format("kafka")
                .options(**self.kafka_options)
                .save()
            )
            return
        if self.path is None:
            raise ValueError("a topic sink needs a folder or broker options")
        messages.write.mode("append").partitionBy("topic").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Messages written to a folder sink, as ``(topic, msg_key, msg_value)``."""
        if self.path is None:
            raise ValueError("only a folder sink can be read back")
        return spark.read.parquet(self.path).select("topic", "msg_key", "msg_value")
