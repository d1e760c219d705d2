"""Health of the message log: messages, undecodable ones and repeated deliveries per topic and hour.

Which delivery of a record is the first may change with every late message.  So each micro-batch only adds its counts per
hour and the first position of each of its records; the report puts them together.  A batch counts once its name is in the
list of finished batches, so one that stopped half way and is run again counts once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.functions.messages import classify
from mercato.sources.tables import read_or_empty
from mercato.streaming.ingest import LogSource, adaptive_batch

COUNTS = "topic string, hour timestamp_ntz, n_messages bigint, n_bad bigint, part string"
FIRSTS = "topic string, doc_id string, first struct<partition_id int, offset_id bigint, hour timestamp_ntz>, part string"
FINISHED = "batch_id bigint, part string"


def _hour(time: Column) -> Column:
    return F.make_timestamp_ntz(F.year(time), F.month(time), F.dayofmonth(time), F.hour(time), F.lit(0), F.lit(0))


def add_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Add one micro-batch of the log to the tables under ``root``, unless it is in them."""
    spark = adaptive_batch(batch).sparkSession
    if read_or_empty(spark, f"{root}/finished", FINISHED).where(F.col("batch_id") == batch_id).take(1):
        return
    part = uuid.uuid4().hex
    seen = classify(batch).select("topic", _hour(F.col("sent_at").cast("timestamp_ntz")).alias("hour"), "doc_id", "reason", "partition_id", "offset_id").persist()
    try:
        counts = seen.groupBy("topic", "hour").agg(F.count(F.lit(1)).alias("n_messages"), F.count("reason").alias("n_bad"))
        counts.write.parquet(f"{root}/counts/part={part}")
        good = seen.where("reason IS NULL").groupBy("topic", "doc_id")
        good.agg(F.min(F.struct("partition_id", "offset_id", "hour")).alias("first")).write.parquet(f"{root}/firsts/part={part}")
    finally:
        seen.unpersist()
    spark.createDataFrame([(batch_id, part)], FINISHED).coalesce(1).write.mode("append").parquet(f"{root}/finished")


def start_topic_health(spark: SparkSession, source: LogSource, root: str, available_now: bool = True) -> StreamingQuery:
    """Follow the log; the tables and the stream's checkpoint lie together under ``root``."""
    root = root.rstrip("/")
    writer = source.read(spark).writeStream.foreachBatch(lambda rows, number: add_batch(rows, number, root))
    writer = writer.option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def topic_health(spark: SparkSession, root: str) -> DataFrame:
    """``(topic, hour, n_messages, n_bad, n_repeats)`` of all batches finished so far.

    A good message is a repeat if one with the same ``_id`` and topic lies at a lower position, however late that came.
    """
    root = root.rstrip("/")
    finished = read_or_empty(spark, f"{root}/finished", FINISHED).select("part")
    firsts = read_or_empty(spark, f"{root}/firsts", FIRSTS).join(finished, "part", "left_semi")
    firsts = firsts.groupBy("topic", "doc_id").agg(F.min("first").alias("first")).groupBy("topic", F.col("first.hour").alias("hour"))
    none = F.lit(0).cast("long")
    firsts = firsts.agg(F.count(F.lit(1)).alias("n_first")).select("topic", "hour", none.alias("n_messages"), none.alias("n_bad"), "n_first")
    counts = read_or_empty(spark, f"{root}/counts", COUNTS).join(finished, "part", "left_semi")
    both = counts.select("topic", "hour", "n_messages", "n_bad", none.alias("n_first")).unionAll(firsts)
    return both.groupBy("topic", "hour").agg(
        F.sum("n_messages").alias("n_messages"), F.sum("n_bad").alias("n_bad"), F.sum(F.col("n_messages") - F.col("n_bad") - F.col("n_first")).alias("n_repeats")
    )
