"""Streaming consumers of the message log.

The log is read as a stream from the earliest offset, either from the brokers
(``format("kafka")``) or from a folder of log files in the log schema.  Each
micro-batch is handled in ``foreachBatch``:

- bad messages are appended to a dead-letter table with their position and
  reason, and consumption continues;
- per record id, the message with the lowest ``(partition_id, offset_id)``
  in the batch is kept (a grouped ``min``, so a redelivered hot key is reduced
  map-side);
- landing tables are partitioned by a hash of the record id, and a batch looks
  its ids up only in the partitions that they fall into, so replaying a batch
  after a failure, restarting the query or re-reading the log adds nothing;
- new records are appended to one landing table per topic.  Should a message
  with a lower position arrive later, its record takes the other's place.

Every table therefore holds one row per id, from the lowest position, however
the log is cut into batches.

While a stream drains a log, its micro-batches only write down what they
received, and many of them are taken into the landing tables or the order lake
together (see ``backlog``).

Batches are bounded with ``maxFilesPerTrigger`` (files) or
``maxOffsetsPerTrigger`` (brokers).  ``trigger(availableNow=True)`` drains the
log in such bounded batches and then stops, so no tail of records is left
behind.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mercato import config as C
from mercato.functions.messages import allow_repeated_fields, classify, decode_fields, parse_message
from mercato.functions.timeparse import parse_timestamp
from mercato.operators.cleaning import first_per_key
from mercato.schemas import ORDERS, TOPIC_LOG, TOPIC_OF_TABLE, TOPIC_SCHEMAS, TOPICS
from mercato.sources.partitions import finish_replacements, replace_partitions
from mercato.sources.tables import is_missing, read_or_empty, written_once
from mercato.streaming.backlog import Backlog, DrainingQuery

POSITION = ["_partition_id", "_offset_id"]

BATCH_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("n_messages", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

RECEIVED_SCHEMA = "topic string, partition_id int, offset_id bigint, doc_id string, reason string, msg_value binary, _batch_id bigint"

ORDERS_RECEIVED_SCHEMA = f"{RECEIVED_SCHEMA}, stream string"

# How many micro-batches are taken on together while a log is drained.
BATCHES_TOGETHER = 64

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("offset_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_value", T.BinaryType()),
    ]
)


# -- the log as a stream -------------------------------------------------------


@dataclass(frozen=True)
class LogSource:
    """Where the log comes from: broker options, or a folder of log files."""

    path: str | None = None
    kafka_options: dict[str, str] | None = None
    max_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """The log as a streaming DataFrame in the log schema, from the earliest offset."""
        if self.kafka_options is not None:
            reader = (
                spark.readStream.format("kafka")
                .option("subscribe", ",".join(TOPICS))
                .option("startingOffsets", "earliest")
                .options(**self.kafka_options)
            )
            if self.max_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(self.max_per_trigger))
            return reader.load().select(
                "topic",
                F.col("partition").alias("partition_id"),
                F.col("offset").alias("offset_id"),
                F.col("key").alias("msg_key"),
                F.col("value").alias("msg_value"),
                F.col("timestamp").alias("sent_at"),
            )
        if self.path is None:
            raise ValueError("a log source needs a folder or broker options")
        reader = spark.readStream.schema(TOPIC_LOG)
        if self.max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_per_trigger))
        return reader.parquet(self.path)


def adaptive_batch(batch: DataFrame) -> DataFrame:
    """Let the micro-batch's own work size its shuffles from the data.

    A streaming query runs on a clone of the session with adaptive execution
    switched off, because the streaming plan must keep fixed shuffle widths.
    What ``foreachBatch`` does with the batch is ordinary batch work: with
    adaptive execution back on, its shuffles and writes coalesce to what the
    batch needs instead of ``spark.sql.shuffle.partitions`` tiny tasks and
    files.  Only the stream's cloned session is changed.
    """
    conf = batch.sparkSession.conf
    conf.set("spark.sql.adaptive.enabled", "true")
    # Persisted intermediates of the batch may be coalesced the same way.
    conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
    return batch


def _ensure_table(
    spark: SparkSession, path: str, schema: T.StructType, partition_by: str | None = None
) -> None:
    """Create an empty Parquet table at ``path`` unless one is there."""
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
    except AnalysisException as error:
        if not is_missing(error):
            raise
        writer = spark.createDataFrame([], schema).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)


# -- landing -----------------------------------------------------------------


KNOWN_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("_id", T.StringType()), T.StructField("id_bucket", T.IntegerType())]
)


@dataclass
class LandingStore:
    """Landing tables per topic: records present before the log plus those landed from it.

    ``base`` maps a topic to the records landed before the log was read (for
    example the exported customers collection).  Records landed from the log
    go to ``root/<topic>`` with the topic's schema, their log position
    (``_partition_id``, ``_offset_id``), the micro-batch that landed them and
    when it did (``_landed_at``, milliseconds).  These tables, and the ids of
    ``base``, are partitioned into ``buckets`` by a hash of the id.
    """

    root: str
    base: dict[str, DataFrame] = field(default_factory=dict)
    buckets: int = 16

    def path(self, topic: str) -> str:
        return f"{self.root.rstrip('/')}/{topic}"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root.rstrip('/')}/_quarantine"

    @property
    def batches_path(self) -> str:
        return f"{self.root.rstrip('/')}/_batches"

    @property
    def received_path(self) -> str:
        return f"{self.root.rstrip('/')}/_received"

    @property
    def known_path(self) -> str:
        return f"{self.root.rstrip('/')}/_known"

    def journal(self, topic: str) -> str:
        return f"{self.root.rstrip('/')}/_replaced/{topic}"

    @staticmethod
    def schema(topic: str) -> T.StructType:
        fields = list(TOPIC_SCHEMAS[topic].fields) + [
            T.StructField("_partition_id", T.IntegerType()),
            T.StructField("_offset_id", T.LongType()),
            T.StructField("_batch_id", T.LongType()),
            T.StructField("_landed_at", T.LongType()),
            T.StructField("id_bucket", T.IntegerType()),
        ]
        return T.StructType(fields)

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64("_id"), F.lit(self.buckets)).cast("int").alias("id_bucket")

    def prepare(self, spark: SparkSession) -> None:
        """Finish what a stopped run left half done, and list the ids of ``base`` by bucket, once."""
        for topic in TOPICS:
            finish_replacements(spark, self.path(topic), self.journal(topic))
        try:
            spark.read.schema(KNOWN_SCHEMA).parquet(self.known_path)
        except AnalysisException as error:
            if not is_missing(error):
                raise
            ids = spark.createDataFrame([], KNOWN_SCHEMA)
            for topic, records in self.base.items():
                ids = ids.unionAll(records.select(F.lit(topic), "_id", self.bucket()))
            ids.repartition(self.buckets, "id_bucket").write.partitionBy("id_bucket").parquet(self.known_path)

    def records(self, spark: SparkSession, topic: str) -> DataFrame:
        """Each record landed from the log, from its lowest position."""
        return read_or_empty(spark, self.path(topic), self.schema(topic))

    def known_ids(self, spark: SparkSession, buckets: list[int]) -> DataFrame:
        """``(topic, _id)`` and position of every record landed in ``buckets``; those from before the log have position -1."""
        before = [F.lit(-1).cast("int").alias(POSITION[0]), F.lit(-1).cast("long").alias(POSITION[1])]
        here = F.col("id_bucket").isin(buckets)
        out = read_or_empty(spark, self.known_path, KNOWN_SCHEMA).where(here).select("topic", "_id", *before)
        for topic in TOPICS:
            out = out.unionAll(self.records(spark, topic).where(here).select(F.lit(topic), "_id", *POSITION))
        return out

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """The landed tables by name: what was there before the log, and what landed from it."""
        out = {}
        for name, topic in TOPIC_OF_TABLE.items():
            columns = TOPIC_SCHEMAS[topic].fieldNames()
            landed = self.records(spark, topic).select(*columns)
            out[name] = self.base[topic].select(*columns).unionByName(landed) if topic in self.base else landed
        return out

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.quarantine_path, QUARANTINE_SCHEMA)


def classify_batch(batch: DataFrame) -> DataFrame:
    """Position, record id, raw value and ``reason`` (NULL for good messages) of every message."""
    return classify(batch).select("topic", "partition_id", "offset_id", "doc_id", "reason", "msg_value")


def quarantine_batch(classified: DataFrame, store: LandingStore) -> None:
    """Append the bad messages to the dead-letter table, once per position."""
    spark = classified.sparkSession
    bad = classified.filter(F.col("reason").isNotNull()).select(
        "topic", "partition_id", "offset_id", "reason", F.col("msg_value").alias("raw_value")
    )
    bad = bad.dropDuplicates(["topic", "partition_id", "offset_id"])
    seen = store.quarantine(spark).select("topic", "partition_id", "offset_id")
    bad.join(seen, ["topic", "partition_id", "offset_id"], "left_anti").write.mode("append").parquet(
        store.quarantine_path
    )


def first_good_messages(classified: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Per ``(topic, _id)``, the good message with the lowest position: ``topic, _id, position, more, msg_value``."""
    good = classified.filter(F.col("reason").isNull()).select(
        "topic",
        F.col("doc_id").alias("_id"),
        F.col("partition_id").alias("_partition_id"),
        F.col("offset_id").alias("_offset_id"),
        *more,
        "msg_value",
    )
    return first_per_key(good, ["topic", "_id"], POSITION)


def decode_records(messages: DataFrame, topic: str, more: Sequence[str] = ()) -> DataFrame:
    """Messages of one topic decoded into that topic's schema, keeping their position and the columns ``more``."""
    allow_repeated_fields(messages.sparkSession)
    parsed = messages.filter(F.col("topic") == topic).withColumn("doc", parse_message(F.col("msg_value")))
    return parsed.select(*decode_fields(F.col("doc"), TOPIC_SCHEMAS[topic]), *POSITION, *more)


def receive_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    """The classified messages of one micro-batch, in ``RECEIVED_SCHEMA``."""
    return classify_batch(adaptive_batch(batch)).withColumn("_batch_id", F.lit(batch_id).cast("bigint"))


def land_messages(received: DataFrame, store: LandingStore) -> None:
    """Land the messages of one or more micro-batches: dead letters, then every topic's unseen records.

    The messages are reduced to the first one per ``(topic, _id)`` once.  A
    record lands if its id is new, or if this message has a lower position than
    the one that landed, whose row it then replaces.  Only records that land are
    decoded, topic by topic.
    """
    spark = received.sparkSession
    quarantine_batch(received, store)
    counts = received.groupBy("topic", F.col("_batch_id").alias("batch_id")).agg(F.count(F.lit(1)).alias("n_messages"))
    seen = read_or_empty(spark, store.batches_path, BATCH_SCHEMA).select("batch_id").distinct()
    counts.join(seen, "batch_id", "left_anti").write.mode("append").parquet(store.batches_path)
    first = first_good_messages(received, ["_batch_id"]).withColumn("id_bucket", store.bucket()).persist()
    try:
        buckets = [r[0] for r in first.select("id_bucket").distinct().collect()]
        known = (
            store.known_ids(spark, buckets).join(first.select("topic", "_id"), ["topic", "_id"], "left_semi")
            .groupBy("topic", "_id").agg(F.min(F.struct(*POSITION)).alias("_landed"))
        )
        earlier = F.col("_landed").isNull() | (F.struct(*POSITION) < F.col("_landed"))
        new = first.join(known, ["topic", "_id"], "left").where(earlier).withColumn("replaces", F.col("_landed").isNotNull()).drop("_landed")
        new = written_once(new, "batch")  # the landing tables that it was compared with are about to change
        # One row per topic and bucket at most: which tables have anything to add or to replace.
        found = new.groupBy("topic", "id_bucket", "replaces").count().collect()
        landed_at = F.lit(time.time_ns() // 1_000_000).alias("_landed_at")
        for topic in (t for t in TOPICS if t in {r.topic for r in found}):
            columns = store.schema(topic).fieldNames()
            rows = decode_records(new, topic, ["_batch_id", "id_bucket", "replaces"]).select("*", landed_at)
            if any(r.topic == topic and not r.replaces for r in found):
                rows.where("NOT replaces").select(*columns).write.mode("append").partitionBy("id_bucket").parquet(store.path(topic))
            if changed := [r.id_bucket for r in found if r.topic == topic and r.replaces]:
                better = rows.where("replaces").select(*columns)
                stay = store.records(spark, topic).where(F.col("id_bucket").isin(changed)).join(better.select("_id"), "_id", "left_anti")
                replace_partitions(stay.select(*columns).unionAll(better), store.path(topic), "id_bucket", changed, store.journal(topic))
    finally:
        first.unpersist()


def _start(
    spark: SparkSession, log: DataFrame, received: Callable[[DataFrame, int], DataFrame], backlog: Backlog, checkpoint: str, together: int | None
) -> StreamingQuery | DrainingQuery:
    """Follow ``log``; or drain it, with ``together`` micro-batches taken on at a time."""
    backlog.resume(spark)

    def receive(batch: DataFrame, batch_id: int) -> None:
        backlog.add(received(batch, batch_id))
        if len(backlog.waiting) >= (together or 1):
            backlog.take_on(batch.sparkSession)

    writer = log.writeStream.foreachBatch(receive).option("checkpointLocation", checkpoint)
    return DrainingQuery(writer.trigger(availableNow=True).start(), backlog, spark) if together else writer.start()


def start_landing(
    spark: SparkSession,
    source: LogSource,
    store: LandingStore,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery | DrainingQuery:
    """Start the consumer; with ``available_now`` it drains the log in bounded batches and stops.

    While it drains the log, ``BATCHES_TOGETHER`` micro-batches land at a time, and the rest when its end is awaited.
    Otherwise each lands at once.
    """
    store.prepare(spark)
    backlog = Backlog(store.received_path, RECEIVED_SCHEMA, lambda messages: land_messages(messages, store))
    return _start(spark, source.read(spark), receive_batch, backlog, checkpoint, BATCHES_TOGETHER if available_now else None)


def landed_records(spark: SparkSession, store: LandingStore) -> DataFrame:
    """``(topic, doc_id, partition_id, offset_id)`` of every record landed from the log."""
    out = None
    for topic in TOPICS:
        part = store.records(spark, topic).select(
            F.lit(topic).alias("topic"),
            F.col("_id").alias("doc_id"),
            F.col("_partition_id").alias("partition_id"),
            F.col("_offset_id").alias("offset_id"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def batch_summary(spark: SparkSession, store: LandingStore) -> DataFrame:
    """``(batch_id, topic, n_messages, n_landed)`` per micro-batch and topic."""
    messages = read_or_empty(spark, store.batches_path, BATCH_SCHEMA).select("batch_id", "topic", "n_messages")
    landed = None
    for topic in TOPICS:
        part = store.records(spark, topic).groupBy(F.col("_batch_id").alias("batch_id")).agg(
            F.count(F.lit(1)).alias("n_landed")
        ).withColumn("topic", F.lit(topic))
        landed = part if landed is None else landed.unionByName(part)
    return messages.join(landed, ["batch_id", "topic"], "left").select(
        "batch_id", "topic", "n_messages", F.coalesce("n_landed", F.lit(0)).alias("n_landed")
    )


# -- orders to the lake --------------------------------------------------------

LAKE_ORDER_SCHEMA = T.StructType(
    [f if f.name != "order_date" else T.StructField("order_date", T.TimestampNTZType()) for f in ORDERS.fields]
    + [T.StructField("_partition_id", T.IntegerType()), T.StructField("_offset_id", T.LongType()), T.StructField("year", T.IntegerType())]
)
SKIPPED_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("offset_id", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)
CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("n_orders", T.LongType()),
        T.StructField("raw_total", T.DoubleType()),
        T.StructField("batch", T.StringType()),
    ]
)


@dataclass
class OrderLake:
    """An order lake fed from the log, with a table of orders taken but not written.

    ``changes`` says by how much each batch changed a year's number and value of orders; that is what running totals
    follow, since a replaced order leaves its year again.
    """

    root: str
    known_orders: DataFrame | None = None
    first_year: int = C.FIRST_YEAR
    last_year: int = C.LAST_YEAR

    @property
    def orders_path(self) -> str:
        return f"{self.root.rstrip('/')}/orders"

    @property
    def skipped_path(self) -> str:
        return f"{self.root.rstrip('/')}/_skipped"

    @property
    def changes_path(self) -> str:
        return f"{self.root.rstrip('/')}/_changes"

    @property
    def received_path(self) -> str:
        return f"{self.root.rstrip('/')}/_received"

    @property
    def journal(self) -> str:
        return f"{self.root.rstrip('/')}/_replaced"

    def prepare(self, spark: SparkSession) -> None:
        finish_replacements(spark, self.orders_path, self.journal)
        _ensure_table(spark, self.skipped_path, SKIPPED_SCHEMA)
        _ensure_table(spark, self.changes_path, CHANGES_SCHEMA)
        _ensure_table(spark, self.orders_path, LAKE_ORDER_SCHEMA, partition_by="year")

    def orders(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(LAKE_ORDER_SCHEMA).parquet(self.orders_path)

    def skipped(self, spark: SparkSession) -> DataFrame:
        """Orders that couldn't go in, each once; one that a later message put into the lake is none of them."""
        return first_per_key(read_or_empty(spark, self.skipped_path, SKIPPED_SCHEMA), "_id", ["partition_id", "offset_id"]).join(
            self.orders(spark).select("_id"), "_id", "left_anti"
        )

    def taken(self, spark: SparkSession) -> DataFrame:
        """Every order taken so far: ``_id``, position (-1 from before the log), and the year and value it has in the lake."""
        nowhere = [F.lit(None).cast("int").alias("old_year"), F.lit(None).cast("double").alias("old_total")]
        before = [F.lit(-1).cast("int"), F.lit(-1).cast("long")]
        ids = self.orders(spark).select("_id", *[F.coalesce(c, b).alias(c) for c, b in zip(POSITION, before, strict=True)], F.col("year").alias("old_year"), F.col("total_price").alias("old_total"))
        ids = ids.unionAll(read_or_empty(spark, self.skipped_path, SKIPPED_SCHEMA).select("_id", "partition_id", "offset_id", *nowhere))
        if self.known_orders is not None:
            ids = ids.unionAll(self.known_orders.select("_id", *before, *nowhere))
        return ids


def orders_to_lake(received: DataFrame, lake: OrderLake) -> None:
    """Put the new orders of one or more micro-batches into the lake by year; count the ones that cannot go in.

    An order whose message has a lower position than the one taken before replaces it, in whichever year that was.
    ``received`` is in ``ORDERS_RECEIVED_SCHEMA``; ``stream`` names the stream of a batch, since each numbers its own.
    """
    spark = received.sparkSession
    batch = F.struct("stream", "_batch_id")
    start, end = received.agg(F.min(batch), F.max(batch)).first()
    if start is None:
        return
    first = decode_records(first_good_messages(received), "orders").persist()
    taken = lake.taken(spark).join(first.select("_id"), "_id", "left_semi").groupBy("_id").agg(
        F.min(F.struct(*POSITION)).alias("_taken"), F.max("old_year").alias("old_year"), F.max("old_total").alias("old_total")
    )
    new = first.join(taken, "_id", "left").where(F.col("_taken").isNull() | (F.struct(*POSITION) < F.col("_taken")))
    in_range = F.coalesce(F.col("year").between(lake.first_year, lake.last_year), F.lit(False))
    new = (
        new.withColumn("order_date", parse_timestamp("order_date")).withColumn("year", F.year("order_date"))
        .withColumn("in_range", in_range).drop("_taken")
    )
    try:
        new = written_once(new, "batch")  # the lake that it was compared with is about to change
        columns = LAKE_ORDER_SCHEMA.fieldNames()
        # At most one row for each pair of years.
        found = new.groupBy("in_range", F.when(F.col("in_range"), F.col("year")).alias("year"), "old_year").count().collect()
        batch_name = f"{start.stream}#{start._batch_id} to {end.stream}#{end._batch_id}"
        # What is written first counts: when the same batches are taken on again, this finds its orders taken, and its changes noted.
        if not lake_changes(spark, lake).where(F.col("batch") == batch_name).take(1):
            come = new.where("in_range").select("year", F.lit(1).alias("n"), F.coalesce("total_price", F.lit(0.0)).alias("t"))
            go = new.where("old_year IS NOT NULL").select("old_year", F.lit(-1), -F.coalesce("old_total", F.lit(0.0)))
            changes = come.unionAll(go).groupBy("year").agg(F.sum("n").cast("long").alias("n_orders"), F.sum("t").alias("raw_total"))
            changes.withColumn("batch", F.lit(batch_name)).coalesce(1).write.mode("append").parquet(lake.changes_path)
        if changed := sorted({y for r in found if r.old_year is not None for y in (r.old_year, r.year) if y is not None}):
            rows = new.where("in_range AND old_year IS NOT NULL").select(*columns)
            stay = lake.orders(spark).where(F.col("year").isin(changed)).join(new.where("old_year IS NOT NULL").select("_id"), "_id", "left_anti")
            replace_partitions(stay.select(*columns).unionAll(rows), lake.orders_path, "year", changed, lake.journal)
        new.where("NOT in_range").select(
            "_id",
            F.col("_partition_id").alias("partition_id"),
            F.col("_offset_id").alias("offset_id"),
            F.when(F.col("order_date").isNull(), "bad_date").otherwise("out_of_range").alias("reason"),
        ).write.mode("append").parquet(lake.skipped_path)
        # Every task writes the years that it has; no year is gathered in one.
        new.where("in_range AND old_year IS NULL").select(*columns).write.mode("append").partitionBy("year").parquet(lake.orders_path)
    finally:
        first.unpersist()


def lake_changes(spark: SparkSession, lake: OrderLake) -> DataFrame:
    return read_or_empty(spark, lake.changes_path, CHANGES_SCHEMA)


def start_orders_to_lake(
    spark: SparkSession, source: LogSource, lake: OrderLake, checkpoint: str, available_now: bool = True, together: int = 1
) -> StreamingQuery | DrainingQuery:
    """Continuously append newly arrived orders into the year-partitioned lake, each order once.

    Each batch is looked up in the whole lake.  So a long log is drained faster with ``together`` micro-batches taken on at
    a time, and the rest when its end is awaited.
    """
    lake.prepare(spark)
    backlog = Backlog(lake.received_path, ORDERS_RECEIVED_SCHEMA, lambda orders: orders_to_lake(orders, lake))

    def received(batch: DataFrame, batch_id: int) -> DataFrame:
        return receive_batch(batch.where("topic = 'orders'"), batch_id).withColumn("stream", F.lit(checkpoint))

    return _start(spark, source.read(spark), received, backlog, checkpoint, together if available_now else None)


# -- running totals ------------------------------------------------------------

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("n_orders", T.LongType()),
        T.StructField("raw_total", T.DoubleType()),
    ]
)

# The totals table: every batch appends the complete totals under its batch id.
TOTALS_LOG_SCHEMA = T.StructType(TOTALS_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


def merge_totals(batch: DataFrame, batch_id: int, totals_path: str) -> None:
    """Fold one batch of the lake's changes into the running totals, once per batch id.

    The totals are a small table keyed by year; each batch appends the new
    complete totals tagged with its batch id, so a replayed batch finds its
    id already present and adds nothing, and a restart resumes from the
    latest totals.
    """
    spark = adaptive_batch(batch).sparkSession
    log = read_or_empty(spark, totals_path, TOTALS_LOG_SCHEMA)
    if log.filter(F.col("batch_id") == batch_id).limit(1).count() > 0:
        return
    previous = log.filter(F.col("batch_id") < batch_id)
    latest = previous.agg(F.max("batch_id").alias("batch_id"))
    carried = previous.join(latest, "batch_id").select("year", "n_orders", "raw_total")
    merged = carried.unionByName(batch).groupBy("year").agg(
        F.sum("n_orders").cast("bigint").alias("n_orders"), F.sum("raw_total").alias("raw_total")
    )
    merged.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(totals_path)


def start_revenue_by_year(
    spark: SparkSession,
    lake: OrderLake,
    totals_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running order count and raw order value per year over orders arriving in the lake.

    The lake's changes are read as a file stream, so every order counts once and
    a replaced one no longer, and the stream's checkpoint records which files
    were consumed.  The running totals themselves live in the small totals
    table (see :func:`merge_totals`), one row per year, so they survive
    restarts without a state store sized by the shuffle width.
    """
    reader = spark.readStream.schema(CHANGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    changes = reader.parquet(lake.changes_path).drop("batch")
    writer = changes.writeStream.foreachBatch(lambda df, bid: merge_totals(df, bid, totals_path)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()



def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The running totals as last published (those of the latest batch)."""
    log = read_or_empty(spark, totals_path, TOTALS_LOG_SCHEMA)
    latest = log.agg(F.max("batch_id").alias("batch_id"))
    return log.join(latest, "batch_id").where("n_orders > 0").select(*TOTALS_SCHEMA.fieldNames())
