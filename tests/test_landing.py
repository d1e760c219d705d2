"""Landing from the log: batch sizes don't change the result.  The messages are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mercato import jobs
from mercato.config import scratch_path
from mercato.functions.messages import classify
from mercato.schemas import TOPIC_LOG
from mercato.sources import partitions
from mercato.streaming import compact, health, ingest


def _message(partition, offset, text):
    return ("categories", partition, offset, b"k", text.encode(), None)


def _log(spark, rows):
    """A log of one file for each message, in the order in which they arrive."""
    log = scratch_path(spark, "log")
    for row in rows:
        spark.createDataFrame([row], TOPIC_LOG).coalesce(1).write.mode("append").parquet(log)
    return log


@pytest.mark.parametrize("per_trigger", [1, 100])
def test_lowest_position_lands_whatever_the_batches(spark, per_trigger):
    rows = [_message(1, 0, '{"_id": "a", "category_name": "x"}'), _message(1, 1, '{"_id": "b", "category_name": "stays"}')]
    rows += [_message(0, 50, '{"_id": "a", "category_name": "y"}'), _message(0, 60, '{"_id": "b", "category_name": 5'), _message(2, 0, '{"_id": "a", "category_name": "z"}')]
    store = ingest.LandingStore(scratch_path(spark, "landing"), buckets=1)
    source = ingest.LogSource(_log(spark, rows), max_per_trigger=per_trigger)
    for _ in range(2):  # reading the log again from its start adds nothing
        ingest.start_landing(spark, source, store, scratch_path(spark, "checkpoint")).awaitTermination()
        assert sorted(tuple(r) for r in ingest.landed_records(spark, store).collect()) == [("categories", "a", 0, 50), ("categories", "b", 1, 1)]
        table = spark.read.parquet(store.path("categories"))  # as it lies there, not as the store reads it
        assert sorted((r._id, r.category_name) for r in table.collect()) == [("a", "y"), ("b", "stays")]


def test_batches_of_a_drained_log_land_together(spark):
    """Made-up messages, one for each batch; nobody waits for the first run's end, so the next start lands what it received."""
    source = ingest.LogSource(_log(spark, [_message(0, i, f'{{"_id": "{i}"}}') for i in range(4)] + [_message(0, 4, "{")]), max_per_trigger=1)
    store, checkpoint = ingest.LandingStore(scratch_path(spark, "landing"), buckets=1), scratch_path(spark, "checkpoint")
    ingest.start_landing(spark, source, store, checkpoint).query.awaitTermination()
    assert store.records(spark, "categories").count() == 0
    ingest.start_landing(spark, source, store, checkpoint).awaitTermination()
    landed = store.records(spark, "categories").collect()
    assert sorted((r._id, r._offset_id) for r in landed) == [(str(i), i) for i in range(4)] and len({r._landed_at for r in landed}) == 1
    summary = ingest.batch_summary(spark, store).collect()
    assert sorted(r.batch_id for r in summary) == list(range(5)) and {r.n_messages for r in summary} == {1} and store.quarantine(spark).count() == 1

    following = ingest.start_landing(spark, source, store, scratch_path(spark, "checkpoint"), available_now=False)
    try:
        spark.createDataFrame([_message(0, 9, '{"_id": "late"}')], TOPIC_LOG).coalesce(1).write.mode("append").parquet(source.path)
        following.processAllAvailable()
    finally:
        following.stop()
    assert store.records(spark, "categories").count() == 5 and store.quarantine(spark).count() == 1


def _order(partition, offset, order_id, date, total):
    text = f'{{"_id": "{order_id}", "order_date": "{date}", "quantity": {total}, "total_price": {total}}}'
    return ("orders", partition, offset, b"k", text.encode(), None)


@pytest.mark.parametrize("per_trigger", [1, 100])
def test_orders_sent_again_with_other_values(spark, per_trigger):
    """Made-up orders that arrive again, changed, from a lower position: in another year, without a valid date, or valid only then."""
    rows = [_order(1, i, name, "2020-05-05 00:00:00", 1) for i, name in enumerate("abcd")] + [_order(1, 9, "e", "soon", 1)]
    rows += [_order(0, 0, "a", "2021-05-05 00:00:00", 2), _order(0, 1, "b", "2020-06-06 00:00:00", 3), _order(0, 2, "c", "soon", 4), _order(0, 3, "e", "2022-01-01 00:00:00", 5), _order(2, 0, "d", "2023-01-01 00:00:00", 9)]
    lake = ingest.OrderLake(scratch_path(spark, "lake"))
    source = ingest.LogSource(_log(spark, rows), max_per_trigger=per_trigger)
    totals, checkpoint = scratch_path(spark, "totals"), scratch_path(spark, "totals-checkpoint")
    for _ in range(2):
        ingest.start_orders_to_lake(spark, source, lake, scratch_path(spark, "checkpoint")).awaitTermination()
        ingest.start_revenue_by_year(spark, lake, totals, checkpoint).awaitTermination()
        table = spark.read.parquet(lake.orders_path)
        assert sorted((r._id, r.year, r.quantity) for r in table.collect()) == [("a", 2021, 2), ("b", 2020, 3), ("d", 2020, 1), ("e", 2022, 5)]
        assert [r._id for r in lake.skipped(spark).collect()] == ["c"]
        assert sorted(tuple(r) for r in ingest.read_totals(spark, totals).collect()) == [(2020, 2, 4.0), (2021, 1, 2.0), (2022, 1, 5.0)]


def test_orders_of_a_drained_log_are_taken_together(spark):
    """Made-up orders, one for each batch; nobody waits for the first run's end, so the next start takes what it received."""
    rows = [_order(0, i, f"o{i}", f"{2020 + i % 2}-05-05 00:00:00", i) for i in range(4)] + [_order(0, 4, "o0", "soon", 1), _message(0, 5, '{"_id": "x"}')]
    rows.append(("orders", 0, 6, b"k", b'{"_id": "twice", "order_date": "soon", "order_date": "2022-01-01 00:00:00"}', None))
    lake, checkpoint = ingest.OrderLake(scratch_path(spark, "lake")), scratch_path(spark, "checkpoint")
    source = ingest.LogSource(_log(spark, rows), max_per_trigger=1)
    ingest.start_orders_to_lake(spark, source, lake, checkpoint, together=64).query.awaitTermination()
    assert lake.orders(spark).count() == 0
    for _ in range(2):
        ingest.start_orders_to_lake(spark, source, lake, checkpoint, together=64).awaitTermination()
        assert sorted((r._id, r.year) for r in lake.orders(spark).collect()) == [("o0", 2020), ("o1", 2021), ("o2", 2020), ("o3", 2021), ("twice", 2022)]
        assert ingest.lake_changes(spark, lake).select("batch").distinct().count() == 1 and lake.skipped(spark).count() == 0


def test_a_replacement_that_stopped_is_finished(spark, monkeypatch):
    path, journal = scratch_path(spark, "table"), scratch_path(spark, "journal")
    spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "a int, p int").write.partitionBy("p").parquet(path)
    copy, copied = partitions._copy, []

    def stops(*args):
        if copied:
            raise RuntimeError("stopped")
        copied.append(copy(*args))

    monkeypatch.setattr(partitions, "_copy", stops)
    with pytest.raises(RuntimeError):
        partitions.replace_partitions(spark.read.parquet(path).where("p < 3").selectExpr("a + 10 AS a", "2 AS p"), path, "p", [1, 2], journal)
    monkeypatch.setattr(partitions, "_copy", copy)
    assert partitions.finish_replacements(spark, path, journal) == 2
    assert partitions.finish_replacements(spark, path, journal) == 0
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(3, 3), (11, 2), (12, 2)]


def test_object_may_repeat_a_field(spark):
    df = spark.createDataFrame([_message(0, 0, '{"_id": "a", "x": 1, "x": 2}')], TOPIC_LOG)
    assert classify(df).select("doc_id", "reason").first() == ("a", None)


def test_second_load_appends_once(spark, tmp_path):
    from tests.conftest import data_dir

    out, folder = str(tmp_path / "warehouse"), data_dir("sf0.001")
    added = jobs.incremental_fact_load(spark, folder, out).count()
    fact = spark.read.parquet(f"{out}/fact_orders")
    total = fact.count()
    assert 0 < added < total == fact.select("order_id").distinct().count()
    assert jobs.incremental_fact_load(spark, folder, out).count() == 0
    assert spark.read.parquet(f"{out}/fact_orders").count() == total


def test_compacting_keeps_rows_and_lets_the_stream_go_on(spark):
    lake = ingest.OrderLake(scratch_path(spark, "lake"))
    rows = [_order(0, i, f"o{i}", f"{2020 + i // 6}-05-05 00:00:00", i) for i in range(8)]
    checkpoint, log = scratch_path(spark, "checkpoint"), _log(spark, rows)
    source = ingest.LogSource(log, max_per_trigger=1)
    ingest.start_orders_to_lake(spark, source, lake, checkpoint).awaitTermination()
    repeat = lake.orders(spark).where("_id = 'o1'").drop("year")
    repeat.write.mode("append").parquet(f"{lake.orders_path}/year=2020")

    def table():
        return sorted(map(str, lake.orders(spark).collect())), {r[0] for r in lake.orders(spark).select(F.input_file_name()).distinct().collect()}

    before, files = table()
    counts = {r.year: (r.n_rows, r.n_files) for r in compact.compact_order_lake(spark, lake).collect()}
    after, fewer = table()
    assert after == before and len(fewer) < len(files) and {f for f in files if "year=2021" in f} <= fewer
    assert counts[2020][0] == 7 and counts[2020][1] <= 4 and counts[2021] == (2, 2) and counts[2017] == (0, 0)
    compact.compact_order_lake(spark, lake).collect()
    assert table() == (after, fewer)
    spark.createDataFrame([rows[0], _order(0, 9, "new", "2020-01-01 00:00:00", 1)], TOPIC_LOG).coalesce(1).write.mode("append").parquet(log)
    ingest.start_orders_to_lake(spark, source, lake, checkpoint).awaitTermination()
    assert lake.orders(spark).where("year = 2020").count() == 8


def test_health_counts_repeats_by_position_however_late(spark):
    """Made-up messages: the first delivery of a record arrives last, and an hour has only damaged ones."""
    at = [dt.datetime(2024, 1, 1, h, 59, 59) for h in range(4)]
    good, bad = b'{"_id": "a"}', b"{"
    rows = [("t", 1, 5, b"k", good, at[0]), ("t", 1, 6, b"k", good, at[1]), ("u", 1, 7, b"k", good, at[1]), ("t", 0, 9, b"k", good, at[2]), ("t", 0, 10, b"k", bad, at[3]), ("t", 0, 11, b"k", None, at[3])]
    log = _log(spark, rows)
    for per_trigger in (1, 100):
        root = scratch_path(spark, "health")
        for _ in range(2):
            health.start_topic_health(spark, ingest.LogSource(log, max_per_trigger=per_trigger), root).awaitTermination()
        health.add_batch(spark.read.schema(TOPIC_LOG).parquet(log), 0, root)  # a batch that is run again
        found = {(r.topic, r.hour.hour): (r.n_messages, r.n_bad, r.n_repeats) for r in health.topic_health(spark, root).collect()}
        assert found == {("t", 0): (1, 0, 1), ("t", 1): (1, 0, 1), ("u", 1): (1, 0, 0), ("t", 2): (1, 0, 0), ("t", 3): (2, 2, 0)}
