"""The corpus pipeline from documents to ids, on the tables with odd rows and on small ones made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mercato.config import scratch_path
from mercato.llm import mixture
from tests.conftest import data_dir


def _stages(spark, folder):
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        out.append(docs)
    return out


@pytest.fixture(scope="module")
def stages(spark):
    return _stages(spark, data_dir("odd"))


def test_each_stage_takes_effect_on_what_the_last_kept(spark, stages):
    documents = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    good, distinct, apart, mixed, encoded = stages
    assert all(s.columns == documents.columns for s in stages[:4])
    labels = spark.read.parquet(f"{data_dir('odd')}/labels.parquet").where("quality IS NOT NULL").select("doc_id", "quality").distinct()
    kept = {r.quality: r["count"] for r in good.join(labels, "doc_id").groupBy("quality").count().collect()}
    all_ = {r.quality: r["count"] for r in documents.join(labels, "doc_id").groupBy("quality").count().collect()}
    assert kept[1] >= 0.95 * all_[1] and kept.get(0, 0) <= 0.1 * all_[0]
    texts = [re.sub(r"[\x20\x09-\x0D]", "", r.text or "") for r in distinct.collect()]
    assert len(texts) == len(set(texts)) <= good.count()
    assert 0 < apart.count() <= distinct.count() and apart.join(distinct, "doc_id", "left_anti").count() == 0
    times = mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0]
    assert 1 <= times <= 2 and mixed.join(apart, "doc_id", "left_anti").count() == 0
    assert encoded.count() == mixed.count() and encoded.where("NOT exact").count() == 0


def test_small_and_empty_tables(spark):
    for rows in ([], [(1, None, None, None, None)], [(1, "", "en", "s", 0), (1, "", "en", "s", 0), (None, "a", None, None, 1)]):
        folder = scratch_path(spark, "documents")
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        assert _stages(spark, folder)[-1].count() <= 2 * len(rows)


def test_equal_rows_and_swapped_nulls_are_mixed_each(spark):
    rows = [(1, "one two three", "en", None), (1, "one two three", None, "en"), *[(2, "four five", "a", "en")] * 3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    found = mixture.mix_documents(docs, block_words=1)
    assert found.columns == docs.columns
    targets = {r.source: r.target / r.source_size for r in mixture.source_targets(docs.withColumn("size", mixture.word_count(F.col("text")))).collect()}
    for source, share in targets.items():
        mine = [r for r in rows if r[2] == source]
        got = [tuple(r) for r in found.where(F.col("source").eqNullSafe(source)).collect()]
        assert set(got) <= set(mine) and len(mine) * share <= len(got) <= len(mine) * share + 1
