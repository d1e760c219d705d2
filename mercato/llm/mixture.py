"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, twice, and that line of words is cut into blocks of equal
length.  A golden-ratio sequence deals slots to the sources in proportion to their targets; a source's k-th slot takes
its k-th block.  Every stretch of the schedule therefore has nearly the target mix, and a source that is taken more
than once goes through all its documents before it starts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.tables import written

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_TIMES = 2
BLOCK_WORDS = 2048

_GOLDEN = 0.6180339887498949
#: Cells of the unit interval that an equi-join finds a slot's source by.
_CELLS = 1024
#: Documents of a source, and slots, that are numbered together in one group.
_GROUP = 8192


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most_times: float = MOST_TIMES
) -> DataFrame:
    """One row for each source: ``source``, ``source_no`` (from 0), ``source_size`` and ``target``, in words.

    Sources in code-point order, null last, take ``weights`` in turn and share ``total_share`` of all words.  No target
    passes ``most_times`` the source's size; what is above that is shared again by weight.  ``sized`` has ``source``
    and ``size``.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (
        sources.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(most_times)))
    )
    # In the order in which sources reach their limit, the first that doesn't reach it sets the words
    # for each weight; the same sum from any later source on is no larger.
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) * F.lit(total_share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    others = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rate = sources.withColumn("rate", left / others).withColumn("free", F.col("rate") * F.col("weight") <= F.col("most"))
    level = F.max(F.when(F.col("free"), F.col("rate"))).over(everyone)
    return rate.withColumn("level", level).select(
        "source", F.col("source_no").cast("long").alias("source_no"), "source_size",
        F.when(F.col("level").isNull(), F.col("most")).otherwise(F.least("most", F.col("level") * F.col("weight"))).alias("target"),
    )


def laid_out(docs: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """``docs`` (with ``source`` and ``size``) with their place in the source's shuffled line.

    Adds ``source_no``, ``source_size``, ``target``, ``place`` (number in the source) and ``start`` (words before it).
    Running sums are taken in small groups of documents by their random order, then shifted by the groups before.
    """
    groups = max(1, docs.select("source").count() // _GROUP)
    order = F.xxhash64(F.lit(seed), "doc_id")
    docs = docs.withColumns({"__order": order, "__group": F.floor((order / F.lit(2.0**64) + 0.5) * groups)})
    by_source = Window.partitionBy("source").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    groups_before = docs.groupBy("source", "__group").agg(F.sum("size").alias("words"), F.count("*").alias("n")).select(
        F.col("source").alias("s"), F.col("__group").alias("g"),
        F.coalesce(F.sum("words").over(by_source), F.lit(0)).alias("words_before"),
        F.coalesce(F.sum("n").over(by_source), F.lit(0)).alias("docs_before"),
    )
    inside = Window.partitionBy("source", "__group").orderBy("__order", "doc_id", "size")
    return (
        docs.withColumn("__no", F.row_number().over(inside))
        .withColumn("__words", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(groups_before, F.col("source").eqNullSafe(F.col("s")) & (F.col("__group") == F.col("g")))
        .withColumns({"place": F.col("__no") + F.col("docs_before"), "start": F.col("__words") + F.col("words_before")})
        .drop("__order", "__group", "__no", "__words", "s", "g", "words_before", "docs_before")
        .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    )


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: ``slot`` (its order), ``source_no`` and ``block`` (the source's blocks from 0, in order).

    Slot ``i`` falls on the golden-ratio point ``i * 0.618...`` modulo 1, and goes to the source whose share of the unit
    interval holds that point.  Sources get the blocks that their target needs: slots beyond are left out, and the few
    blocks that the sequence still owes a source at its end follow after it.
    """
    spark = targets.sparkSession
    everyone = Window.partitionBy()
    up_to = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    shares = (
        targets.where("target >= 1")
        .withColumns({"high": F.sum("target").over(up_to), "all": F.sum("target").over(everyone)})
        .select(
            "source_no", ((F.col("high") - F.col("target")) / F.col("all")).alias("low"), (F.col("high") / F.col("all")).alias("high"),
            F.ceil(F.floor("target") / block_words).alias("blocks"),
        )
    )
    slots = shares.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    cells = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * _CELLS), F.floor(F.col("high") * _CELLS))))
    points = spark.range(slots).select(F.col("id").alias("slot"), (F.col("id") * F.lit(_GOLDEN) % 1).alias("point"))
    dealt = (
        points.withColumn("cell", F.floor(F.col("point") * _CELLS)).join(cells, "cell")
        .where("point >= low AND point < high").select("slot", "source_no", F.floor(F.col("slot") / _GROUP).alias("part"))
    )
    parts = dealt.groupBy("source_no", "part").count().select(
        "source_no", "part",
        F.coalesce(F.sum("count").over(Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    )
    ranked = (
        dealt.withColumn("no", F.row_number().over(Window.partitionBy("source_no", "part").orderBy("slot")))
        .join(parts, ["source_no", "part"]).select("source_no", (F.col("before") + F.col("no") - 1).alias("block"), "slot")
    )
    needed = shares.select("source_no", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    return needed.join(ranked, ["source_no", "block"], "left").select(
        F.coalesce("slot", F.lit(slots) + F.col("block")).alias("slot"), "source_no", "block"
    )


def mix_sizes(docs: DataFrame, seed: int = 1, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words the mix takes of each document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``slots`` (where in the schedule its words go, in
    order), one row for each row of ``docs`` (``doc_id``, ``source``, ``text``; other columns are ignored).  Documents without words, null texts included, are taken 0 words of.
    A null source is a source like others.  The order is drawn from ``seed`` and ``doc_id``, so reruns agree.
    """
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = written(source_targets(sized), "targets")
    placed = laid_out(sized, targets, seed)
    rounds = placed.withColumn("begin", F.explode(F.array(F.col("start"), F.col("start") + F.col("source_size"))))
    last = F.col("begin") + F.greatest(F.col("size") - 1, F.lit(0))
    pieces = rounds.withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("begin") / block_words), F.floor(last / block_words)))
    )
    in_block = F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * block_words, F.floor("target")) - F.greatest(
        F.col("begin"), F.col("block") * block_words
    )
    return (
        pieces.join(schedule(targets, block_words), ["source_no", "block"], "left")
        .withColumn("words", F.when(F.col("slot").isNotNull(), F.greatest(in_block, F.lit(0))).otherwise(0))
        .groupBy("source_no", "place")
        .agg(
            *[F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")], F.sum("words").alias("taken"),
            F.sort_array(F.collect_set(F.when(F.col("words") > 0, F.col("slot")))).alias("slots"),
        )
        .drop("source_no", "place")
    )


def mix_documents(docs: DataFrame, seed: int = 1, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as rows of ``docs``, with all their columns: each document as often as the mix takes its first word.

    Whole documents come out, so a source's last document may pass its target.  Documents without words are left out.
    Rows are in the order of the schedule, within partitions and from one to the next.
    """
    # Places are worked out without the texts, which then join them once.  Rows that are equal in all columns share a key.
    nulls = F.concat(*[F.col(c).isNull().cast("string") for c in docs.columns])  # hashes pass over them
    keys = {"__a": F.xxhash64(nulls, *docs.columns), "__b": F.xxhash64(F.lit(seed), nulls, *docs.columns)}
    slim = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *[k.alias(n) for n, k in keys.items()]), "sizes")
    targets = written(source_targets(slim), "targets")
    times = F.filter(F.array(F.col("start"), F.col("start") + F.col("source_size")), lambda begin: begin < F.floor("target"))
    order = ("slot", "source_no", "begin")
    places = (
        laid_out(slim.where("size > 0"), targets, seed)
        .withColumn("begin", F.explode(times)).withColumn("block", F.floor(F.col("begin") / block_words))
        .join(schedule(targets, block_words), ["source_no", "block"]).select("__a", "__b", F.struct(*order).alias("__at"))
    )
    same = Window.partitionBy("__a", "__b").orderBy("__a")
    texts = docs.withColumns(keys).withColumn("__copy", F.row_number().over(same)).where("__copy = 1")
    mixed = written(places, "places").join(texts, ["__a", "__b"])
    return mixed.repartitionByRange("__at").sortWithinPartitions("__at").select(*docs.columns)
