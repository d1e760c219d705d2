"""What text filters remove together and apart, for every order in which they could run.

Each document gets the set of filters that it fails.  All counts follow from how many documents have which set, so the
documents are read once and the orders are worked out on those few numbers.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.tables import written

FILTERS = "ABCDE"
REPEATED = "E"

#: Documents with one text that are compared with its first in one group.
_GROUP = 256
#: So many repeated hashes are sent to every executor (about 30 MB); beyond, the texts are shuffled to them.
_SENT_HASHES = 1_000_000

WORD = r"[^\x20\x09-\x0D]+"

#: The same counts as a statement over the tables ``documents`` and ``labels``.
COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents
), words AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts
), failed AS (
    SELECT w.doc_id, w.part,
        [len(words) < 100,
         100 * len(list_distinct(words)) < 80 * len(words),
         100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
         regexp_matches(text, '[#$%&*|]'),
         w.doc_id > min(w.doc_id) OVER (PARTITION BY text)] AS fails,
        coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic
    FROM words w LEFT JOIN labels l ON l.doc_id = w.doc_id
), letters AS (SELECT unnest([1, 2, 3, 4, 5]) AS n
), orders AS (
    SELECT [a.n, b.n, c.n, d.n, e.n] AS o FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.n, b.n, c.n, d.n, e.n])) = 5
), steps AS (SELECT o, n AS step, o[n] AS own, o[1:n - 1] AS before FROM orders, letters
), sets AS (SELECT part, fails, good, toxic, count(*) AS n FROM failed GROUP BY ALL
), seen AS (
    SELECT *, fails[own] AS here, len(list_filter(before, lambda x: fails[x])) > 0 AS earlier FROM sets, steps
), counted AS (
    SELECT part, array_to_string(list_transform(o, lambda x: chr((64 + x)::int)), '') AS filter_order, step, own,
        sum(n) FILTER (NOT here AND NOT earlier) AS kept,
        sum(n) FILTER (here AND NOT earlier) AS removed,
        sum(n) FILTER (here AND earlier) AS redundant,
        sum(n) FILTER (here AND len(list_filter(fails, lambda x: x)) = 1) AS unique_fails,
        sum(n) FILTER (here AND NOT earlier AND good) AS good_lost,
        sum(n) FILTER (here AND NOT earlier AND toxic) AS toxic_lost
    FROM seen GROUP BY ALL
)
SELECT part, filter_order, step::int AS step, coalesce(kept, 0)::bigint AS kept, coalesce(removed, 0)::bigint AS removed,
    coalesce(redundant, 0)::bigint AS redundant, coalesce(unique_fails, 0)::bigint AS unique_fails,
    coalesce(good_lost, 0)::bigint AS good_lost, coalesce(toxic_lost, 0)::bigint AS toxic_lost,
    coalesce(sum(removed) OVER (PARTITION BY part, own), 0)::bigint AS shapley
FROM counted
"""


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at a text alone, by letter; true where the text fails.

    A: under 100 words.  B: under 80% of the words differ.  C: over 10% of the characters are A-Z.  D: has one of ``#$%&*|``.
    """
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def repeats_of_earlier(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """``doc_id`` and ``hash`` of the documents whose exact text a document with a smaller ``doc_id`` has too.

    ``sketches`` has ``doc_id`` and ``hash`` of every text.  Only texts whose hash repeats are read again and compared.
    Those of one hash are dealt into groups, each of which gets the text's first document.
    """
    often = sketches.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash", F.ceil(F.col("n") / _GROUP).alias("groups"))
    often = written(often, "repeated-hashes")
    often = F.broadcast(often) if often.count() <= _SENT_HASHES else often.hint("merge")
    texts = docs.select("doc_id", F.xxhash64("text").alias("hash"), "text").join(often, "hash")
    first = texts.groupBy("hash", "text").agg(F.min("doc_id").alias("first"), F.max("groups").alias("groups"))
    first = first.select("hash", F.col("text").alias("same"), "first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("group"))
    texts = texts.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.col("groups")))
    return texts.join(first, (texts["hash"] == first["hash"]) & (texts["group"] == first["group"]) & (F.col("text") == F.col("same")) & (F.col("first") < F.col("doc_id")), "left_semi").select("doc_id", "hash")


def failed_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents fail which filters: ``part``, ``fails`` (one bit for each of ``FILTERS``), ``good``, ``toxic``, ``n``.

    ``part`` is the document's ``lang``, empty for null.  A null text is empty.  Rows with one ``doc_id`` each count; one
    without a ``doc_id`` repeats nothing.  A document without labels is neither good nor toxic; of repeated labels, any will
    do for either.  Columns that aren't named here are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    bits = [F.when(fails, 1 << FILTERS.index(letter)).otherwise(0) for letter, fails in text_failures(F.col("text")).items()]
    sketches = written(docs.select("doc_id", "part", F.xxhash64("text").alias("hash"), sum(bits, F.lit(0)).alias("own")), "failures")
    repeated = repeats_of_earlier(docs.select("doc_id", "text"), sketches).withColumn("own", F.lit(1 << FILTERS.index(REPEATED)))
    failures = sketches.where("own > 0").select("doc_id", "hash", "own").unionByName(repeated)
    failures = failures.groupBy(F.col("doc_id").alias("id"), F.col("hash").alias("h")).agg(F.bit_or("own").alias("fails"))
    marks = labels.groupBy(F.col("doc_id").alias("l")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (
        sketches.join(failures, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("h")), "left")
        .join(marks, F.col("doc_id") == F.col("l"), "left")
        .groupBy("part", F.coalesce("fails", F.lit(0)).alias("fails"), F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
        .agg(F.count("*").alias("n"))
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts for every part, order of the filters and step, zeros included.

    Returns ``part``, ``filter_order``, ``step`` (from 1), ``kept`` (left after it), ``removed`` (by its filter), ``redundant``
    (failing its filter, but gone before), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (of
    those removed), and ``shapley``: what the filter removes, summed over all orders.  No rows come of an empty table.
    """
    sets = written(failed_sets(docs, labels), "failed-sets")
    steps = [
        F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(i + 1).alias("step"), F.lit(1 << FILTERS.index(letter)).alias("own"), F.lit(sum(1 << FILTERS.index(x) for x in order[:i])).alias("before"))
        for order in permutations(FILTERS) for i, letter in enumerate(order)
    ]
    seen = sets.withColumn("at", F.explode(F.array(*steps))).select("*", "at.*")
    here, earlier = F.col("fails").bitwiseAND(F.col("own")) > 0, F.col("fails").bitwiseAND(F.col("before")) > 0
    counts = {
        "kept": ~here & ~earlier, "removed": here & ~earlier, "redundant": here & earlier, "unique_fails": F.col("fails") == F.col("own"),
        "good_lost": here & ~earlier & F.col("good"), "toxic_lost": here & ~earlier & F.col("toxic"),
    }
    counted = seen.groupBy("part", "filter_order", "step", "own").agg(*[F.sum(F.when(c, F.col("n")).otherwise(0)).alias(name) for name, c in counts.items()])
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
