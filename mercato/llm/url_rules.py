"""URL filter: allow and block rules on hosts and path prefixes, matched by hashes of URL expressions.

Each URL is expanded into the host suffixes and path prefixes that a rule could name.  They meet the rules in an
equi-join on a short prefix of their digests; the full digest then confirms the match, and the longest rule wins.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of the digest that the join uses.
SHORT_DIGITS = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``action`` (``allow`` or ``block``).  A rule fits its host and all
    subdomains if the URL's path starts with the rule's path; an empty rule path fits every path.  Of fitting rules
    the longest wins, then the longer host, then ``block``.  Without one, ``rule`` is null and ``verdict`` is
    ``default``.  Rules with a null field are ignored; null URLs and URLs without ``://`` have an empty host and
    path.  Columns of ``pages`` named like the new ones are replaced.  Repeated rows stay.
    """
    known = rules.select(
        F.col("host").alias("rule_host"), F.concat("host", "path").alias("rule"), "action",
        F.sha2(F.concat("host", "path"), 256).alias("digest"), F.length("host").alias("h"), F.length("path").alias("p"),
    ).dropna()
    # No more entries than a URL has characters, however many rules there are.
    lengths = known.agg(F.collect_set("h").alias("h"), F.collect_set("p").alias("p")).first()
    judged = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))}).drop("rule", "verdict")

    host, path = F.col("host"), F.col("path")
    suffixes = F.filter(
        _ints(lengths["h"]),
        lambda n: (n == F.length(host)) | ((n < F.length(host)) & (F.substring(host, -n - 1, F.lit(1)) == ".")),
    )
    prefixes = F.filter(_ints(lengths["p"]), lambda n: n <= F.length(path))
    expressions = F.flatten(
        F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.concat(F.right(host, h), F.left(path, p))))
    )
    named = (
        judged.select("host", "path").distinct()
        .select("host", "path", F.explode(expressions).alias("expression"))
        .withColumn("full", F.sha2("expression", 256))
        .withColumn("short", F.left("full", F.lit(SHORT_DIGITS)))
    )
    best = (
        named.join(known.withColumn("short", F.left("digest", F.lit(SHORT_DIGITS))), "short")
        .where("full = digest")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule"), F.length("rule_host"), "action", "rule")).alias("best"))
        .select("host", "path", "best.rule", F.col("best.action").alias("verdict"))
    )
    return judged.join(best, ["host", "path"], "left").select(
        *judged.columns, "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def _ints(values: list[int]) -> Column:
    return F.array(*[F.lit(v) for v in sorted(values)]).cast("array<int>")
