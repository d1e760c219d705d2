"""Data-quality rules of the warehouse schema, checked in one pass.

A :class:`ColumnRule` states what a column must satisfy: not NULL, at most so
many characters, and (for money and ratings) that the value fits a decimal
type.  Violations are produced per row as an array of ``(column_name, rule)``
and exploded, so a row breaking several rules gives several rows and no
shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnRule:
    """Constraints on one column of a candidate table.

    ``source`` names the unconverted value when the column is a conversion that
    can fail (a double cast to a decimal): the value breaks ``decimal_range``
    when the source is present but the converted column is NULL.
    """

    column: str
    not_null: bool = True
    max_length: int | None = None
    source: str | None = None


def violations(rules: list[ColumnRule]) -> Column:
    """Array of ``struct(column_name, rule)`` for every rule the row breaks."""
    checks: list[Column] = []
    for r in rules:
        value = F.col(r.column)
        if r.source is not None:
            raw = F.col(r.source)
            if r.not_null:
                checks.append(F.when(raw.isNull(), _v(r.column, "not_null")))
            checks.append(F.when(raw.isNotNull() & value.isNull(), _v(r.column, "decimal_range")))
            continue
        if r.not_null:
            checks.append(F.when(value.isNull(), _v(r.column, "not_null")))
        if r.max_length is not None:
            checks.append(F.when(F.length(value) > r.max_length, _v(r.column, "max_length")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def _v(column: str, rule: str) -> Column:
    return F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"))


def split_by_rules(candidates: DataFrame, rules: list[ColumnRule]) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``; rejected rows carry ``failed_rules`` (array of violations)."""
    tagged = candidates.withColumn("failed_rules", violations(rules))
    accepted = tagged.filter(F.size("failed_rules") == 0).drop("failed_rules")
    rejected = tagged.filter(F.size("failed_rules") > 0)
    return accepted, rejected


def column_violations(
    candidates: DataFrame, rules: list[ColumnRule], table_name: str, id_column: str
) -> DataFrame:
    """``(table_name, natural_id, column_name, rule)``: one row per rule broken by a candidate."""
    return candidates.select(
        F.lit(table_name).alias("table_name"),
        F.col(id_column).alias("natural_id"),
        F.explode(violations(rules)).alias("v"),
    ).select("table_name", "natural_id", "v.column_name", "v.rule")


def duplicate_keys(tables: dict[str, DataFrame], key: str = "_id") -> DataFrame:
    """``(table_name, key_value, n_rows)`` for every key value held by more than one row.

    Each table is grouped by the key with map-side partial counts, so a key
    repeated in a third of the rows is combined before the shuffle.
    """
    parts = [
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .select(F.lit(name).alias("table_name"), "key_value", "n_rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionAll, parts)


def missing_references(candidates: DataFrame, id_column: str, keys: list[str]) -> DataFrame:
    """``(id, key_name)`` for every key column that is NULL after the dimension lookups."""
    flags = F.filter(
        F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in keys]), lambda x: x.isNotNull()
    )
    return candidates.select(F.col(id_column), F.explode(flags).alias("key_name"))
