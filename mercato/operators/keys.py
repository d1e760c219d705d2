"""Dense, stable surrogate keys at any scale.

A key numbers rows 1, 2, ... by their natural key in binary string order, and
can continue after an existing maximum.  A global ``row_number()`` would pull
every row into one task, so instead:

1. range-partition the rows by natural key and sort each partition;
2. tag each row with ``monotonically_increasing_id()``, whose upper bits are
   the partition index and lower 33 bits the position inside the partition;
3. write the tagged rows to a table under the session's checkpoint folder,
   compressed and by column, because range bounds are sampled and must not change between the two uses
   below, and so a lost executor cannot renumber anything;
4. count rows per partition (one row per partition), turn the counts into
   running offsets, and broadcast that small table back.

The broadcast table has one row per shuffle partition, so its size is bounded
by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.sources.tables import written_once

_POSITION_BITS = 33


def assign_dense_keys(
    df: DataFrame,
    natural_key: str,
    key_name: str,
    start_after: int | Column = 0,
    key_type: str = "int",
    distinct: bool = False,
) -> DataFrame:
    """Add ``key_name`` numbering rows ``start_after + 1, + 2, ...`` by ``natural_key`` ascending.

    With ``distinct``, rows repeating a natural key (identical copies) are
    dropped first.  The range partitioning already clusters each key in one
    partition, so this costs no extra shuffle.
    """
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    ranged = df.repartitionByRange(F.col(natural_key))
    if distinct:
        ranged = ranged.dropDuplicates([natural_key])
    tagged = written_once(ranged.sortWithinPartitions(natural_key).withColumn("_row_tag", F.monotonically_increasing_id()), "keyed")
    part = F.shiftright(F.col("_row_tag"), _POSITION_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_before"))
    position = F.col("_row_tag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    keyed = tagged.join(F.broadcast(offsets), part == F.col("_part")).withColumn(
        key_name, (base + F.col("_before") + position + F.lit(1)).cast(key_type)
    )
    return keyed.select(key_name, *df.columns)


def current_max_key(existing: DataFrame, key_name: str) -> int:
    """Largest key already assigned (0 for an empty table); a single aggregated value."""
    row = existing.agg(F.max(key_name).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def append_new_keys(
    existing: DataFrame,
    candidates: DataFrame,
    natural_key: str,
    key_name: str,
    key_type: str = "int",
    distinct: bool = False,
) -> DataFrame:
    """Rows of ``candidates`` whose natural key is not in ``existing``, keyed after its maximum.

    Existing rows keep their keys; running this again with its own output
    folded into ``existing`` yields nothing new.
    """
    new = candidates.join(existing.select(natural_key), natural_key, "left_anti")
    start = current_max_key(existing, key_name)
    return assign_dense_keys(new, natural_key, key_name, start, key_type, distinct)
