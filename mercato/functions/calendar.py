"""The calendar dimension: one row per day with its ISO and display attributes.

Day and month names are the full English names right-padded with blanks to 9
characters; the quarter label is ``Q`` and its number.  ``day_of_week`` is the
ISO weekday (Monday 1 .. Sunday 7) and ``week_of_year`` the ISO week, kept next
to the calendar year (so 2016-01-03 is week 53 of year 2016).  Holidays are
not tracked: ``is_holiday`` is false and ``holiday_name`` NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.config import CALENDAR_END, CALENDAR_START
from mercato.functions.timeparse import date_key


def date_spine(spark: SparkSession, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, as column ``full_date``.

    Built from ``spark.range`` so the rows are generated in parallel rather
    than exploded from a single array.
    """
    n_days = (end - start).days + 1
    if n_days <= 0:
        raise ValueError(f"empty calendar range {start}..{end}")
    return spark.range(n_days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date")
    )


def iso_weekday(d: Column) -> Column:
    """ISO weekday, Monday 1 .. Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def calendar_columns(d: Column) -> list[Column]:
    """The 15 calendar attributes of a date column, in dimension order."""
    dow = iso_weekday(d)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        dow.alias("day_of_week"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_number"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.quarter(d).alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.year(d).alias("year"),
        dow.isin(6, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        F.lit(None).cast("string").alias("holiday_name"),
    ]


def build_dim_date(
    spark: SparkSession,
    start: _dt.date = CALENDAR_START,
    end: _dt.date = CALENDAR_END,
) -> DataFrame:
    """The calendar dimension ``dim_date`` for ``start``..``end``."""
    return date_spine(spark, start, end).select(*calendar_columns(F.col("full_date")))
