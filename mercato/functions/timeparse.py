"""Strict parsing of the ``yyyy-MM-dd HH:mm:ss`` text timestamps.

Landed timestamps are text with no zone.  A value counts as a timestamp only
when the text has exactly that layout and names a real calendar time; empty
text, other layouts and impossible dates (2022-02-29, 24:00:00) become NULL.
The result is ``timestamp_ntz``, so no session time zone is ever applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.config import FIRST_YEAR, LAST_YEAR

_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Text in the exact layout to ``timestamp_ntz``; anything else to NULL.

    The length test rules out a trailing line break, which ``$`` would allow;
    ``try_cast`` rejects dates and times that do not exist.
    """
    text = _col(c)
    well_formed = (F.length(text) == 19) & text.rlike(_LAYOUT)
    return F.when(well_formed, text.try_cast("timestamp_ntz"))


def parse_date(c: Column | str) -> Column:
    """Date part of a strictly parsed text timestamp (NULL when it does not parse)."""
    return parse_timestamp(c).cast("date")


def in_year_range(ts: Column | str, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> Column:
    """True when a parsed timestamp falls in ``first``..``last``; NULL timestamps give False."""
    year = F.year(_col(ts))
    return F.coalesce(year.between(first, last), F.lit(False))


def date_key(c: Column | str) -> Column:
    """A date or timestamp as the integer ``yyyyMMdd``."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")
