"""Strict date parsing for text dates delivered with the weather."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_YMD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_ymd(text: Column | str, trim: bool = True) -> Column:
    """Date of a ``YYYY-MM-DD`` text, or null.

    Only that exact shape with a real calendar day parses: ``2017-9-1``,
    ``2017/09/01``, ``n/a`` and ``2017-02-30`` give null.  With ``trim`` the
    outer spaces are removed first.  Never raises, whatever the ANSI setting.
    """
    t = F.col(text) if isinstance(text, str) else text
    if trim:
        t = F.trim(t)
    return F.when(t.rlike(_YMD), F.try_to_date(t, "yyyy-MM-dd"))


def parse_ymd_sql(text: str, trim: bool = True) -> str:
    """DuckDB SQL twin of :func:`parse_ymd`."""
    t = f"trim({text}, ' ')" if trim else text
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END)"


def folder_date(year="year", month="month", day="day") -> Column:
    """The delivery folder ``year=/month=/day=`` as a date (null when not a real day)."""
    text = F.format_string("%04d-%02d-%02d", F.col(year), F.col(month), F.col(day))
    return F.try_to_date(text, "yyyy-MM-dd")
