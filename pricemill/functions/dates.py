"""Interval bounds: month/day/year text as the jobs take it."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_MDY = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$")
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_bound(value: dt.date | str) -> dt.date:
    """A date, or ``M/D/YYYY`` text with one or two digit month and day.

    Impossible dates (``02/30/2011``) and any other layout raise ``ValueError``
    before any Spark work starts.
    """
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str):
        raise ValueError(f"date bound must be a date or M/D/YYYY text, got {value!r}")
    m = _MDY.match(value)
    if not m:
        raise ValueError(f"date bound must be M/D/YYYY, got {value!r}")
    month, day, year = (int(g) for g in m.groups())
    try:
        return dt.date(year, month, day)
    except ValueError as exc:
        raise ValueError(f"impossible date {value!r}") from exc


def parse_mdy(c: Column | str) -> Column:
    """Column form of :func:`parse_bound`: ``M/D/YYYY`` text to a date, else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, "M/d/yyyy"))
