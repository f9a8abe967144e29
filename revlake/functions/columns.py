"""Small column expressions shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(c="order_date") -> Column:
    """Calendar year as int; NULL for a NULL date."""
    return F.year(col_(c))


def month_of(c="order_date") -> Column:
    return F.month(col_(c))


def mean_double(c) -> Column:
    """Mean as ``double(sum) / count``.

    Computing the mean from the exact decimal sum keeps it reproducible
    across engines; the decimal ``avg`` rounds its intermediate scale.
    """
    c = col_(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def percent_change(current, previous) -> Column:
    """(current - previous) / previous * 100 as double; NULL when previous is NULL or 0."""
    cur, prev = col_(current).cast("double"), col_(previous).cast("double")
    return F.when(prev != 0, (cur - prev) / prev * 100.0)


def wall_time(value: dt.datetime) -> Column:
    """A timestamp without time zone as a literal, the same in every process and session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
