"""Report formatting as column expressions: numbers, money, escaping, run stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A column whose lower-cased name contains one of these words is shown as money.
MONEY_WORDS = ("revenue", "total", "price")
# Characters escaped in HTML text, in the order they are replaced.
HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"))

FILE_STAMP = "%Y%m%d_%H%M%S"
PAGE_STAMP = "%Y-%m-%d %H:%M:%S"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.DecimalType, T.FloatType, T.DoubleType)


def is_money(name: str) -> bool:
    lower = name.lower()
    return any(w in lower for w in MONEY_WORDS)


def number_text(c: Column, places: int) -> Column:
    """Thousands separators and ``places`` decimals, rounded half up."""
    return F.format_number(F.round(c, places), places)


def cell_text(c: Column, name: str, dtype: T.DataType) -> Column:
    """Display text of one cell; NULL becomes ''.

    Integers get separators except in a column named year; decimals and
    floats get separators and two places, with ``$`` for money columns.
    """
    if isinstance(dtype, _INTEGRAL):
        text = c.cast("string") if name.lower() == "year" else number_text(c, 0)
    elif isinstance(dtype, _FRACTIONAL):
        text = number_text(c, 2)
        if is_money(name):
            text = F.concat(F.lit("$"), text)
    elif isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def html_escape(c: Column) -> Column:
    for raw, entity in HTML_ESCAPES:
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def html_escape_text(s: str) -> str:
    for raw, entity in HTML_ESCAPES:
        s = s.replace(raw, entity)
    return s


def file_stamp(run_time: dt.datetime) -> str:
    """Run time as used in output names, e.g. ``20260101_120000``."""
    return run_time.strftime(FILE_STAMP)


def page_stamp(run_time: dt.datetime) -> str:
    return run_time.strftime(PAGE_STAMP)
