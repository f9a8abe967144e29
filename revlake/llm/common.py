"""Shared steps of the corpus operators: held-out rows, bounded samples."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str | Column) -> Column:
    """True for the quarter of the documents that models never learn from."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def is_held_out(doc_id: int) -> bool:
    """The same rule as :func:`held_out`, for one plain value."""
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def drop_clashes(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])
