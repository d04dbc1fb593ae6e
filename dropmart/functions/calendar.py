"""Calendar parts of zone-free creation times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_parts(ts: str | Column = "created_at") -> dict[str, Column]:
    """Year, month and day of month as integers; NULL for a NULL time.

    The input is a ``timestamp_ntz``, so the parts are the stored wall-clock
    values and never depend on the session time zone.
    """
    t = _col(ts)
    return {
        "year": F.year(t).cast("int"),
        "month": F.month(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
    }
