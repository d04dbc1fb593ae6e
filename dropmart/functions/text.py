"""Text expressions on store addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def city(address: str | Column) -> Column:
    """City of an address written ``name, city, street``.

    The second comma-separated field with outer U+0020 spaces removed (tabs
    and other white space stay). An address without a comma gives '', a NULL
    address gives NULL.
    """
    return F.trim(F.split_part(_col(address), F.lit(","), F.lit(2)))


def city_or_null(address: str | Column) -> Column:
    """As :func:`city`, but NULL when the address has no comma."""
    a = _col(address)
    return F.when(F.instr(a, ",") > 0, city(a))
