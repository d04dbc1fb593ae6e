"""A twelve-row export that exercises every documented edge of the marts.

The rows are made up for the tests. They cover courier fan-out and repeated
lines, stores with two addresses, an address without a comma, a NULL address,
an order without lines, an order without a store, a NULL creation time, NULL
money factors and the two service-error cancellation reasons.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

from dropmart.schemas import EXPORT_SCHEMA

A = "Shop A, Moscow, Main 1"
B = "Kiosk"
C1 = "Shop C, Kazan, Old 1"
C2 = "Shop C, Kazan, New 2"
APP = "Ошибка приложения"
PAY = "Проблемы с оплатой"
ITEMS = {10: ("Milk", "Dairy"), 11: ("Bread", "Bakery")}

# order, user, store, address, driver, day, delivered, canceled, reason,
# order discount %, delivery cost, item, qty, price, item discount %, canceled qty
ROWS = [
    (1, 100, 1, A, 7, 1, True, False, None, 10, 50, 10, 2, "100", 0, 0),
    (1, 100, 1, A, 7, 1, True, False, None, 10, 50, 11, 3, "50", 20, 1),
    (2, 100, 1, A, 8, 1, True, True, APP, 0, 30, 10, 1, "199.99", 50, 0),
    (3, 101, 1, A, None, 1, False, True, "Changed mind", 0, None, 11, 1, "0.05", 50, 0),
    (4, 102, 1, A, 7, 2, True, False, None, 0, 20, 10, 2, "100", 0, 1),
    (4, 102, 1, A, 8, 2, True, False, None, 0, 20, 10, 2, "100", 0, 1),
    (5, None, 2, B, None, 2, False, False, PAY, None, 10, 10, 1, "100", 0, 0),
    (6, 103, 3, C1, 9, 3, True, False, None, 0, 5, 11, 1, "50", 0, 0),
    (None, 104, 3, C2, None, 3, False, False, None, 0, 5, 11, 1, "50", 0, 0),
    (7, 103, 1, A, None, 3, False, False, None, 0, 5, None, None, None, None, None),
    (8, 103, None, None, None, 3, False, False, None, 0, 5, 10, 1, "100", 0, 0),
    (9, 105, 4, None, None, None, False, False, None, 0, None, 10, 1, "100", 0, None),
]


def _dec(v):
    return None if v is None else D(str(v))


def export_rows() -> list[tuple]:
    out = []
    for (order, user, store, addr, driver, day, delivered, canceled, reason, odisc, cost, item, qty,
         price, idisc, cqty) in ROWS:
        created = None if day is None else datetime(2025, 1, day, 10, 0)
        title, category = ITEMS.get(item, (None, None))
        out.append(
            (
                order, user, None, driver, None, store, addr, created, None, None, None,
                datetime(2025, 1, day, 12, 0) if delivered else None,
                datetime(2025, 1, day, 11, 0) if canceled else None,
                None, _dec(odisc), reason, _dec(cost), item, title, category, qty,
                _dec(price), _dec(idisc), cqty, None,
            )
        )
    return out


def edge_export(spark):
    return spark.createDataFrame(export_rows(), EXPORT_SCHEMA)


def rows_of(df):
    """Rows as a sorted list of tuples, with NULLs sorting first."""
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is not None, v) for v in t])
