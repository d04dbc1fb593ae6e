"""DuckDB SQL stating the expected result of each query, kept beside its code.

Each ``<name>.sql`` file reads the tables of a data folder registered as
views under their stored names (``order_export``, ``order_header``,
``order_line``, ``store_address``, ``catalog_item``, ``customer_phone``,
``courier_phone``). The tests compare every query with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent
_FOLDERS = ("sources", "operators", "plans", "streaming")


def expected_sql(name: str) -> str:
    """The SQL text stated for query ``name``."""
    for folder in _FOLDERS:
        path = _PACKAGE / folder / f"{name}.sql"
        if path.exists():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"no expected-result SQL for {name}")


def available() -> list[str]:
    """Names of all queries that have expected-result SQL."""
    return sorted(p.stem for folder in _FOLDERS for p in (_PACKAGE / folder).glob("*.sql"))
