"""Reference SQL of the exact queries, for cross-checking them in another engine.

Each ``sql/<name>.sql`` file states in plain SQL (DuckDB dialect, over views
named like the input tables) what the query of the same name returns. A file
whose first line is ``-- needs: shipment_features`` is prefixed with the shared
cleaning and feature expressions of ``sql/shipment_features.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_NEEDS = "-- needs: shipment_features"


def names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "shipment_features")


def reference_sql(name: str) -> str:
    """Complete SQL text of the query ``name``."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    if not text.startswith(_NEEDS):
        return text
    body = text[len(_NEEDS):].lstrip("\n")
    base = (SQL_DIR / "shipment_features.sql").read_text()
    stripped = body.lstrip()
    if stripped[:4].upper() == "WITH":
        return "WITH\n" + base.rstrip() + ",\n" + stripped[4:]
    return "WITH\n" + base.rstrip() + "\n" + body


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in names()}
