"""DuckDB statements that state what a query returns, used to test the Spark jobs.

``star_views.sql`` defines the silver and gold tables over the raw tables; each
``<query>.sql`` selects from those names. ``duckdb_sql(name)`` joins the two into one statement
that runs against the raw tables registered under their own names."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "star_views")


def duckdb_sql(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    if body.lstrip().upper().startswith("WITH") or "-- standalone" in body:
        return body
    views = (SQL_DIR / "star_views.sql").read_text()
    return f"{views}\n{body}"
