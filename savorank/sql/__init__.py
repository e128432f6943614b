"""Reference SQL for DuckDB that states what each query returns.

``base.sql`` defines the shared steps as common table expressions over the raw tables (venues,
reviewers, venue_reviews, reviewer_vectors, venue_vectors); each ``<query>.sql`` continues that
WITH clause (optionally adding CTEs after a leading comma) and ends in the query's SELECT. The
tests compare every query with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def base_sql() -> str:
    return (_HERE / "base.sql").read_text()


def query_sql(name: str) -> str:
    body = (_HERE / f"{name}.sql").read_text().strip()
    return base_sql().rstrip() + ("\n" if body.startswith(",") else "\n") + body


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB SQL, for every query that has reference SQL."""
    return {p.stem: query_sql(p.stem) for p in sorted(_HERE.glob("*.sql")) if p.stem != "base"}
