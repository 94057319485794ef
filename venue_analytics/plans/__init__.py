"""Named queries over an input root, and the daily job.

Every query function takes ``(spark, root)``, where ``root`` holds the five
exports, and returns a DataFrame. Queries that can also be stated in SQL keep
that SQL beside their code as ``<query>.sql``; ``reference_sql`` loads it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The SQL statement of query ``name`` over views named after the exports."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
