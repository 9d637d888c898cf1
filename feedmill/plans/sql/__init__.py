"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file is one self-contained statement over views named
after the landed tables.  They exist to test the Spark queries against an
independent engine; the queries themselves never use them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
