"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``sql/<job>.sql`` file computes a job's result over the landed tables
registered as views under their names; the tests compare the Spark job with
it.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
