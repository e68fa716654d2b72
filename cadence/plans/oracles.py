"""Reference SQL of the jobs, as DuckDB queries over views of the tables.

Each ``<name>.sql`` file in the ``sql`` folder states what the job of the
same name returns, written independently of the Spark implementation (the
rollup, for instance, as a plain range join).  The tests run both and
compare.
"""

from __future__ import annotations

import pathlib

SQL_DIR = pathlib.Path(__file__).with_name("sql")


def oracle_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def oracle_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_oracles() -> dict[str, str]:
    return {name: oracle_sql(name) for name in oracle_names()}
