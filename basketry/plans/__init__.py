"""The shop's reports as lazy DataFrame plans, and DuckDB SQL that states the same results.

Each `<name>.sql` file beside the modules is an independent statement of a
report in DuckDB SQL over the stored tables; the test suite compares the
two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def duckdb_sql(name: str) -> str:
    """The DuckDB SQL for report `name`, over views named like the stored tables."""
    return (_HERE / "sql" / f"{name}.sql").read_text()


def duckdb_sql_names() -> list[str]:
    return sorted(p.stem for p in (_HERE / "sql").glob("*.sql"))
