"""Reference SQL for DuckDB, one ``.sql`` file per query in ``plans/sql``.

Each file states what a query returns over the landed tables (registered
as views under their table names); the test suite runs it next to the Spark
job and compares the two results. A file may begin with the name of a common
part from ``plans/sql/shared`` in braces, such as the star schema's tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_oracles() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    shared = {"{" + p.stem + "}": p.read_text().rstrip("\n") for p in SQL_DIR.joinpath("shared").glob("*.sql")}
    queries = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    for mark, text in shared.items():
        queries = {name: query.replace(mark, text) for name, query in queries.items()}
    return queries
