"""Reference DuckDB SQL that defines a query's expected result, written for clarity and used to test the Spark code.

The data folder's tables must be registered as views of the same name. A file whose first line is ``-- uses: a, b``
depends on ``sql/shared/a.sql`` and ``sql/shared/b.sql``, which are included as CTEs.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_USES_PREFIX = "-- uses: "


def list_sql_queries() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_sql(query_name: str) -> str:
    """Load a query as one self-contained SQL statement, with its shared dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def read_and_collect_ctes(path: Path) -> str:
        sql = path.read_text(encoding="utf-8")
        if sql.startswith(_USES_PREFIX):
            for name in sql.splitlines()[0].removeprefix(_USES_PREFIX).split(", "):
                ctes.setdefault(
                    name, read_and_collect_ctes(_SQL_DIR / "shared" / f"{name}.sql")
                )
        return sql

    main_sql = read_and_collect_ctes(_SQL_DIR / f"{query_name}.sql")
    if not ctes:
        return main_sql
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{main_sql})"
