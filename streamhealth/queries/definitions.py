"""Reference DuckDB SQL that the tests use to verify query results.

The SQL favors clarity over speed and reads views named after the data directory's tables.
CTEs used by multiple statements are in ``sql/shared``.
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent / "sql"


def list_sql_queries() -> list[str]:
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def load_query_sql(name: str) -> str:
    """Return the complete SQL statement for a query, including its shared CTEs."""
    return prepend_shared_ctes((_SQL_FOLDER / f"{name}.sql").read_text())


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs a statement references, including transitive dependencies."""
    available_ctes = {
        path.stem: path.read_text() for path in (_SQL_FOLDER / "shared").glob("*.sql")
    }
    required_ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for token in re.findall(r"\w+", sql):
            if token in available_ctes:
                body = available_ctes.pop(token)
                resolve_dependencies(body)
                required_ctes[token] = body

    resolve_dependencies(statement)
    cte_clauses = [
        f"{name} AS (\n{body})"
        for name, body in {**required_ctes, "result": statement}.items()
    ]
    return f"WITH {', '.join(cte_clauses)}\nSELECT * FROM result"
