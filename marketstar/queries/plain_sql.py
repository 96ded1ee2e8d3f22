"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each `sql/<query>.sql` file defines one query. A first line such as `-- uses: items, details` lists
relations in `sql/shared`, which become common table expressions and may have their own dependencies.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_USES_DIRECTIVE = "-- uses:"


def load_statement(file: Path) -> str:
    """Load the file's query, prepending the shared relations it depends on as CTEs."""
    ctes: dict[str, str] = {}

    def load_with_dependencies(path: Path) -> str:
        text = path.read_text(encoding="utf-8")
        first_line, _, body = text.partition("\n")
        if not first_line.startswith(_USES_DIRECTIVE):
            return text
        for name in first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split():
            if name not in ctes:
                ctes[name] = load_with_dependencies(
                    SQL_FOLDER / "shared" / f"{name}.sql"
                )
        return body

    query = load_with_dependencies(file)
    if not ctes:
        return query
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})"
