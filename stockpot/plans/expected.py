"""Independent DuckDB reference SQL that defines the expected results of the exact queries.

``sql/<query>.sql`` defines one query over the tables, which must be registered under their names.
``sql/steps/<step>.sql`` contains common table expressions (CTEs) shared between queries. A first
line such as ``-- uses: recipe_texts, labels`` lists the steps that a file depends on, in order.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PREFIX = "-- uses: "


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def build_reference_sql(query_name: str) -> str:
    """Build a self-contained ``SELECT`` that returns the query's expected rows."""
    body = (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    ctes = ",\n".join(_resolve_ctes(body).values())
    return f"WITH RECURSIVE\n{ctes}SELECT * FROM (\n{body})" if ctes else body


def _resolve_ctes(sql: str) -> dict[str, str]:
    """Recursively load the CTEs that ``sql`` uses, in dependency order."""
    ctes: dict[str, str] = {}
    if sql.startswith(_USES_PREFIX):
        for name in sql.splitlines()[0].removeprefix(_USES_PREFIX).split(", "):
            cte_sql = (_SQL_DIR / "steps" / f"{name}.sql").read_text(encoding="utf-8")
            ctes |= _resolve_ctes(cte_sql) | {name: cte_sql}
    return ctes
