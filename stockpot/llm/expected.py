"""Independent DuckDB reference SQL for the expected results of the exact corpus queries.

Input tables must be registered under their names. ``benchmark_overlap`` covers its full result.
The other queries cover only the columns that do not depend on model fitting or shuffling.
"""

from importlib.resources import files


def read_sql(name: str) -> str:
    """Read the ``SELECT`` statement from ``sql/<name>.sql``."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
