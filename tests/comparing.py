"""Helpers for comparing query results with their reference SQL run in DuckDB."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stockpot.plans import expected
from stockpot.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def expected_rows(query: str, data_dir: str) -> list[dict]:
    """Return the rows produced by a query's reference SQL."""
    return run_sql(expected.build_reference_sql(query), data_dir).to_pylist()


def loadable_models(data_dir: str) -> set[str]:
    """Return the names of the models that the catalog's reference SQL marks as loadable."""
    catalog = expected_rows("model_catalog", data_dir)
    return {row["model_name"] for row in catalog if row["loadable"]}


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def _is_close(actual, wanted) -> bool:
    if isinstance(actual, list) and isinstance(wanted, list):
        return len(actual) == len(wanted) and all(map(_is_close, actual, wanted))
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted


def _row_sort_key(row: dict) -> str:
    return repr(
        [value for value in row.values() if not isinstance(value, float | list)]
    )


def assert_same_rows(actual: list[dict], wanted: list[dict]) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    for actual_row, wanted_row in zip(
        sorted(actual, key=_row_sort_key), sorted(wanted, key=_row_sort_key)
    ):
        assert list(actual_row) == list(wanted_row)
        assert _is_close(
            list(actual_row.values()), list(wanted_row.values())
        ), f"{actual_row} != {wanted_row}"
    assert len(actual) == len(wanted)
