"""Shared fixtures: one Spark session and the sample, edge-case and empty datasets."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from stockpot.sources.tables import SCHEMAS
from tests.awkward_rows import make_edge_case_rows

FIXED_TABLES = (
    "model_specs",
    "saved_models",
    "model_centres",
    "model_words",
    "stop_words",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.python.unix.domain.socket.enabled", True)
        .config("spark.sql.shuffle.partitions", 4)
        # The sample timestamps span the start of daylight saving time in this zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory) -> str:
    """The sample tables with edge cases and hot keys added."""
    folder = tmp_path_factory.mktemp("awkward")
    edge_cases = make_edge_case_rows()
    for name in SCHEMAS:
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        rows = [dict(zip(sample.column_names, row)) for row in edge_cases[name]]
        table = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory) -> str:
    """The sample model and configuration tables, with all other tables empty."""
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        pq.write_table(
            sample if name in FIXED_TABLES else sample[:0], folder / f"{name}.parquet"
        )
    return str(folder)
