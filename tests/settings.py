"""Helper for temporarily setting Spark session config in tests."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def setting(spark: SparkSession, key: str, value) -> Iterator[None]:
    """Set a config key within a ``with`` block, then unset it. Any previous value is not restored."""
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
