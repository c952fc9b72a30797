"""Helpers for caching, concurrent jobs and size-checked transfers to and from the driver."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockpot.errors import TooLargeError

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 4
MAX_BROADCAST_ROWS = 100_000

_cache_ref_counts: Counter[int] = Counter()
_cache_lock = Lock()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block.

    Equivalent plans share one Spark cache entry, so only the last concurrent user unpersists it.
    """
    plan_hash = rows.semanticHash()
    with _cache_lock:
        if not _cache_ref_counts[plan_hash]:
            rows.persist()
        _cache_ref_counts[plan_hash] += 1
    try:
        yield rows
    finally:
        with _cache_lock:
            _cache_ref_counts[plan_hash] -= 1
            if not _cache_ref_counts[plan_hash]:
                del _cache_ref_counts[plan_hash]
                rows.unpersist()


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    An iterative fit leaves the cluster idle between iterations; concurrent fits use that capacity.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame. Raise ``TooLargeError`` above ``limit`` rather than truncate."""
    collected = rows.coalesce(1).take(limit + 1)
    if len(collected) > limit:
        raise TooLargeError(f"There are more than {limit} {description}")
    return collected


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if within ``max_rows``, else leave it to shuffle."""
    head = rows.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return rows
    return broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows that can be read without starting Python workers.

    Each row is either a sequence of all column values or a dict, which may omit null columns.
    """
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
