"""Helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    day,
    explode,
    expr,
    forall,
    from_json,
    hour,
    lit,
    make_timestamp_ntz,
    minute,
    month,
    second,
    timestamp_add,
    transform,
    try_element_at,
    year,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive ``select`` expression so downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression into the filter,
    but it never pushes a filter on a generator's output below that generator.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which may reference it repeatedly."""
    return transform(array(value), body)[0]


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal with one call into the JVM rather than one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup(key: Column, mapping: Mapping, value_type: str) -> Column:
    """Look up an integer or string key in a small dictionary. Missing keys return null."""
    entries = from_json(lit(json.dumps(dict(mapping))), f"map<string, {value_type}>")
    return try_element_at(entries, key.cast("string"))


def all_finite(values: Column) -> Column:
    """Check that a numeric array contains no nulls, NaNs or infinities."""
    return coalesce(
        forall(values, lambda value: F.abs(value) < float("inf")), lit(False)
    )


def join_words(words: Column | str) -> Column:
    """Join an array of words with single spaces."""
    return array_join(words, " ")


def timestamp_fields(timestamp: Column) -> list[Column]:
    """Extract year through second from a TIMESTAMP_NTZ, regardless of the session time zone."""
    return [field(timestamp) for field in (year, month, day, hour, minute, second)]


def to_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    seconds = (timestamp - expr(_EPOCH)).cast("decimal(19, 6)")
    return (seconds * 1_000_000).cast("bigint")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a TIMESTAMP_NTZ."""
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def truncate_to_minute(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the minute."""
    return make_timestamp_ntz(*timestamp_fields(timestamp)[:5], lit(0))
