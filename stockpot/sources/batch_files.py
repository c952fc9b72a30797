"""Parsing and validation of JSON batch files, represented as ``(file_name, content)`` rows.

A *batch file* is any file whose name ends in ``.json``. It is *valid* if it contains one
well-formed JSON array of objects, or a single object. Otherwise it is *broken* and yields no
records, not even those before the malformed section.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    flatten,
    lit,
    named_struct,
    octet_length,
    posexplode,
    sort_array,
)

from stockpot.errors import NoInputError
from stockpot.functions.columns import with_pushdown_barrier
from stockpot.functions.file_names import is_batch_file
from stockpot.functions.json_text import describe_objects, parse_objects
from stockpot.runtime.storage import materialize
from stockpot.sources.files import Paths, read_files
from stockpot.sources.records import (
    FIELD_TO_KEY,
    REQUIRED_FIELDS,
    field_columns,
    get_field_keys,
)

logger = logging.getLogger(__name__)

RECORD_KEY = ["file_name", "record_no"]
_MAX_NAMES_PER_WARNING = 20


def listed_files(files_df: DataFrame) -> DataFrame:
    """Keep only the files whose names identify them as batch files."""
    return files_df.filter(is_batch_file(col("file_name")))


def require_batch_files(files_df: DataFrame) -> None:
    """Raise ``NoInputError`` if there are no batch files."""
    if listed_files(files_df).isEmpty():
        raise NoInputError("No batch file is listed: no file name ends in '.json'")


def parse_files(
    files_df: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Parse each batch file, adding ``file_bytes`` and ``records`` (null for broken files)."""
    records = parse_objects("content", get_field_keys(fields))
    sized_df = listed_files(files_df).withColumn(
        "file_bytes", octet_length("content").cast("bigint")
    )
    return sized_df.withColumn("records", with_pushdown_barrier(records))


def explode_records(
    parsed_df: DataFrame,
    fields: Sequence[str] = REQUIRED_FIELDS,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Explode parsed files into one row per record, numbered from 1 within each file."""
    exploded_df = parsed_df.select(
        "file_name", *extra_cols, posexplode("records").alias("index", "record")
    )
    return exploded_df.select(
        "file_name",
        (col("index") + 1).alias("record_no"),
        *field_columns(col("record"), fields),
        *extra_cols,
    )


def read_records(
    files_df: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Return ``file_name``, ``record_no`` and the requested fields of every record."""
    return explode_records(parse_files(files_df, fields), fields)


def find_broken_files(parsed_df: DataFrame) -> DataFrame:
    """Return the name and size in bytes of each file that failed to parse."""
    return parsed_df.filter(col("records").isNull()).select("file_name", "file_bytes")


class BatchReadResult(NamedTuple):
    """The ``records`` from valid files, and the name and size of each ``broken`` file."""

    records: DataFrame
    broken: DataFrame


def read_and_validate(files_df: DataFrame) -> BatchReadResult:
    """Parse each batch file once and log a warning if any are broken.

    Raise ``NoInputError`` if there are no batch files.
    """
    parsed_df = materialize(
        parse_files(files_df).select("file_name", "file_bytes", "records")
    )
    require_batch_files(parsed_df)
    broken_df = find_broken_files(parsed_df)
    if broken_count := broken_df.count():
        examples = broken_df.orderBy("file_name").take(_MAX_NAMES_PER_WARNING)
        names = ", ".join(row.file_name for row in examples) + (
            ", ..." if broken_count > len(examples) else ""
        )
        logger.warning("%d broken batch files give no records: %s", broken_count, names)
    return BatchReadResult(explode_records(parsed_df), broken_df)


def read_folder(spark: SparkSession, paths: Paths) -> BatchReadResult:
    """Read a folder or list of batch files using ``read_and_validate``."""
    return read_and_validate(read_files(spark, paths))


def has_ingredient_key() -> Column:
    """Check whether any record in a parsed file has the ``NER`` key, even with a null value.

    A file's keys are inspected only if all of its ``NER`` values are null or missing.
    """
    key = FIELD_TO_KEY["ner"]
    has_value = exists("records", lambda record: record[key].isNotNull())
    has_key = array_contains(flatten(describe_objects("content"))["field"], key)
    return coalesce(has_value | has_key, lit(False))


def aggregate_json_array(position: Column | str, record_json: Column | str) -> Column:
    """Aggregate a batch's records into a JSON array string, deduplicated and sorted by position."""
    records = collect_set(named_struct(lit("at"), position, lit("json"), record_json))
    lines = array_join(sort_array(records)["json"], ",\n")
    return concat(lit("[\n"), lines, lit("\n]\n"))
