"""Build and parse batch file names: ``recipes_batch_<yyyyMMdd>_<HHmmss>_<index>.json``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    format_string,
    lit,
    regexp_extract,
    struct,
    substring_index,
    try_make_timestamp_ntz,
    when,
)

from stockpot.functions.columns import timestamp_fields

FILES_PER_FOLDER = 100_000

_BATCH_NAME = r"\Arecipes_batch_(?!0000)(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)([0-5]\d)_(\d{1,18})\.json\z"


def is_batch_file(file_name: Column) -> Column:
    """Check for the batch file extension. Partially written files use a different suffix."""
    return file_name.endswith(".json")


def base_name(path: Column) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)


def closing_time_sort_key(path: Column) -> Column:
    """Return a sort key that orders batch files by name across partition subfolders."""
    return concat(base_name(path), lit("\0"), path)


def batch_index_sort_key(path: Column) -> Column:
    """Return the batch index, which sorts a partition's files in the order they were closed."""
    return regexp_extract(path, r"_(\d{1,18})\.json\z", 1).try_cast("bigint")


def batch_file_name(closed_at: Column, batch_index: Column) -> Column:
    """Build a batch file name from the batch's closing time and index."""
    pattern = "recipes_batch_%04d%02d%02d_%02d%02d%02d_%d.json"
    return format_string(pattern, *timestamp_fields(closed_at), batch_index)


def backfill_file_name(batch_index: Column) -> Column:
    """Build a backfill file name. These names sort by index and before live batch file names."""
    return format_string("recipes_backfill_%012d.json", batch_index)


def batch_relative_path(file_name: Column, batch_index: Column) -> Column:
    """Build a batch's path, rolling over to a new subfolder every ``FILES_PER_FOLDER`` batches.

    Folder size is capped because each folder is listed by a single task.
    """
    block = call_function("div", batch_index - 1, lit(FILES_PER_FOLDER))
    return when(block > 0, format_string("block_%d/%s", block, file_name)).otherwise(
        file_name
    )


def parse_batch_file_name(file_name: Column) -> Column:
    """Parse a name into ``(closed_at, batch_index)``, or null if its format or time is invalid."""
    *fields, index = [
        regexp_extract(file_name, _BATCH_NAME, group).try_cast("bigint")
        for group in range(1, 8)
    ]
    closed_at = try_make_timestamp_ntz(*[field.cast("int") for field in fields])
    parts = struct(closed_at.alias("closed_at"), index.alias("batch_index"))
    return when(closed_at.isNotNull(), parts)
