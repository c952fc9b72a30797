"""Column expressions for parsing CSV text into records and cells.

Spark's CSV source applies one header to all files and treats empty and missing cells the same.
Each recipe file has its own header, and its messages must distinguish empty from missing cells.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    replace,
    reverse,
    size,
    substring,
    transform,
    when,
)

_QUOTED = r'"(?:[^"]++|"")*+"'
_CELL = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"
_UNCLOSED_QUOTE = rf'\A(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Check whether a line ends inside a quoted cell, so the record continues on the next line."""
    return (concat(lit('"'), line) if starts_inside else line).rlike(_UNCLOSED_QUOTE)


def split_records(content: Column) -> Column:
    """Split file content on unquoted line breaks. Empty lines become empty strings."""
    return regexp_extract_all(content, lit(_RECORD), 1)


def _unquote(cell: Column) -> Column:
    content = substring(cell, 2, length(cell) - 2)
    is_quoted = cell.startswith('"') & cell.endswith('"')
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(cell)


def split_cells(record: Column) -> Column:
    """Split a record into cells and unquote them."""
    cells = regexp_extract_all(concat(record, lit(",")), lit(f"({_CELL}),"), 1)
    return transform(cells, _unquote)


def header_positions(names: Column) -> Column:
    """Map each header name to its column index, using the last occurrence of duplicate names."""
    distinct_names = array_distinct(names)
    last_indices = transform(
        distinct_names,
        lambda name: size(names) - array_position(reverse(names), name).cast("int"),
    )
    return map_from_arrays(distinct_names, last_indices)
