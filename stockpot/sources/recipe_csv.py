"""Read recipe CSV files using each file's own header, keeping every cell as a string.

Input files are either table rows or files on disk. Both are first converted to *raw records*:
rows of ``(file_name, header, record_no, record)``, where ``header`` maps names to cell indexes,
``record`` is unparsed text and ``record_no`` starts at 1, skipping the header and empty lines.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    expr,
    get,
    isnotnull,
    lag,
    last,
    max_by,
    posexplode,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    transform_values,
)

from stockpot.functions.columns import with_pushdown_barrier
from stockpot.functions.csv_text import (
    ends_inside_quotes,
    header_positions,
    split_cells,
    split_records,
)
from stockpot.runtime.execution import broadcast_if_small
from stockpot.runtime.storage import materialize
from stockpot.sources.files import FileSet, Paths
from stockpot.sources.records import FIELD_TO_KEY

CSV_FIELDS = ("title", "directions", "link", "source", "site", "ner")
# Larger files are read in parallel blocks instead of by a single task, at the cost of a shuffle.
MAX_WHOLE_FILE_BYTES = 64 << 20

_BLOCK = ["file_name", "block"]


def split_raw_records(files_df: DataFrame) -> DataFrame:
    """Split ``(file_name, content)`` rows into raw records in a single scan.

    Each file is one row, so a single task processes it. Use ``read_raw_records`` for large files.
    """
    split_df = files_df.select(
        "file_name", with_pushdown_barrier(split_records(col("content"))).alias("all")
    )
    with_header_df = split_df.select(
        "file_name",
        header_positions(split_cells(get("all", 0))).alias("header"),
        array_remove(F.slice("all", 2, size("all")), "").alias("records"),
    )
    return with_header_df.select(
        "file_name", "header", posexplode("records").alias("record_no", "record")
    ).withColumn("record_no", col("record_no").cast("bigint") + 1)


def read_raw_records(
    spark: SparkSession, paths: Paths, max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read a folder or list of UTF-8 CSV files of any size into raw records.

    A leading byte-order mark (BOM) is stripped before the header is parsed.
    """
    file_set = FileSet(spark, paths)
    # The line reader already strips the BOM, so only whole-file reads need this.
    content_without_bom = regexp_replace("content", r"\A\x{FEFF}", "")
    small_file_records_df = split_raw_records(
        file_set.files_up_to(max_whole_file_bytes).withColumn(
            "content", content_without_bom
        )
    )
    lines_df = file_set.lines_beyond(max_whole_file_bytes)
    return (
        small_file_records_df
        if lines_df.isEmpty()
        else small_file_records_df.unionByName(_lines_to_records(lines_df))
    )


def _propagate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into cumulative transitions over ``window``.

    A row that starts outside quotes ends inside them if ``opens`` is 1. A row that starts inside
    quotes ends in that same state if it is ``decisive``, and in the opposite state otherwise.
    """
    running_total_df = transitions_df.withColumn("total", F.sum("opens").over(window))
    total_before_reset = last(
        expr("if(decisive, total - opens, null)"), ignorenulls=True
    ).over(window)
    return running_total_df.withColumn("discounted", total_before_reset).withColumns(
        {
            "opens": expr("(total - coalesce(discounted, 0)) % 2"),
            "decisive": isnotnull("discounted"),
        }
    )


def _mark_record_ends(lines_df: DataFrame) -> DataFrame:
    """Add ``ends_record`` by propagating quote state within each block, then across blocks."""
    opens_quote = ends_inside_quotes(col("line"), starts_inside=False)
    resets_state = opens_quote == ends_inside_quotes(col("line"), starts_inside=True)
    block_window = Window.partitionBy(*_BLOCK).orderBy("line_key")
    transitions_df = lines_df.withColumns(
        {
            "opens": opens_quote.cast("int"),
            "decisive": resets_state,
            "is_first": (col("block") == 0) & (row_number().over(block_window) == 1),
        }
    )
    line_states_df = materialize(_propagate_quote_state(transitions_df, block_window))
    block_transitions_df = line_states_df.groupBy(*_BLOCK).agg(
        max_by("opens", "line_key").alias("opens"), F.max("decisive").alias("decisive")
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    block_start_states_df = _propagate_quote_state(
        block_transitions_df, file_window
    ).select(*_BLOCK, lag("opens", default=0).over(file_window).alias("entered_inside"))
    return line_states_df.join(
        broadcast_if_small(block_start_states_df), _BLOCK
    ).withColumn("ends_record", expr("opens = if(decisive, 0, entered_inside)"))


def _lines_to_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines into raw records. Each window partition holds at most one block's lines."""
    is_blank = col("ends_record") & col("line").isin("", "\r") & ~col("is_first")
    marked_df = (
        _mark_record_ends(lines_df)
        .filter(~is_blank)
        .withColumn("ends", expr("int(ends_record)"))
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    block_offsets_df = (
        marked_df.groupBy(*_BLOCK)
        .agg(F.sum("ends").alias("ends"))
        .select(*_BLOCK, (F.sum("ends").over(file_window) - col("ends")).alias("start"))
    )
    running_record_count = F.sum("ends").over(
        Window.partitionBy(*_BLOCK).orderBy("line_key")
    )
    sorted_lines = sort_array(collect_list(struct("block", "line_key", "line")))
    record_text = array_join(sorted_lines["line"], "\n")
    records_df = materialize(
        marked_df.join(broadcast_if_small(block_offsets_df), _BLOCK)
        .withColumn("record_no", col("start") + running_record_count - col("ends"))
        .groupBy("file_name", "record_no")
        .agg(regexp_replace(record_text, r"\r\z", "").alias("record"))
    )
    header = header_positions(split_cells(col("record"))).alias("header")
    headers_df = records_df.filter("record_no = 0").select("file_name", header)
    return records_df.filter("record_no > 0").join(
        broadcast_if_small(headers_df), "file_name"
    )


def _with_cells(records_df: DataFrame) -> DataFrame:
    return records_df.withColumn(
        "cells", with_pushdown_barrier(split_cells(col("record")))
    )


def extract_recipe_fields(records_df: DataFrame) -> DataFrame:
    """Extract recipe fields from raw records. Empty cells are '' and missing cells are null."""
    return _with_cells(records_df).select(
        "file_name",
        *[
            get("cells", col("header")[FIELD_TO_KEY[field]]).alias(field)
            for field in CSV_FIELDS
        ],
    )


def read_recipes(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read a folder or list of recipe CSV files into one DataFrame of string columns."""
    return extract_recipe_fields(read_raw_records(spark, paths))


def encode_json_messages(records_df: DataFrame) -> DataFrame:
    """Encode each raw record as a UTF-8 JSON object keyed by all its header names, in order."""
    cells_by_name = transform_values("header", lambda _, index: get("cells", index))
    return _with_cells(records_df).select(
        "file_name", "record_no", to_json(cells_by_name).cast("binary").alias("payload")
    )
