"""Distributed listing, reading and writing of whole text files as ``(file_name, content)`` rows.

Spark's built-in file sources list files on the driver, treat paths as globs, skip empty files and
names starting with '_', and generate their own output file names. None of that suits a folder of
millions of small batch files, so tasks access the file system through PyArrow instead.
"""

import math
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    substr,
)

from stockpot.errors import NoInputError
from stockpot.runtime import storage
from stockpot.runtime.execution import create_local_df

Paths = str | Sequence[str]

LISTING_SCHEMA = "file_name string, file_bytes bigint"
_SCHEME_AND_HOST = r"^([^:/]+):(?://([^/]*))?"
_FILES_PER_TASK = 2000
_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 16 << 20


def _strip_scheme_and_host(spark: SparkSession, path: str) -> str:
    return re.sub(_SCHEME_AND_HOST, "", storage.qualify_path(spark, path))


def _arrow_uri(spark: SparkSession, path: str, path_override: str | None = None) -> str:
    """Build a PyArrow URI for ``path``, or for ``path_override`` on the same file system."""
    scheme, host = re.match(_SCHEME_AND_HOST, storage.qualify_path(spark, path)).groups(
        ""
    )
    encoded_path = quote(path_override or _strip_scheme_and_host(spark, path))
    return f"{'s3' if scheme == 's3a' else scheme}://{host}{encoded_path}"


class FileSet:
    """A folder with its subfolders, or a list of files and folders. Paths are literal, not globs.

    Each ``file_name`` is relative to the deepest folder common to all paths.
    """

    def __init__(self, spark: SparkSession, paths: Paths):
        self.spark = spark
        self.paths = [paths] if isinstance(paths, str) else list(paths)
        missing = [path for path in self.paths if not storage.exists(spark, path)]
        if missing or not self.paths:
            raise NoInputError(
                f"No such file or folder: {', '.join(missing) or 'none was given'}"
            )
        self.folder = posixpath.commonpath(
            [
                _strip_scheme_and_host(
                    spark, path if storage.is_folder(spark, path) else f"{path}/.."
                )
                for path in self.paths
            ]
        )
        self._uri = _arrow_uri(spark, self.paths[0], self.folder)

    def listing(self) -> DataFrame:
        """List each file's ``file_name`` and ``file_bytes``, using one job per folder level."""
        uri = self._uri

        def list_children(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for name in (
                name for batch in batches for name in batch["file_name"].to_pylist()
            ):
                entries = [fs.get_file_info(posixpath.normpath(f"{root}/{name}"))]
                if entries[0].type == FileType.Directory:
                    entries = fs.get_file_info(FileSelector(entries[0].path))
                entries = [
                    info
                    for info in entries
                    if info.type in (FileType.File, FileType.Directory)
                ]
                names = [posixpath.relpath(info.path, root) for info in entries]
                sizes = [info.size if info.is_file else None for info in entries]
                columns = [pa.array(names, pa.string()), pa.array(sizes, pa.int64())]
                yield pa.record_batch(columns, ["file_name", "file_bytes"])

        relative_paths = {
            posixpath.relpath(_strip_scheme_and_host(self.spark, p), self.folder)
            for p in self.paths
        }
        pending_df = create_local_df(
            self.spark, [(name,) for name in relative_paths], "file_name string"
        )
        level_dfs, pending_count = [], len(relative_paths)
        while pending_count:
            partitioned_df = pending_df.repartition(
                min(pending_count, self.spark.sparkContext.defaultParallelism)
            )
            level_dfs.append(
                storage.materialize(
                    partitioned_df.mapInArrow(list_children, LISTING_SCHEMA)
                )
            )
            pending_df = level_dfs[-1].filter("file_bytes IS NULL")
            pending_count = pending_df.count()
        return reduce(DataFrame.union, level_dfs).filter("file_bytes IS NOT NULL")

    def contents(self, listing_df: DataFrame) -> DataFrame:
        """Read each file of a batch or streaming listing in the task that processes its row.

        ``content`` is a lazy column, so column pruning and filters avoid opening unneeded files.
        """
        uri = self._uri

        @arrow_udf("binary")
        def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            fs, root = FileSystem.from_uri(uri)
            for names in batches:
                contents, buffered_bytes = [], 0
                for name in names.to_pylist():
                    if buffered_bytes >= _BYTES_PER_BATCH:
                        yield pa.array(contents, pa.binary())
                        contents, buffered_bytes = [], 0
                    with fs.open_input_stream(
                        f"{root}/{name}", compression=None
                    ) as source:
                        contents.append(source.read())
                    buffered_bytes += len(contents[-1])
                yield pa.array(contents, pa.binary())

        return listing_df.select(
            "file_name", read("file_name").cast("string").alias("content")
        )

    def files_up_to(self, max_bytes: int) -> DataFrame:
        """Read files of 1 to ``max_bytes`` bytes, one per row, with the ``binaryFile`` source."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        small_files_df = reader.load(self._patterns()).filter(f"length <= {max_bytes}")
        return small_files_df.select(
            self._name_of(col("path")), col("content").cast("string")
        )

    def lines_beyond(self, threshold_bytes: int) -> DataFrame:
        """Read files larger than ``threshold_bytes`` in parallel blocks, one row per ``line``.

        Sort by ``block`` and then ``line_key`` to recover the line order within a ``file_name``.
        """
        lines_df = self.spark.read.text(
            self._patterns(), lineSep="\n", recursiveFileLookup=True
        )
        return lines_df.filter(f"_metadata.file_size > {threshold_bytes}").select(
            self._name_of(expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("line_key"),
            col("value").alias("line"),
        )

    def _patterns(self) -> list[str]:
        return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in self.paths]

    def _name_of(self, path: Column) -> Column:
        start = lit(len(self.folder.rstrip("/")) + 2)
        return substr(regexp_replace(path, _SCHEME_AND_HOST, ""), start).alias(
            "file_name"
        )


def repartition_listing(listing_df: DataFrame) -> DataFrame:
    """Repartition a file listing based on the target number of files and bytes per task."""
    file_count, total_bytes = listing_df.selectExpr(
        "count(*)", "coalesce(sum(file_bytes), 0)"
    ).first()
    parallelism = min(
        listing_df.sparkSession.sparkContext.defaultParallelism, file_count
    )
    required_partitions = math.ceil(
        max(file_count / _FILES_PER_TASK, total_bytes / _BYTES_PER_TASK)
    )
    return listing_df.repartition(max(parallelism, required_partitions, 1), "file_name")


def read_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each file in a ``FileSet`` as one row, including empty files."""
    file_set = FileSet(spark, paths)
    return file_set.contents(
        repartition_listing(file_set.listing()).select("file_name").distinct()
    )


def write_files_lazily(files_df: DataFrame, folder: str) -> DataFrame:
    """Lazily write each row's ``content`` to its ``file_name`` and return the other columns.

    Each file is written under a temporary name and renamed when complete. Retries are idempotent.
    """
    spark = files_df.sparkSession
    storage.make_folder(spark, folder)
    uri = _arrow_uri(spark, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        known_folders = {root}
        for batch in batches:
            for file_name, content in zip(
                batch["file_name"].to_pylist(), batch["content"]
            ):
                parent = posixpath.dirname(f"{root}/{file_name}")
                if parent not in known_folders:
                    fs.create_dir(parent)
                    known_folders.add(parent)
                temp_path = f"{parent}/.{uuid.uuid4().hex}.tmp"
                with fs.open_output_stream(temp_path) as sink:
                    sink.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{file_name}")
            yield batch.drop_columns("content")

    return files_df.mapInArrow(write, files_df.drop("content").schema)
