"""Folder and table operations for local file systems, HDFS and object stores."""

import atexit
import shutil
import tempfile
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stockpot.errors import ConfigurationError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
REPLACED_FOLDER = "_replaced"

_own_checkpoints: ContextVar[list[str] | None] = ContextVar(
    "own_checkpoints", default=None
)


class FolderEntry(NamedTuple):
    """A file or subfolder in a folder listing."""

    name: str
    is_folder: bool


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a folder, in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_entries(spark: SparkSession, folder: str) -> list[FolderEntry]:
    """List a folder's entries sorted by name. A missing folder is treated as empty."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    return sorted(
        FolderEntry(status.getPath().getName(), status.isDirectory())
        for status in statuses
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def _delete_owned_path(spark: SparkSession, owned_path: str) -> None:
    """Recursively delete a checkpoint or staging folder created by this module in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, owned_path)
    fs.delete(hadoop_path, True)


def _checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's folder below ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out. It gets a temporary folder that
    lasts until the process ends.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            qualify_path(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                f"Set {CHECKPOINT_SETTING} to a folder all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="stockpot-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    _checkpoint_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (checkpoint_paths := _own_checkpoints.get()) is not None:
        checkpoint_paths.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Track checkpoints created by ``materialize`` in a ``with`` block and delete them on exit."""
    checkpoint_paths: list[str] = []
    token = _own_checkpoints.set(checkpoint_paths)
    try:
        yield
    finally:
        _own_checkpoints.reset(token)
        for checkpoint_path in checkpoint_paths:
            _delete_owned_path(spark, checkpoint_path)


@contextmanager
def staging_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path next to ``path`` that readers ignore. Delete it on exit unless moved."""
    staging_path = (
        f"{qualify_path(spark, path).rpartition('/')[0]}/_staging-{uuid.uuid4().hex}"
    )
    try:
        yield staging_path
    finally:
        _delete_owned_path(spark, staging_path)


def commit_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table atomically. Do nothing if it already exists.

    Readers never see a partial table, and retrying after a crash is idempotent.
    """
    spark = rows.sparkSession
    if exists(spark, path):
        return
    with staging_beside(spark, path) as staging_path:
        rows.write.partitionBy(*partition_by).parquet(staging_path)
        move(spark, staging_path, path)


def write_in_parts(rows: DataFrame, folder: str) -> dict[int, str]:
    """Write one Parquet file per ``part`` value and return the partition paths keyed by ``part``.

    File streams process the oldest files first, so modification times are set in ``part`` order.
    """
    spark = rows.sparkSession
    start_ms = time.time_ns() // 1_000_000
    writer = rows.repartition("part").write.option("maxRecordsPerFile", 0)
    writer.partitionBy("part").parquet(folder)
    names = [entry.name for entry in list_entries(spark, folder) if entry.is_folder]
    part_paths = dict(
        sorted((int(name.removeprefix("part=")), f"{folder}/{name}") for name in names)
    )
    for mtime_ms, part_path in enumerate(part_paths.values(), start_ms):
        for entry in list_entries(spark, part_path):
            fs, hadoop_path = _get_fs_and_path(spark, f"{part_path}/{entry.name}")
            fs.setTimes(hadoop_path, mtime_ms, -1)
    return part_paths


def replace_table(rows: DataFrame, path: str) -> None:
    """Call ``swap_in_table`` after checking that ``path`` contains only table files."""
    for entry in list_entries(rows.sparkSession, path):
        if not entry.name.lstrip(".").startswith(("part-", "_SUCCESS", "_temporary")):
            raise ConfigurationError(
                f"Refusing to replace {path}: it holds {entry.name}"
            )
    swap_in_table(rows, path)


def swap_in_table(rows: DataFrame, path: str) -> None:
    """Write a Parquet table to ``path``, replacing existing data only after the write completes.

    The previous data is backed up in a sibling ``_replaced`` folder so it can be restored.
    """
    spark = rows.sparkSession
    if not exists(spark, path):
        commit_table(rows, path)
        return
    parent, _, name = qualify_path(spark, path).rpartition("/")
    backup_path = f"{parent}/{REPLACED_FOLDER}/{name}-{time.time_ns()}"
    with staging_beside(spark, path) as staging_path:
        rows.write.parquet(staging_path)
        make_folder(spark, f"{parent}/{REPLACED_FOLDER}")
        move(spark, path, backup_path)
        try:
            move(spark, staging_path, path)
        except BaseException:
            move(spark, backup_path, path)
            raise
