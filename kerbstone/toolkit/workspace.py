"""Storage for intermediate results that survives executor loss.

Everything is written under the shared folder configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from kerbstone.errors import NoSharedFolderError
from kerbstone.toolkit.files import join_path, escape_glob, resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_STEP_FOLDER: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder. Only local mode may fall back to the temp directory."""
    context = spark.sparkContext
    if (
        folder := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or context.getCheckpointDir()
    ):
        return folder
    if context.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise NoSharedFolderError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors reach"
    )


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    folder = join_path(
        get_shared_folder(spark), f"kerbstone-{purpose}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a folder from :func:`create_temp_folder` and delete it when the context exits."""
    folder = create_temp_folder(spark, purpose)
    try:
        yield folder
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def materialised(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Materialise a DataFrame by writing it to a temporary folder and reading it back.

    This truncates lineage like a checkpoint, but later steps can prune columns, and the planner
    knows the table's true size. Inside :func:`intermediates`, the copy is deleted on context exit.

    Use ``compact`` for large tables. Avoid it for key-only tables, because Spark decides whether
    to broadcast based on the size on disk.
    """
    return _write_and_reload(rows, _STEP_FOLDER.get(), compact)


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete every table written by :func:`materialised` within this context when it exits.

    Yields a function for materialising results that must outlive the context.
    """
    outer_folder = _STEP_FOLDER.get()
    with scratch_folder(spark, "steps") as folder:
        token = _STEP_FOLDER.set(folder)
        try:
            yield lambda rows: _write_and_reload(rows, outer_folder)
        finally:
            _STEP_FOLDER.reset(token)


def compact_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a zstd-compressed Parquet v2 writer for the library's internal files.

    IDs share long prefixes, which Parquet v2 stores only once.
    """
    return rows.write.options(**{"compression": "zstd", "parquet.writer.version": "v2"})


def _write_and_reload(
    rows: DataFrame, folder: str | None, compact: bool = False
) -> DataFrame:
    path = join_path(
        folder or create_temp_folder(rows.sparkSession, "step"), uuid.uuid4().hex
    )
    (compact_writer(rows) if compact else rows.write).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger JVM garbage collection to free the shuffle files of results that are already saved.

    Spark deletes shuffle files from the executors once their handle is garbage collected, and by
    default forces a collection only every 30 minutes.
    """
    spark._jvm.System.gc()
