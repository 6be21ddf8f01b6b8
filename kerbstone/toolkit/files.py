"""File utilities that use the Hadoop API, so they work on any file system Spark supports."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from kerbstone.errors import UnsafeOutputError

REPLACED_SUFFIX = ".replaced"


def join_path(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(
        spark, join_path(escape_glob(folder), pattern)
    )
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_input_files(df: DataFrame) -> list[str]:
    """Return the sorted paths of a DataFrame's input files."""
    return sorted(unquote(uri) for uri in df.inputFiles())


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the planner's estimate of a DataFrame's input size, which is very large if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted files at or under ``path``, excluding Spark's hidden metadata files."""
    df = (
        spark.read.format("text")
        .option("recursiveFileLookup", True)
        .load(escape_glob(path))
    )
    return list_input_files(df)


def check_safe_to_overwrite(path: str, df: DataFrame) -> None:
    """Raise if ``path`` contains an input of ``df``, or any data other than earlier job output."""
    spark = df.sparkSession
    if not exists(spark, path):
        return
    input_files = set(list_input_files(df))
    for file in list_data_files(spark, path):
        if file in input_files:
            raise UnsafeOutputError(f"Refusing to replace {path}: the job reads {file}")
        if not file.rpartition("/")[2].startswith("part-"):
            raise UnsafeOutputError(
                f"Refusing to replace {path}: {file} is not an earlier result"
            )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


@contextmanager
def replacing(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a hidden staging path that is renamed to ``folder/name`` if the block succeeds.

    Existing output stays readable until then, and is moved to ``.replaced`` rather than deleted.
    """
    path = join_path(folder, name)
    suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    staging_dir = join_path(folder, f".staging-{suffix}")
    fs, hadoop_path = resolve_hadoop_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield join_path(staging_dir, name)
        if exists(spark, path):
            fs.mkdirs(resolve_hadoop_path(spark, join_path(folder, REPLACED_SUFFIX))[1])
            rename(spark, path, join_path(folder, REPLACED_SUFFIX, f"{name}-{suffix}"))
        rename(spark, join_path(staging_dir, name), path)
    finally:
        fs.delete(hadoop_path, True)


def concatenate_files(
    spark: SparkSession, header: str, part_paths: Sequence[str], folder: str, name: str
) -> None:
    """Concatenate a header and part files into ``folder/name``, replacing it atomically."""
    fs, target_path = resolve_hadoop_path(spark, join_path(folder, name))
    _, temp_path = resolve_hadoop_path(
        spark, join_path(folder, f".{name}.{uuid.uuid4().hex}")
    )
    hadoop = spark._jvm.org.apache.hadoop
    if fs.getUri().getScheme() == "file":
        # Use the raw file system to avoid writing a checksum file alongside the output.
        fs = fs.getRawFileSystem()
    try:
        with closing(fs.create(temp_path)) as output:
            output.write(header.encode())
            for part_fs, part_path in (
                resolve_hadoop_path(spark, path) for path in part_paths
            ):
                with closing(part_fs.open(part_path)) as source:
                    source.transferTo(output)
        if not fs.rename(temp_path, target_path):
            rename_enum = getattr(hadoop.fs, "Options$Rename")
            rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
            rename_options[0] = rename_enum.OVERWRITE
            context = hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
            context.rename(temp_path, target_path, rename_options)
    finally:
        fs.delete(temp_path, False)
