"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a new empty marker file. This is atomic even on object stores."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 text file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file, such as one written by `write_text`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def file_size(spark: SparkSession, path: str) -> int:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).getLen()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    return sorted(entry.getPath().getName() for entry in entries)


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def input_files_hash(df: DataFrame) -> int:
    """Hash the DataFrame's input file paths in the JVM, to avoid fetching them one by one."""
    array_utils = getattr(df.sparkSession._jvm, "org.apache.commons.lang3.ArrayUtils")
    return array_utils.hashCode(df._jdf.inputFiles())


def is_same_path(spark: SparkSession, left_path: str, right_path: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    return qualified_path(spark, left_path) == qualified_path(spark, right_path)


def unique_path(parent: str, prefix: str) -> str:
    """Generate a unique path under `parent`."""
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary folder under `parent` that is deleted when the application exits."""
    folder = unique_path(parent, prefix)
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under `parent` that is deleted when the context exits."""
    folder = unique_path(parent, "step")
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        filesystem.delete(hadoop_path, True)
