"""File operations missing from Spark's API, for any Hadoop-compatible file system."""

from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for a URI, using the session's configuration."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def to_absolute_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location.

    The catalog would otherwise resolve a relative path against its own directory.
    """
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def path_exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or directory exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of the files and directories that match a glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in file_system.globStatus(path) or ()]


def ensure_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they are missing."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def write_bytes(spark: SparkSession, location: str, contents: bytes) -> None:
    """Create or overwrite a small file."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(contents)


def write_text_line(spark: SparkSession, location: str, line: str) -> None:
    """Create or overwrite a file with a single newline-terminated line."""
    write_bytes(spark, location, f"{line}\n".encode())


def read_text_line(spark: SparkSession, location: str) -> str:
    """Read the line written by `write_text_line`; return "" if the file is missing or truncated."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return ""
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().rpartition(b"\n")[0].decode()
