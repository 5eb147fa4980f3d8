"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Append path components to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the first data file for a file path, directory or glob starts with the Parquet magic bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    matches = fs.globStatus(hadoop_path)
    if not matches:
        raise FileNotFoundError(f"No such input: {path}")
    for match in matches:
        data_file = _find_first_data_file(fs, match)
        if data_file is not None:
            stream = fs.open(data_file)
            try:
                return bytes(stream.readNBytes(4)) == b"PAR1"
            finally:
                stream.close()
    return False


def _find_first_data_file(fs, status):
    if status.isFile():
        return status.getPath() if status.getLen() else None
    children = fs.listStatusIterator(status.getPath())
    while children.hasNext():
        child = children.next()
        if not child.getPath().getName().startswith(("_", ".")):
            data_file = _find_first_data_file(fs, child)
            if data_file is not None:
                return data_file
    return None
