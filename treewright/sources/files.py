"""Read and write small files, such as PMML documents, on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

MAX_TEXT_BYTES = 256 * 2**20


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path already exists. This library never overwrites files."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read an entire UTF-8 file, rejecting files larger than ``MAX_TEXT_BYTES``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        raise FileNotFoundError(f"{path} is not a file")
    if fs.getFileStatus(hadoop_path).getLen() > MAX_TEXT_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TEXT_BYTES} bytes")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a new UTF-8 file, creating parent directories as needed."""
    require_path_absent(spark, path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")
