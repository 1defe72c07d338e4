"""Helpers for metadata files on any file system that Spark can write to."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from landfall.errors import AlreadyExistsError
from landfall.session import map_concurrently


def unique_child_path(directory: str) -> str:
    """Return a new, unique path under ``directory``."""
    return f"{directory}/{uuid.uuid4().hex}"


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is an existing file."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def require_absent(spark: SparkSession, location: str) -> None:
    """Raise ``AlreadyExistsError`` if the location exists."""
    if exists(spark, location):
        raise AlreadyExistsError(f"{location} already exists")


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory if it doesn't exist."""
    file_system, path = _resolve(spark, location)
    file_system.mkdirs(path)


def data_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file or Spark output directory, excluding the ``_SUCCESS`` marker."""
    file_system, path = _resolve(spark, location)
    size_bytes = file_system.getContentSummary(path).getLength()
    success_marker = path.suffix("/_SUCCESS")
    if file_system.getFileStatus(path).isDirectory() and file_system.exists(
        success_marker
    ):
        size_bytes -= file_system.getFileStatus(success_marker).getLen()
    return size_bytes


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    file_system, path = _resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small UTF-8 file, failing if it already exists."""
    directory, _, name = location.rpartition("/")
    file_system, temp_path = _resolve(spark, f"{directory}/.{name}.{uuid.uuid4().hex}")
    _, path = _resolve(spark, location)
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(path):
        raise AlreadyExistsError(f"{location} already exists")
    if not file_system.rename(temp_path, path):
        raise OSError(f"could not create {location}")


def change_suffix(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Change the suffix of newly written files in a Spark output directory, failing if a target already exists."""
    file_system, path = _resolve(spark, directory)

    def rename_file(status: JavaObject) -> None:
        source = status.getPath()
        if (name := source.getName()).endswith(old_suffix):
            target = path.suffix(f"/{name.removesuffix(old_suffix)}{new_suffix}")
            if file_system.exists(target) or not file_system.rename(source, target):
                raise OSError(f"could not rename {directory}/{name}")

    map_concurrently(spark, rename_file, file_system.listStatus(path))


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark's writers use, since PySpark has no file API."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
