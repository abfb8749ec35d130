"""File and folder utilities for the session's configured Hadoop file system."""

import re

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a folder, or return an empty list if the folder is missing."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def validate_folder_name(name: str) -> str:
    """Return `name` if it is a valid folder name that Spark does not treat as hidden."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"{name!r} must start with a letter or digit and hold only those, '_', '.' and '-'."
        )
    return name
