"""Helpers for directories and small files on any Hadoop-compatible file system."""

from __future__ import annotations

import contextlib

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with contextlib.closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with contextlib.closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def add_marker(spark: SparkSession, marker_dir: str, name: str) -> None:
    """Write a marker file for a completed step. It is empty, so it cannot be partially written."""
    write_text_file(spark, f"{marker_dir}/{name}", "")


def get_latest_marker(spark: SparkSession, marker_dir: str) -> str:
    """Return the lexicographically last marker name, or an empty string if there are no markers."""
    fs, hadoop_path = resolve_hadoop_path(spark, marker_dir)
    if not fs.exists(hadoop_path):
        return ""
    return max(
        (marker.getPath().getName() for marker in fs.listStatus(hadoop_path)),
        default="",
    )
