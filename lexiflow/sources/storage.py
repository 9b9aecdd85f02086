"""Small file-system checks through the Hadoop FileSystem the session already uses.

Only existence checks, path comparisons, listings of job-owned folders and
empty marker files are offered: nothing here deletes, and nothing touches input
paths.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def matches(spark: SparkSession, path: str) -> list[str]:
    """The fully qualified paths that a path or glob names now."""
    fs, p = _fs_and_path(spark, path)
    return [str(fs.makeQualified(s.getPath())).rstrip("/") for s in fs.globStatus(p) or []]


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme and authority included)."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p)).rstrip("/")


def is_same_or_inside(spark: SparkSession, path: str, other: str) -> bool:
    """True when ``path`` equals ``other`` or lies inside it."""
    a, b = qualified(spark, path), qualified(spark, other)
    return a == b or a.startswith(b + "/")


def overlaps(spark: SparkSession, a: str, b: str) -> bool:
    """True when one path equals or contains the other; globs stand for all paths they match."""
    return any(is_same_or_inside(spark, x, y) or is_same_or_inside(spark, y, x)
               for x in [a, *matches(spark, a)] for y in [b, *matches(spark, b)])


def write_marker(spark: SparkSession, path: str) -> None:
    """Creates an empty marker file (used to record that a stage completed)."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))
