"""File-system checks through Spark's Hadoop configuration (works for any URI scheme)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern; none if a parent folder is missing."""
    fs, hpath = _fs_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hpath) or []]


def require_folder(spark: SparkSession, path: str) -> None:
    """Raises ``FileNotFoundError`` unless ``path`` is an existing folder."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        raise FileNotFoundError(f"raw folder not found: {path}")


def read_whole_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_whole_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small file that appears at ``path`` complete or not at all; an existing one is an error."""
    fs, hpath = _fs_path(spark, path)
    _, unfinished = _fs_path(spark, f"{hpath.getParent()}/_unfinished-{uuid.uuid4().hex}")
    out = fs.create(unfinished, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(hpath) or not fs.rename(unfinished, hpath):
        raise FileExistsError(path)
