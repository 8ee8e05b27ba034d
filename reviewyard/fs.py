"""Hadoop file-system calls used to commit loads atomically.

Going through Hadoop's FileSystem keeps the same code valid for local
disks, HDFS and other Hadoop-compatible stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a directory into place; the move is the commit point."""
    fs, hsrc = _fs(spark, src)
    hdst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(hdst.getParent())
    if not fs.rename(hsrc, hdst):
        raise RuntimeError(f"could not move {src} to {dst}")


def list_dirs(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of sub-folders of ``path`` starting with ``prefix``, sorted."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = [
        status.getPath().getName()
        for status in fs.listStatus(hpath)
        if status.isDirectory()
    ]
    return sorted(name for name in names if name.startswith(prefix))


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path pattern."""
    fs, hpath = _fs(spark, pattern)
    return bool(fs.globStatus(hpath))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path``, sorted."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath) if status.isFile())


def count_entries(spark: SparkSession, path: str) -> int:
    """How many files and folders ``path`` holds; 0 if it does not exist."""
    fs, hpath = _fs(spark, path)
    return len(fs.listStatus(hpath)) if fs.exists(hpath) else 0


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file, such as a manifest."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole or not at all; an existing one stays and raises an error."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        raise FileExistsError(path)
    staged = f"{path}.{uuid.uuid4().hex}.tmp"
    stream = fs.create(_fs(spark, staged)[1], False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename(spark, staged, path)
