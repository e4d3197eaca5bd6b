"""Small file operations on the cluster's file system (HDFS, object stores, local).

They go through Hadoop's ``FileSystem`` API of the running session, so the
same code works for every storage Spark is configured for.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path as a Hadoop path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def children(spark: SparkSession, path: str) -> list[str]:
    """Names directly under ``path`` (empty when it does not exist)."""
    fs, hpath = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def create_new(spark: SparkSession, path: str, body: bytes) -> None:
    """Create a new file holding ``body``; fails if the file exists.

    The content is written under a dotted name first, which readers skip, so
    the file appears whole or not at all.
    """
    fs, hpath = hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    if fs.exists(hpath):
        raise FileExistsError(path)
    partial = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f".{hpath.getName()}.{uuid.uuid4().hex}")
    out = fs.create(partial, False)
    try:
        out.write(bytearray(body))
    finally:
        out.close()
    if not fs.rename(partial, hpath):
        raise FileExistsError(path)


def content_tag(spark: SparkSession, path: str) -> str:
    """A short tag of the files at ``path``: it changes when one is replaced, added or removed."""
    fs, hpath = hadoop_fs(spark, path)
    found, todo = [], [fs.getFileStatus(hpath)] if fs.exists(hpath) else []
    while todo:
        status = todo.pop()
        if status.isDirectory():
            todo.extend(fs.listStatus(status.getPath()))
        else:
            found.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


def read_text(spark: SparkSession, path: str) -> str:
    """The whole text of a small UTF-8 file."""
    fs, hpath = hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return "\n".join(iter(reader.readLine, None))
    finally:
        stream.close()
