"""File-system helpers on the Hadoop FileSystem API of the running session.

Paths may be local, HDFS or object-store URIs; everything goes through the
JVM's Hadoop client so the same code runs on a laptop and on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    hpath = _path(spark, path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path`` (scheme and authority filled in)."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path``."""
    fs, hpath = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile()]


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails when ``path`` exists."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, False).close()


def delete_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder the caller created itself in this run (never pass a path from input)."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)
