"""Folder operations through Hadoop's FileSystem API.

These run on the Spark driver and touch metadata only (listing partition
folders, deleting one partition folder a job replaces), so they work the same
on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str, dirs_only: bool = False) -> list[str]:
    """Names of the entries directly below ``path``; empty when it is missing."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        if dirs_only and not status.isDirectory():
            continue
        names.append(status.getPath().getName())
    return sorted(names)


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(full path, size in bytes) of the files directly below ``path``."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted((s.getPath().toString(), int(s.getLen()))
                  for s in fs.listStatus(jpath) if s.isFile())


def total_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files below a folder."""
    fs, jpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(jpath).getLength())


def read_text(spark: SparkSession, path: str) -> str:
    """The content of one small text file."""
    return spark.read.option("wholetext", "true").text(path).first()[0]


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears complete or not at all; fail if it exists."""
    fs, jpath = _fs_and_path(spark, path)
    draft = jpath.suffix(f".{uuid.uuid4().hex[:8]}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(jpath) or not fs.rename(draft, jpath):
        raise FileExistsError(path)


class ForeignContentError(RuntimeError):
    """A folder to remove holds files that no Spark write produced."""


def _written_by_spark(name: str) -> bool:
    return (name.startswith("part-") or name in ("_SUCCESS", "_committed", "_started")
            or name.startswith(("._", ".part-")) or name.endswith(".crc"))


def delete_tree(spark: SparkSession, path: str) -> bool:
    """Delete a folder of Spark-written files (staging output of this run)."""
    fs, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath):
        return bool(fs.delete(jpath, True))
    return False


def delete_partition(spark: SparkSession, root: str, column: str, value: str) -> bool:
    """Remove one ``column=value`` folder of a table written by these jobs.

    Only the partition folder is touched, never the table root, and only
    when every file in it is Spark writer output (part files and markers);
    anything else raises ``ForeignContentError`` and nothing is removed.
    """
    path = partition_path(root, column, value)
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return False
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not _written_by_spark(name):
            raise ForeignContentError(f"{path} holds {name}, which this job did not write")
    return bool(fs.delete(jpath, True))


def partition_path(root: str, column: str, value: str) -> str:
    return f"{root.rstrip('/')}/{column}={value}"
