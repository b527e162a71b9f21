"""Readers of date-partitioned Parquet tables written by the jobs."""

from __future__ import annotations

import datetime as dt
import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.sources import fs


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """A whole partitioned table; with a schema, partition columns keep its types
    and a table that was never written has no rows."""
    reader = spark.read
    if schema is not None:
        if not fs.exists(spark, root):
            return spark.createDataFrame([], schema)
        reader = reader.schema(schema)
    return reader.parquet(root)


def read_partition(spark: SparkSession, root: str, column: str, value: str | dt.date,
                   schema: T.StructType | None = None) -> DataFrame:
    """One date of a partitioned table; the partition column stays in the result.

    Only that date's folder is listed (the table root is given as the base
    path), so the cost does not grow with the number of dates in the table;
    the filter on the partition column is kept as well.
    """
    return read_partitions(spark, root, column, [value], schema)


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_partitions(spark: SparkSession, root: str, column: str, values, schema: T.StructType | None = None,
                    include_null: bool = False) -> DataFrame:
    """Some dates of a partitioned table, listing only their folders.

    ``include_null`` also reads the folder of rows whose partition value is
    null. Dates without a folder are skipped; with none left the result is
    empty (with ``schema``, or the table's own schema).
    """
    values = sorted({str(v) for v in values})
    wanted = values + ([NULL_PARTITION] if include_null else [])
    paths = [p for p in (fs.partition_path(root, column, v) for v in wanted) if fs.exists(spark, p)]
    keep = F.col(column).cast("string").isin(values) if values else F.lit(False)
    if include_null:
        keep = keep | F.col(column).isNull()
    if not paths:
        if schema is not None:
            return spark.createDataFrame([], schema)
        if not fs.exists(spark, root):
            raise FileNotFoundError(f"no {column} partition of {values} under {root}")
        return read_partitioned(spark, root).where(F.lit(False))
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths).where(keep)


def partition_dates(spark: SparkSession, root: str, column: str) -> list[dt.date]:
    """Dates of the ``column=YYYY-MM-DD`` folders below ``root`` (one listing level)."""
    dates = []
    for value in partition_values(spark, root, column):
        try:
            dates.append(dt.date.fromisoformat(value))
        except ValueError:
            continue
    return sorted(dates)


def partition_values(spark: SparkSession, root: str, column: str) -> list[str]:
    """Values of the ``column=value`` folders directly below ``root``."""
    prefix = f"{column}="
    return [name[len(prefix):] for name in fs.list_names(spark, root, dirs_only=True)
            if name.startswith(prefix)]


def latest_partition_date(spark: SparkSession, root: str, column: str = "processed_date") -> dt.date:
    """The greatest date among the ``column=YYYY-MM-DD`` folders of a table.

    Dates compare as dates. Fails when the table has no such folder.
    """
    dates = partition_dates(spark, root, column)
    if not dates:
        raise FileNotFoundError(f"no {column}= partition under {root}")
    return max(dates)


def scan_latest_partition(spark: SparkSession, root: str, column: str = "processed_date",
                          schema: T.StructType | None = None) -> tuple[dt.date, DataFrame]:
    """The latest date partition and its rows."""
    latest = latest_partition_date(spark, root, column)
    return latest, read_partition(spark, root, column, latest, schema)


def read_tolerant(spark: SparkSession, folder: str, schema: T.StructType,
                  glob: str = "*.parquet") -> tuple[DataFrame, DataFrame]:
    """Read the Parquet part files of one folder, skipping unreadable ones.

    Returns ``(rows, files)``: the rows of the readable files, each with its
    ``part_file`` name, and one row per listed file with ``rows`` read from
    it, ``gave_rows`` false for an empty, truncated or corrupt file, and
    ``complete`` false also for a file that is damaged part-way and gave only
    some of its rows, so a load can report what it skipped.
    """
    spark_files = [(path.rsplit("/", 1)[-1], size) for path, size in fs.list_files(spark, folder)]
    listed = spark.createDataFrame(
        [(name, size) for name, size in spark_files if _glob_match(name, glob)],
        "part_file string, bytes bigint")
    rows = (spark.read.schema(schema)
            .option("pathGlobFilter", glob)
            .option("ignoreCorruptFiles", "true")
            .parquet(folder)
            .withColumn("part_file", F.col("_metadata.file_name")))
    # Damage shows only when columns are read: rows that hold together, and rows the footer states.
    # The sum adds 1 a row in a form that keeps the optimizer from skipping the columns.
    whole = F.hash(*[F.col(f.name) for f in schema.fields])
    counts = rows.groupBy("part_file").agg(F.sum(F.pmod(whole, F.lit(1)) + 1).alias("rows"))
    stated = (spark.read.schema(schema).option("pathGlobFilter", glob).option("ignoreCorruptFiles", "true").parquet(folder)
              .groupBy(F.col("_metadata.file_name").alias("part_file")).agg(F.count("*").alias("stated")))
    n_rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    files = (listed.join(counts, "part_file", "left").join(stated, "part_file", "left")
             .select("part_file", "bytes", n_rows.alias("rows"), (n_rows > 0).alias("gave_rows"),
                     ((n_rows > 0) & (n_rows == F.col("stated"))).alias("complete")))
    return rows, files


def _glob_match(name: str, glob: str) -> bool:
    return fnmatch.fnmatchcase(name, glob)


def gate_non_empty(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """True when ``path`` holds at least one row. A missing path, a folder with
    only marker files, or zero-row files count as empty; the read uses the
    declared schema, so an empty folder needs no schema inference."""
    if not fs.exists(spark, path):
        return False
    return not spark.read.schema(schema).parquet(path).isEmpty()
