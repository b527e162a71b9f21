"""Readers of the input tables.

The dimension and play tables are Parquet; a catalog table name works too.
Column pruning and filter pushdown happen in the Parquet scan, so callers
select and filter after reading and the scan reads only what they use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cadenza.operators.quality import require_columns
from cadenza.schemas import PLAY_REQUIRED, SONG_REQUIRED, USER_REQUIRED
from cadenza.session import fit_shuffles, remove_ended_shuffles
from cadenza.sources import fs


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the schema stored in its files."""
    return spark.read.parquet(table_path(root, name))


class MissingTableError(LookupError):
    """The session catalog has no table of this name."""


def scan_catalog_table(spark: SparkSession, name: str, required: Sequence[str] = ()) -> DataFrame:
    """Read a table registered in the session catalog; fail naming it, or the columns it lacks."""
    if not spark.catalog.tableExists(name):
        raise MissingTableError(f"the catalog has no table {name}")
    return require_columns(spark.read.table(name), required, name)


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType, partitions: Sequence[str] = ()) -> None:
    """Register Parquet files as an external table of the session catalog, if it is not known yet."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    by = f"PARTITIONED BY ({', '.join(f'`{p}`' for p in partitions)})" if partitions else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {by} LOCATION '{path}'")


def register_new_partitions(spark: SparkSession, name: str) -> None:
    """Make folders known that landed since the last call; known ones stay as they are."""
    if not spark.catalog.tableExists(name):
        raise MissingTableError(f"the catalog has no table {name}")
    spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(name)


def read_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The raw play log and the two dimensions: ``(streams, users, songs)``.

    What is made of them takes large shuffles. From here on these are split by the play
    log's size, and their files go with their query.
    """
    remove_ended_shuffles(spark)
    fit_shuffles(spark, fs.total_bytes(spark, table_path(root, "streams")))
    return (read_table(spark, root, "streams"), read_table(spark, root, "users"),
            read_table(spark, root, "songs"))


def read_catalog_inputs(spark: SparkSession, database: str = "default") -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(streams, users, songs)`` by table name, with the day folders that landed since the last run."""
    register_new_partitions(spark, f"{database}.streams")
    return (scan_catalog_table(spark, f"{database}.streams", PLAY_REQUIRED),
            scan_catalog_table(spark, f"{database}.users", USER_REQUIRED),
            scan_catalog_table(spark, f"{database}.songs", SONG_REQUIRED))
