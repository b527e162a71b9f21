"""Date-partitioned Parquet writes that replace exactly their own dates.

Writes use dynamic partition overwrite, so a rerun for one date replaces that
date's folder and leaves every other date alone. A dynamic overwrite with no
rows leaves the old folder in place, so a date that a rerun leaves empty is
cleared explicitly. Row counts come from an ``Observation`` on the write
itself, so no second pass over the data is needed to count it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cadenza.sources import fs


#: Plays hold random ids, which this stores smaller than Spark's default.
COMPRESSION = "zstd"


def write_partitions(df: DataFrame, root: str, column: str | Sequence[str],
                     cluster: bool = False) -> tuple[int, set[str]]:
    """Write ``df`` partitioned by ``column`` (or columns), replacing the
    partitions it holds.

    ``cluster`` first gathers each partition's rows into one task, so a small
    table (KPIs, serving items) gets one file per date instead of one per task
    and date; leave it off for large tables. Returns the number of rows
    written and the values of the first partition column written; both are
    gathered by the write's own job (the value set is bounded by the number of
    dates).
    """
    columns = [column] if isinstance(column, str) else list(column)
    if cluster:
        df = df.repartition(*columns)
    observation = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"),
                          F.collect_set(F.col(columns[0]).cast("string")).alias("values"))
    (observed.write.mode("overwrite")
     .options(partitionOverwriteMode="dynamic", compression=COMPRESSION)
     .partitionBy(*columns)
     .parquet(root))
    metrics = observation.get
    return int(metrics.get("rows", 0) or 0), set(metrics.get("values") or [])


def replace_partitions(df: DataFrame, root: str, column: str,
                       values: Iterable[str | dt.date], cluster: bool = False) -> int:
    """Replace the given dates of a table with the rows of ``df``.

    Dates in ``values`` that ``df`` has no rows for end up absent, so a rerun
    that yields nothing for a date clears it.
    """
    spark = df.sparkSession
    values = [str(v) for v in values]
    written, present = write_partitions(df, root, column, cluster)
    for value in values:
        if value not in present:
            fs.delete_partition(spark, root, column, value)
    return written


def replace_partition(df: DataFrame, root: str, column: str, value: str | dt.date) -> int:
    """Replace one date of a table; an empty ``df`` clears that date."""
    return replace_partitions(df, root, column, [value])
