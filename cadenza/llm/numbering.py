"""Gapless numbers and running sums within groups of any size.

A window over a whole group would bring the group to one task. Here each group
is split into buckets; a window numbers the rows of a bucket, and the totals of
the buckets before it are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def hash_bucket(*columns: str, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


def running_totals(rows: DataFrame, group: str, bucket: Column, order: list[str],
                   value: Column, before: str, total: str) -> DataFrame:
    """Add the sum of ``value`` over a group's earlier rows, and over the whole group.

    Rows are ordered by ``bucket`` and then by ``order``, which together must fix
    one order. ``group`` must not be null. ``rows`` is read twice, so it should be
    a stored or cheap table.
    """
    rows = rows.withColumn("_bucket", bucket).withColumn("_value", value.cast("long"))
    in_group = Window.partitionBy(group)
    sums = (rows.groupBy(group, "_bucket").agg(F.sum("_value").alias("_sum"))
            .select(group, "_bucket",
                    (F.sum("_sum").over(in_group.orderBy("_bucket")) - F.col("_sum")).alias("_offset"),
                    F.sum("_sum").over(in_group).alias(total)))
    in_bucket = Window.partitionBy(group, "_bucket").orderBy(*order)
    within = F.sum("_value").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_value")
    return (rows.withColumn("_within", within).join(sums, [group, "_bucket"])
            .withColumn(before, F.col("_offset") + F.col("_within"))
            .drop("_bucket", "_value", "_within", "_offset"))
