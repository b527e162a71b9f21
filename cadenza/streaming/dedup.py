"""Bounded-state deduplication of plays on a stream.

Instead of checking every play key against all history, a play is compared
only with plays still inside the lateness window: the watermark of a delivered
file is the greatest ``listen_time`` of all files before it minus ``delay``.
Plays older than their file's watermark are dropped as too late, a play key
already emitted is dropped as a repeat, and the rest is emitted once. A
micro-batch may hold many files; the result is the same as with one file each.

Spark's built-in streaming ``dropDuplicates`` filters late rows with the
previous micro-batch's watermark (it keeps one watermark for late rows and a
newer one for state eviction), so it admits some plays this rule calls late.
The rule is therefore applied in ``foreachBatch`` with explicit state:

* the emitted plays themselves, partitioned by listening day and batch, of
  which a micro-batch reads the key columns of the days at or after its
  watermark (bounded by the window);
* one row per micro-batch with the greatest ``listen_time`` seen so far, from
  which the next watermarks are derived (a batch reads only its predecessor's).

Every write is scoped to ``batch_id=<id>`` with a partition overwrite and
every state read ignores the current batch, so replaying a micro-batch after a
failure gives the same result; progress is in the query checkpoint.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions import utc_date
from cadenza.operators import quality
from cadenza.schemas import PLAY_KEY, PLAY_ORDER, STREAMS
from cadenza.sinks.partitioned import write_partitions
from cadenza.sources import fs
from cadenza.sources.partitions import partition_dates, read_partitions


@dataclass
class DedupLayout:
    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/deduped"

    @property
    def marks(self) -> str:
        return f"{self.root}/_state/marks"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


MARKS = T.StructType([T.StructField("max_listen_time", T.TimestampType()),
                      T.StructField("batch_id", T.LongType())])


def _seen_before(spark: SparkSession, layout: DedupLayout, batch_id: int) -> dt.datetime | None:
    """Greatest ``listen_time`` of all micro-batches before ``batch_id``.

    Each batch's mark holds the running maximum, so the previous batch's mark
    alone answers; only when it is missing are the earlier marks scanned.
    """
    if not fs.exists(spark, layout.marks) or batch_id == 0:
        return None
    previous = fs.partition_path(layout.marks, "batch_id", str(batch_id - 1))
    if fs.exists(spark, previous):
        marks = spark.read.schema(MARKS).option("basePath", layout.marks).parquet(previous)
    else:
        marks = spark.read.schema(MARKS).parquet(layout.marks).where(F.col("batch_id") < batch_id)
    return marks.agg(F.max("max_listen_time")).first()[0]


def file_watermarks(batch: DataFrame, seen: dt.datetime | None, delay: dt.timedelta) -> DataFrame:
    """Order of arrival and watermark of each ``source_file`` of a micro-batch.

    ``seen`` is the greatest ``listen_time`` of earlier micro-batches. The window runs over
    one row per file, and a micro-batch has a limited number of them.
    """
    in_order = Window.orderBy("landed", "source_file")
    files = batch.groupBy("source_file").agg(F.min("arrived_at").alias("landed"), F.max("listen_time").alias("latest"))
    before = F.greatest(F.lit(seen).cast("timestamp"), F.max("latest").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    return files.select(F.col("source_file").alias("_file"), F.row_number().over(in_order).alias("_position"),
                        (before - F.lit(delay)).alias("_watermark"))


def _recent_keys(spark: SparkSession, layout: DedupLayout, watermark: dt.datetime | None,
                 batch_id: int) -> DataFrame | None:
    """Keys emitted by earlier batches that can still repeat: the output folders
    of listening days at or after the watermark, key columns only."""
    if not fs.exists(spark, layout.output):
        return None
    # Collected timestamps are naive local times; folders are UTC days.
    first_day = None if watermark is None else watermark.astimezone(dt.timezone.utc).date()
    days = [d for d in partition_dates(spark, layout.output, "event_date")
            if first_day is None or d >= first_day]
    recent = read_partitions(spark, layout.output, "event_date", days, OUTPUT, include_null=False) \
        .where(F.col("batch_id") < batch_id)
    if watermark is not None:
        recent = recent.where(F.col("listen_time") >= F.lit(watermark))
    return recent.select(*PLAY_KEY)


OUTPUT = T.StructType(STREAMS.fields + [T.StructField("event_date", T.DateType()),
                                        T.StructField("batch_id", T.LongType())])


def dedup_batch(batch: DataFrame, batch_id: int, layout: DedupLayout,
                delay: dt.timedelta = dt.timedelta(days=2)) -> int:
    """Emit one micro-batch's new, timely plays; returns how many were emitted.

    The output is partitioned by listening day and batch, and doubles as the
    state: later batches look up their keys in it. The batch's greatest
    ``listen_time`` is observed during the same write.
    """
    spark = batch.sparkSession
    seen = _seen_before(spark, layout, batch_id)
    observation = Observation(f"batch_max_{batch_id}_{uuid.uuid4().hex[:8]}")
    plays = batch.select(*STREAMS.names)
    files = file_watermarks(plays, seen, delay)
    plays = plays.observe(observation, F.max("listen_time").alias("max_listen_time"))
    complete = plays.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull()
                           & F.col("listen_time").isNotNull())
    timely = (complete.join(files, F.col("source_file").eqNullSafe(F.col("_file")))
              .where(F.col("_watermark").isNull() | (F.col("listen_time") >= F.col("_watermark"))))
    # Of the copies in several files, the first file's counts.
    first = quality.dedup_by_key(timely.select(*STREAMS.names, "_position"), PLAY_KEY, ("_position", *PLAY_ORDER)).drop("_position")
    recent = _recent_keys(spark, layout, None if seen is None else seen - delay, batch_id)
    if recent is not None:
        first = first.join(recent, list(PLAY_KEY), "left_anti")
    emitted = (first.withColumn("event_date", utc_date("listen_time"))
               .withColumn("batch_id", F.lit(batch_id).cast("long")))
    count, _ = write_partitions(emitted, layout.output, ["event_date", "batch_id"])
    batch_max = observation.get.get("max_listen_time")
    running = max([t for t in (seen, batch_max) if t is not None], default=None)
    spark.createDataFrame([(running, batch_id)], MARKS).coalesce(1) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("batch_id").parquet(layout.marks)
    return count


def start_dedup(plays: DataFrame, layout: DedupLayout, delay: dt.timedelta = dt.timedelta(days=2),
                available_now: bool = True, processing_time: str = "15 minutes"):
    """Start the deduplicating query; output is Parquet at ``layout.output``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        dedup_batch(batch, batch_id, layout, delay)

    writer = plays.writeStream.foreachBatch(handle).option("checkpointLocation", layout.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    return writer.start()


def read_deduped(spark: SparkSession, layout: DedupLayout) -> DataFrame:
    return spark.read.schema(OUTPUT).parquet(layout.output).select(*STREAMS.names)
