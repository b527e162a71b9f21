"""Continuous validation of play files as they land, with KPI refresh.

A file stream of play files drives ``foreachBatch``. Each micro-batch:

1. deduplicates its own plays (earliest-arriving copy per play key);
2. drops play keys that earlier batches delivered. Deliveries are stored
   partitioned by listening day, and a repeat has the same ``listen_time``, so
   only the key columns of the days the batch touches are read;
3. labels the new plays with the validation rules (null field, unknown song
   or user, range rule) against fixed clean dimensions;
4. writes everything the batch delivered, clean plays and quarantined plays (with
   the reason), each under ``batch_id=<id>`` with a partition overwrite, so a
   replay of the batch after a failure rewrites the same rows instead of adding
   copies; stored deliveries of the batch itself are ignored on replay. Steps read
   what the step before has stored, so that no batch has to fit into memory and
   each step's shuffle files can go when it ends;
5. keeps what each delivered file brought, as a batch may hold many;
6. optionally recomputes the event-day genre KPIs of the listening days the
   batch touched, from all clean plays of those days, replaces those days in
   the KPI table and upserts their serving items.

Progress lives in the query's checkpoint, so a restart neither loses nor
repeats files. Exact distinct counts and rankings are not supported by
streaming aggregations; recomputing touched days with the batch operators
gives exact results instead.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions import utc_date
from cadenza.operators import kpis, quality
from cadenza.operators.audience import trailing_listeners
from cadenza.operators.enrich import label_plays
from cadenza.plans.publish import publish_metrics
from cadenza.schemas import BATCH_AUDIT, GENRE_METRICS, PLAY_KEY, PLAY_ORDER, SONGS, STREAMS, USERS
from cadenza.session import work_root
from cadenza.sinks.audit import FAILED, SUCCESS, run_stage
from cadenza.sinks.partitioned import COMPRESSION, replace_partitions, write_partitions
from cadenza.sources import fs
from cadenza.sources.partitions import read_partitions
from cadenza.streaming.store import SCHEMAS, StreamLayout, batch_files, read_stored, summaries


log = logging.getLogger(__name__)

#: Stored size of the files that one micro-batch takes; every batch runs the same steps, however small it is.
BATCH_BYTES = 32 << 20


class BatchCounts(NamedTuple):
    """Rows of one batch: all, new validated plays, repeats of plays already delivered, and all others."""

    rows_read: int
    new_plays: int
    repeats: int
    rejected: int


def play_file_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None,
                     schema: T.StructType = STREAMS) -> DataFrame:
    """Play files (Parquet, full play rows) as a stream, oldest files first.

    A micro-batch takes files up to ``BATCH_BYTES``, so that many small files cost no more
    than a few large ones; ``max_files_per_trigger`` limits their number instead.
    """
    limit = ("maxFilesPerTrigger", str(max_files_per_trigger)) if max_files_per_trigger else ("maxBytesPerTrigger", str(BATCH_BYTES))
    return spark.readStream.schema(schema).option(*limit).parquet(landing_root)


def listening_days(plays: DataFrame) -> list[dt.date | None]:
    """The listening days of some plays; None stands for plays without a listen time."""
    return [r[0] for r in plays.select(utc_date("listen_time").alias("d")).distinct().collect()]


def distinct_deliveries(plays: DataFrame, copies_column: str | None = None) -> DataFrame:
    """The first copy of each play on each landing day that delivered it."""
    return quality.dedup_by_key(plays.select(*STREAMS.names), (*PLAY_KEY, "year", "month", "day"), PLAY_ORDER,
                                copies_column=copies_column)


def placed(plays: DataFrame, batch_id: int) -> DataFrame:
    """Plays with the listening day and batch that they are stored under."""
    return (plays.withColumn("event_date", utc_date("listen_time"))
            .withColumn("batch_id", F.lit(batch_id).cast("long")))


def settled(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Placed plays with their song, their user and the ``reason`` that decides where they go."""
    return label_plays(plays, songs.select(*SONGS.names), users.select(*USERS.names))


def split_settled(outcome: DataFrame) -> dict[str, DataFrame]:
    """The rows of the validated and the quarantine table."""
    return {"validated": outcome.where(F.col("reason") == "valid").select(*SCHEMAS["validated"].names),
            "quarantine": outcome.where(F.col("reason") != "valid").select(*SCHEMAS["quarantine"].names)}


def file_audit(batch: DataFrame, labelled: DataFrame) -> DataFrame:
    """What each file of a batch brought; a play in several files counts as new where its kept copy came from."""
    read = batch.groupBy("source_file").agg(F.min("arrived_at").alias("arrived_at"), F.count("*").alias("rows_read"))
    fates = labelled.groupBy("source_file").agg(F.count("*").alias("fresh"), F.count_if(F.col("reason") == "valid").alias("valid"))
    both = read.unionByName(fates, allowMissingColumns=True).groupBy("source_file").agg(
        F.min("arrived_at").alias("arrived_at"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_read", "fresh", "valid")])
    return both.select("source_file", "arrived_at", "rows_read", F.col("valid").alias("new_plays"),
                       (F.col("rows_read") - F.col("fresh")).alias("repeats"), (F.col("fresh") - F.col("valid")).alias("rejected"))


def process_batch(batch: DataFrame, batch_id: int, songs: DataFrame, users: DataFrame,
                  layout: StreamLayout, refresh_kpis: bool = False,
                  loaded_at: dt.datetime | None = None) -> BatchCounts:
    """Validate one micro-batch of plays; see the module notes for the steps.

    ``songs`` and ``users`` are the clean dimensions. Returns what became of the rows.
    """
    spark = batch.sparkSession
    # Observed after the last shuffle, so a repeated task counts nothing twice.
    read = Observation(f"read_{uuid.uuid4().hex[:8]}")
    delivered = placed(distinct_deliveries(batch, "_copies"), batch_id).observe(
        read, F.sum("_copies").alias("rows"), F.count_if(F.col("event_date").isNull()).alias("undated"))
    dated = write_partitions(delivered.drop("_copies"), layout.deliveries, ["event_date", "batch_id"])[1]
    days = sorted(map(dt.date.fromisoformat, dated))
    undated = bool(read.get.get("undated"))
    delivered = (read_partitions(spark, layout.deliveries, "event_date", days, SCHEMAS["deliveries"], include_null=undated)
                 .where(F.col("batch_id") == batch_id))
    stored = (read_stored(spark, layout, "deliveries", days + [None] * undated)
              .where(F.col("batch_id") < batch_id).select(*PLAY_KEY))
    deduped = quality.dedup_plays(delivered)
    fresh = deduped.join(stored, [deduped[c].eqNullSafe(stored[c]) for c in PLAY_KEY], "left_anti")
    # Label once and store the outcome by reason; each table copies its own part.
    fates = Observation(f"fates_{uuid.uuid4().hex[:8]}")
    labelled = settled(fresh, songs, users).observe(
        fates, F.count("*").alias("fresh"), F.count_if(F.col("reason") == "valid").alias("valid"))
    staged = work_root(spark, "labelled-plays")
    try:
        labelled.write.partitionBy("reason").parquet(staged, compression=COMPRESSION)
        # All tables are partitioned by listening day first, so the refresh and the
        # key lookup of later batches prune to the days they need.
        outcome = spark.read.schema(labelled.schema).parquet(staged)
        parts = split_settled(outcome)
        parts |= summaries(parts["validated"])
        files = file_audit(batch, outcome).withColumn("batch_id", F.lit(batch_id).cast("long"))
        # The writes are small and wait mostly for each other's start, so they run side by side.
        with ThreadPoolExecutor(len(parts) + 1) as pool:
            audited = pool.submit(write_partitions, files, layout.files, "batch_id", cluster=True)
            written = dict(zip(parts, pool.map(
                lambda name: write_partitions(parts[name], layout.added(name), ["event_date", "batch_id"]), parts)))
            audited.result()
        changed = written["validated"][1]
    finally:
        fs.delete_tree(spark, staged)
    rows, fresh_plays, valid = (int(seen.get.get(name) or 0) for seen, name in ((read, "rows"), (fates, "fresh"), (fates, "valid")))
    if refresh_kpis and changed:
        refresh_days(spark, layout, sorted(map(dt.date.fromisoformat, changed)), loaded_at)
    return BatchCounts(rows, valid, rows - fresh_plays, fresh_plays - valid)


def record_batch(spark: SparkSession, layout: StreamLayout, batch_id: int, files: list[str], counts: BatchCounts | None,
                 error: BaseException | None = None) -> None:
    """Write the audit record of one batch, in the place of an earlier attempt's.

    A record that cannot be written is logged and never hides the batch's own error.
    """
    row = (batch_id, files, SUCCESS if error is None else FAILED, None if error is None else str(error),
           *(counts or (None,) * len(BatchCounts._fields)), dt.datetime.now(dt.timezone.utc))
    try:
        write_partitions(spark.createDataFrame([row], BATCH_AUDIT).coalesce(1), layout.batches, "batch_id")
    except Exception:
        log.exception("could not record batch %s", batch_id)


def stored_audience(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Distinct listeners of the last 1, 7 and 28 days up to each day, without reading any play."""
    return trailing_listeners(read_stored(spark, layout, "listener_days").select("event_date", "track_genre", "user_id").distinct())


def refresh_days(spark: SparkSession, layout: StreamLayout, days: list[dt.date],
                 loaded_at: dt.datetime | None = None) -> None:
    """Recompute the genre KPIs, top songs and top genres of some listening days.

    KPIs come from all clean plays of the days, rankings from the stored plays per song.
    The days are replaced whole, in these tables and the serving table: a genre
    without plays left disappears from them.
    """
    if not days:
        return
    plays = read_stored(spark, layout, "validated", days)
    metrics = kpis.genre_metrics(kpis.with_metric_date(plays, kpis.event_day_basis()))
    replace_partitions(metrics, layout.kpis, "metric_date", days, cluster=True)
    counts = (read_stored(spark, layout, "song_plays", days)
              .groupBy(F.col("event_date").alias("metric_date"), "track_genre", "track_id", "track_name").agg(F.sum("plays").alias("song_plays")))
    replace_partitions(kpis.rankings(counts), layout.rankings, "metric_date", days, cluster=True)
    touched = read_partitions(spark, layout.kpis, "metric_date", days, GENRE_METRICS)
    run_stage(spark, layout.audit, "publish_kpis", str(max(days)), lambda: publish_metrics(
        touched, layout.serving, layout.staging, max(days), loaded_at, whole_dates=days))


def start_ingest(spark: SparkSession, plays_stream: DataFrame, songs: DataFrame, users: DataFrame,
                 layout: StreamLayout, refresh_kpis: bool = False, available_now: bool = True,
                 processing_time: str = "15 minutes"):
    """Start the ingest query; ``available_now`` processes what has landed and stops."""
    from cadenza.streaming.corrections import stored_dimensions, update_dimensions

    # The dimensions are fixed for the life of the query: deduplicate and check them
    # once, store them, and join every micro-batch to the stored copy. If they changed
    # since an earlier start, the stored plays are brought up to date first.
    update_dimensions(spark, layout, songs, users, refresh_kpis)
    clean_songs, clean_users = stored_dimensions(spark, layout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch_files(spark, layout, batch_id)
        try:
            counts = process_batch(batch, batch_id, clean_songs, clean_users, layout, refresh_kpis)
        except Exception as error:
            record_batch(spark, layout, batch_id, files, None, error)
            raise
        record_batch(spark, layout, batch_id, files, counts)

    writer = (plays_stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", layout.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    return writer.start()
