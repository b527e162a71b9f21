"""What a table held at earlier times: serving items by load, genre KPIs by run date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions import all_present, landing_date
from cadenza.operators.enrich import validated_plays
from cadenza.schemas import PLAY_KEY

MEASURES = ("listen_count", "unique_listeners", "total_listening_time_ms", "avg_listening_time_per_user_ms")


def serving_history(writes: DataFrame) -> DataFrame:
    """Versions of each serving item, numbered by load time, with the time each was replaced.

    Of several writes of one key at the same time the greatest measures count (null is
    lowest), so repeated log rows make one version.
    """
    key = ["metric_date", "track_genre"]
    versions = writes.groupBy(*key, "loaded_at").agg(F.max(F.struct(*MEASURES)).alias("item"))
    order = Window.partitionBy(*key).orderBy("loaded_at")
    return versions.select(*key, F.row_number().over(order).alias("version"), "item.*", "loaded_at",
                           F.lead("loaded_at").over(order).alias("replaced_at"))


def cumulative_genre_metrics(streams: DataFrame, run_dates: list[dt.date], songs: DataFrame, users: DataFrame) -> DataFrame:
    """Genre KPIs as each landing day's run would have found them, over all plays landed by then.

    ``songs`` and ``users`` are the clean dimensions. Each play and each listener of a genre
    counts from its first landing day on, so one pass over the plays and a running sum
    per genre replace a run per day. ``run_dates`` are the landing days.
    """
    first_landed = (streams.where(all_present(streams, PLAY_KEY)).groupBy(*PLAY_KEY)
                    .agg(F.min(landing_date()).alias("landed")))
    listeners = (validated_plays(first_landed, songs, users).groupBy("track_genre", "user_id", "landed")
                 .agg(F.count("*").alias("plays"), F.sum("duration_ms").alias("time"))
                 .withColumn("new", (F.row_number().over(
                     Window.partitionBy("track_genre", "user_id").orderBy("landed")) == 1).cast("long")))
    added = listeners.groupBy("track_genre", F.col("landed").alias("metric_date")).agg(
        F.sum("plays").alias("plays"), F.sum("new").alias("new"), F.sum("time").alias("time")).checkpoint()
    # Genres times dates: as small as the KPI table itself.
    dates = F.array(*[F.lit(day) for day in run_dates]).cast("array<date>")
    every = added.select("track_genre").distinct().select("track_genre", F.explode(dates).alias("metric_date"))
    so_far = Window.partitionBy("track_genre").orderBy("metric_date")
    total = {c: F.sum(c).over(so_far) for c in ("plays", "new", "time")}
    return (every.join(added, ["track_genre", "metric_date"], "left")
            .select("metric_date", "track_genre", total["plays"].alias("listen_count"),
                    total["new"].alias("unique_listeners"), total["time"].alias("total_listening_time_ms"))
            .where(F.col("listen_count").isNotNull())
            .withColumn("avg_listening_time_per_user_ms",
                        F.col("total_listening_time_ms").cast("double") / F.col("unique_listeners")))
