"""Day-over-day genre trends and listener retention over validated plays.

Both look back from each day to the one before it in a window over daily
aggregates, so the plays are read once and a window holds at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions import utc_date
from cadenza.operators import kpis


def genre_daily_trend(validated: DataFrame) -> DataFrame:
    """Per genre and UTC listening day: plays, listeners, the previous calendar
    day's plays of the genre (0 when it had none) and the change."""
    metrics = kpis.genre_metrics(kpis.with_metric_date(validated, kpis.event_day_basis()))
    order = Window.partitionBy("track_genre").orderBy("metric_date")
    adjacent = F.lag("metric_date").over(order) == F.date_sub("metric_date", 1)
    before = F.when(adjacent, F.lag("listen_count").over(order)).otherwise(F.lit(0).cast("bigint"))
    return (metrics.select("metric_date", "track_genre", "listen_count", "unique_listeners",
                           before.alias("previous_day_listen_count"))
            .withColumn("listen_count_change", F.col("listen_count") - F.col("previous_day_listen_count")))


def listener_retention(validated: DataFrame, window_days: int = 7) -> DataFrame:
    """Per UTC listening day: distinct listeners, how many also listened the
    previous day, and how many listened on any of the previous ``window_days``."""
    active = validated.select("user_id", utc_date("listen_time").alias("event_date")).distinct()
    last = F.lag("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    away = active.select("event_date", F.date_diff("event_date", last).alias("days"))
    return away.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("listeners"),
        F.count_if(F.col("days") == 1).alias("returning_from_previous_day"),
        F.count_if(F.col("days") <= window_days).alias(f"returning_within_{window_days}_days"))
