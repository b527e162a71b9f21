"""Plays of one listener that run at the same time, a sign of bots and shared accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DAY = 86_400_000_000


def overlapping_plays(listened: DataFrame) -> DataFrame:
    """Listeners with plays that overlap in time.

    ``listened`` is a stored table of distinct plays: ``user_id``, ``track_id``,
    ``listen_time`` and the milliseconds ``listened``. A play includes its start and not
    its end; one listened to for no time never runs. Columns: ``user_id``, ``plays``
    (all), ``overlapping_plays``, ``peak_plays`` (most at once) and ``peak_at`` (the first
    instant with that many).

    Plays are walked through in order of time, however far apart two overlapping starts
    are. That is done per listener and UTC day, with every play on each day it runs, so
    a listener with very many plays does not end up in one task.
    """
    begin = F.unix_micros("listen_time")
    runs = listened.select("user_id", "track_id", begin.alias("begin"), (begin + 1000 * F.col("listened")).alias("end"))
    totals = runs.groupBy("user_id").agg(F.count("*").alias("plays"))
    days = F.sequence(F.floor(F.col("begin") / DAY), F.floor((F.col("end") - 1) / DAY))
    running = runs.where(F.col("end") > F.col("begin")).withColumn("day", F.explode(days))
    in_order = Window.partitionBy("user_id", "day").orderBy("begin", "end")
    # A play overlaps an earlier one that has not ended, or the next one if that begins before its end.
    earlier = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)) > F.col("begin")
    later = F.lead("begin").over(in_order) < F.col("end")
    marked = running.withColumn("overlaps", F.coalesce(earlier, F.lit(False)) | F.coalesce(later, F.lit(False))).where("overlaps")
    counted = marked.select("user_id", "track_id", "begin").distinct().groupBy("user_id").agg(F.count("*").alias("overlapping_plays"))
    # Starts and ends of the day in order of time; of the same instant, all changes count together.
    starts = F.struct(F.greatest("begin", F.col("day") * DAY).alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    changes = marked.select("user_id", "day", F.inline(F.array(starts, ends))).groupBy("user_id", "day", "at").agg(F.sum("change").alias("change"))
    at_once = changes.select("user_id", "at", F.sum("change").over(Window.partitionBy("user_id", "day").orderBy("at")).alias("running"))
    peak = at_once.groupBy("user_id").agg(F.max(F.struct("running", (-F.col("at")).alias("first"))).alias("peak"))
    return (totals.join(counted, "user_id").join(peak, "user_id")
            .select("user_id", "plays", "overlapping_plays", F.col("peak.running").alias("peak_plays"),
                    F.timestamp_micros(-F.col("peak.first")).alias("peak_at")))
