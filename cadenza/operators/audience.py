"""Audience over trailing days: distinct listeners of the last day, week and month.

A listener counts on a day if they played within the window that ends on it. Each
listening day of theirs therefore opens a span, which ends after the window's length
or when their next listening day opens another. Adding up openings and endings gives
exact distinct counts for every day without comparing days with each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions import utc_date

WINDOWS = (1, 7, 28)


def listener_days(validated: DataFrame) -> DataFrame:
    """Which listeners played which genre on which UTC day, each once.

    The rows of several deliveries can be put together: repeats among them do no harm.
    """
    return validated.select(utc_date("listen_time").alias("event_date"), "track_genre", "user_id").distinct()


def trailing_listeners(days: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Distinct listeners in the ``windows`` ending on each day, by genre and (genre null) overall.

    ``days`` are ``listener_days``. One row per calendar day up to the last listening day
    and genre with a play in the longest window: ``metric_date``, ``track_genre`` and
    ``listeners_<n>d`` for each window.
    """
    names = [f"listeners_{w}d" for w in windows]
    # Overall counts take every listener's days once more, whatever the genre.
    scopes = F.explode(F.array(F.struct(F.lit(False).alias("overall"), F.col("track_genre").alias("genre")),
                               F.struct(F.lit(True).alias("overall"), F.lit(None).cast("string").alias("genre")))).alias("scope")
    played = days.select("event_date", "user_id", scopes).select("event_date", "user_id", "scope.*").distinct()
    following = F.lead("event_date").over(Window.partitionBy("overall", "genre", "user_id").orderBy("event_date"))
    spans = played.select("overall", "genre", "event_date", following.alias("next"))

    def change(date, values):
        return F.struct(date.alias("metric_date"), *[F.lit(v).alias(n) for n, v in zip(names, values)])

    opened = change(F.col("event_date"), [1] * len(names))
    closed = [change(F.least(F.date_add("event_date", w), F.col("next")), [-int(w == v) for v in windows]) for w in windows]
    changes = (spans.select("overall", "genre", F.inline(F.array(opened, *closed)))
               .groupBy("overall", "genre", "metric_date").agg(*[F.sum(n).alias(n) for n in names]))
    # From here on there is one row per genre and day at most.
    by_day = Window.partitionBy("overall", "genre").orderBy("metric_date")
    last = F.max(F.when(F.col("opened"), F.col("metric_date"))).over(Window.partitionBy(F.lit(0)))
    opening = changes.join(days.select(F.col("event_date").alias("metric_date"), F.lit(True).alias("opened")).distinct(), "metric_date", "left")
    counts = opening.select("overall", "genre", "metric_date", last.alias("last"), F.lead("metric_date").over(by_day).alias("until"),
                            *[F.sum(n).over(by_day).alias(n) for n in names])
    longest = names[list(windows).index(max(windows))]
    to = F.least(F.col("last"), F.coalesce(F.date_sub("until", 1), F.col("last")))
    return (counts.where((F.col(longest) > 0) & (F.col("metric_date") <= F.col("last")))
            .select(F.explode(F.sequence("metric_date", to)).alias("metric_date"), F.col("genre").alias("track_genre"),
                    *[F.col(n).cast("long").alias(n) for n in names]))
