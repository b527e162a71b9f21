"""Genre KPIs, rankings and listening reports over validated plays.

Plan shapes, chosen for large inputs:

* Genre KPIs are one two-level aggregate: plays and listening time per
  ``(metric_date, genre, user)``, rolled up per ``(metric_date, genre)``. The
  first level has partial aggregation before its shuffle, so a hot track or a
  heavy listener contributes one row per map task, and the exact distinct
  listener count falls out of the second level without a separate
  ``count(DISTINCT)`` plan or a join of two branches.
* Top-k rankings filter a ``row_number`` window by rank; Spark plans that as a
  window group limit, keeping only the top rows per group within each task
  before the shuffle to the window.
* Every metric carries ``metric_date``: the run date (one constant date, as
  the daily job stamps it) or the UTC listening day of each play.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions import utc_date, utc_hour_start


def run_date_basis(run_date: str | dt.date) -> Column:
    """``metric_date`` as the run's date for every play."""
    return F.lit(str(run_date)).cast("date")


def event_day_basis() -> Column:
    """``metric_date`` as the UTC date of each play's ``listen_time``."""
    return utc_date("listen_time")


def with_metric_date(validated: DataFrame, basis: Column) -> DataFrame:
    return validated.withColumn("metric_date", basis)


def user_genre_time(dated: DataFrame, by: tuple[str, ...] = ("metric_date",)) -> DataFrame:
    """Plays and summed track length per genre and listener (within ``by``)."""
    return (dated.groupBy(*by, "track_genre", "user_id")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.sum("duration_ms").alias("listening_time_ms")))


def genre_metrics(dated: DataFrame) -> DataFrame:
    """One row per ``(metric_date, track_genre)``: plays, distinct listeners,
    total track length and its mean per listener (total / listeners)."""
    per_user = user_genre_time(dated)
    rolled = (per_user.groupBy("metric_date", "track_genre")
              .agg(F.sum("plays").alias("listen_count"),
                   F.count(F.lit(1)).alias("unique_listeners"),
                   F.sum("listening_time_ms").alias("total_listening_time_ms")))
    return rolled.select(
        "metric_date", "track_genre",
        F.col("listen_count").cast("bigint").alias("listen_count"),
        F.col("unique_listeners").cast("bigint").alias("unique_listeners"),
        F.col("total_listening_time_ms").cast("bigint").alias("total_listening_time_ms"),
        (F.col("total_listening_time_ms").cast("double") / F.col("unique_listeners"))
        .alias("avg_listening_time_per_user_ms"))


def user_genre_listening_time(validated: DataFrame) -> DataFrame:
    """Per genre and listener over all plays: plays and summed listening time."""
    return user_genre_time(validated, by=()).select(
        "track_genre", "user_id", F.col("plays").cast("bigint").alias("plays"),
        F.col("listening_time_ms").cast("bigint").alias("listening_time_ms"))


def song_play_counts(validated: DataFrame) -> DataFrame:
    """Validated plays per song, with the song's genre and name."""
    return (validated.groupBy("track_id", "track_genre", "track_name")
            .agg(F.count(F.lit(1)).alias("song_plays")))


def song_day_counts(dated: DataFrame) -> DataFrame:
    """Plays per ``metric_date`` and song, as ``song_plays``: all that both rankings need."""
    return (dated.groupBy("metric_date", "track_genre", "track_id", "track_name")
            .agg(F.count(F.lit(1)).alias("song_plays")))


def rank_songs(counts: DataFrame, k: int = 3) -> DataFrame:
    """At most ``k`` songs per ``(metric_date, track_genre)`` by plays, ties by
    ``track_id``; ``track_id`` is not output, so equal names stay two rows."""
    order = Window.partitionBy("metric_date", "track_genre").orderBy(
        F.col("song_plays").desc(), F.col("track_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("metric_date", "track_genre", "track_name", "song_plays",
                         F.col("rank").cast("int").alias("rank"))


def top_songs(dated: DataFrame, k: int = 3) -> DataFrame:
    return rank_songs(song_day_counts(dated), k)


def rankings(counts: DataFrame, songs: int = 3, genres: int = 5) -> DataFrame:
    """Top songs of each genre and top genres of each date in one table, from plays per song.

    ``ranking`` names the list; ``plays`` are the song's or the genre's, and top genres
    have no ``track_name``. ``counts`` is read twice and should be a stored table.
    """
    listens = counts.groupBy("metric_date", "track_genre").agg(F.sum("song_plays").alias("total_genre_listens"))
    return (rank_songs(counts, songs)
            .select(F.lit("top_songs").alias("ranking"), "metric_date", "track_genre", "rank", "track_name", F.col("song_plays").alias("plays"))
            .unionByName(rank_genres(listens, genres).select(
                F.lit("top_genres").alias("ranking"), "metric_date", "track_genre", "rank", F.lit(None).cast("string").alias("track_name"),
                F.col("total_genre_listens").alias("plays"))))


def metric_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Genre KPI rows of two states that differ, with counts and time before and after (0 where absent)."""
    measures = ("listen_count", "unique_listeners", "total_listening_time_ms")
    keys = ["metric_date", "track_genre"]
    both = before.select(*keys, *[F.col(m).alias(f"{m}_before") for m in measures]).join(
        after.select(*keys, *[F.col(m).alias(f"{m}_after") for m in measures]), keys, "full")
    values = [F.coalesce(F.col(f"{m}_{side}"), F.lit(0)).cast("long").alias(f"{m}_{side}") for m in measures for side in ("before", "after")]
    changed = " OR ".join(f"{m}_before <> {m}_after" for m in measures)
    return both.select(*keys, *values).where(changed)


def genre_listens(dated: DataFrame) -> DataFrame:
    """Plays per ``(metric_date, track_genre)`` as ``total_genre_listens``."""
    return (dated.groupBy("metric_date", "track_genre")
            .agg(F.count(F.lit(1)).alias("total_genre_listens")))


def rank_genres(listens: DataFrame, k: int | None = None) -> DataFrame:
    """Number genres within each date by plays descending, ties by genre text
    (binary order); keep ranks up to ``k`` when given. The window input is one
    row per date and genre, so its size is bounded by the genre count."""
    order = Window.partitionBy("metric_date").orderBy(
        F.col("total_genre_listens").desc(), F.col("track_genre").asc())
    ranked = listens.withColumn("rank", F.row_number().over(order).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("metric_date", "track_genre", "total_genre_listens", "rank")


def top_genres(dated: DataFrame, k: int = 5) -> DataFrame:
    return rank_genres(genre_listens(dated), k)


def genre_rank(validated: DataFrame) -> DataFrame:
    """Every genre ranked by validated plays, ranks 1..n without gaps."""
    dated = validated.withColumn("metric_date", F.lit(None).cast("date"))
    return rank_genres(genre_listens(dated)).select("track_genre", "total_genre_listens", "rank")


def country_top_genres(validated: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most-played genres of each listener country as stored (null is one too),
    ties by genre text."""
    listens = validated.groupBy("user_country", "track_genre").agg(F.count("*").alias("listen_count"))
    order = Window.partitionBy("user_country").orderBy(F.col("listen_count").desc(), "track_genre")
    return (listens.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("user_country", "rank", "track_genre", "listen_count"))


def with_listened_time(validated: DataFrame, stops: DataFrame) -> DataFrame:
    """Validated plays with the milliseconds actually ``listened``.

    ``stops`` reports plays that ended early. The longest valid report of a play counts, up
    to the track's length; a play without one ran to its end.
    """
    key = ["user_id", "track_id", "listen_time"]
    played = stops.where("played_ms >= 0").groupBy(*key).agg(F.max("played_ms").alias("played_ms"))
    return (validated.select(*key, "track_genre", "duration_ms").join(played, key, "left")
            .withColumn("listened", F.least("duration_ms", "played_ms")))


def listened_time_metrics(validated: DataFrame, stops: DataFrame) -> DataFrame:
    """Genre KPIs per UTC listening day from the time actually listened (see ``with_listened_time``)."""
    listened = with_listened_time(validated, stops)
    per_user = listened.groupBy(utc_date("listen_time").alias("metric_date"), "track_genre", "user_id").agg(
        F.count("*").alias("plays"), F.count_if(F.col("listened") < F.col("duration_ms")).alias("stopped"),
        F.sum("listened").alias("listened"))
    return (per_user.groupBy("metric_date", "track_genre")
            .agg(F.sum("plays").alias("listen_count"), F.sum("stopped").alias("stopped_plays"),
                 F.count("*").alias("unique_listeners"), F.sum("listened").alias("total_listened_ms"))
            .withColumn("avg_listened_per_user_ms",
                        F.col("total_listened_ms").cast("double") / F.col("unique_listeners")))


def daily_active_listeners(validated: DataFrame) -> DataFrame:
    """Distinct listeners, plays and listening time per UTC listening day."""
    dated = validated.withColumn("event_date", utc_date("listen_time"))
    per_user = (dated.groupBy("event_date", "user_id")
                .agg(F.count(F.lit(1)).alias("p"), F.sum("duration_ms").alias("t")))
    return (per_user.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("listeners"), F.sum("p").alias("plays"),
                 F.sum("t").alias("listening_time_ms"))
            .select("event_date", F.col("listeners").cast("bigint"), F.col("plays").cast("bigint"),
                    F.col("listening_time_ms").cast("bigint")))


def hourly_play_counts(validated: DataFrame) -> DataFrame:
    """Plays and distinct listeners per UTC hour that has plays."""
    dated = validated.withColumn("hour_start", utc_hour_start("listen_time"))
    per_user = dated.groupBy("hour_start", "user_id").agg(F.count(F.lit(1)).alias("p"))
    return (per_user.groupBy("hour_start")
            .agg(F.sum("p").cast("bigint").alias("plays"),
                 F.count(F.lit(1)).cast("bigint").alias("listeners")))


def genre_metrics_by_country(validated: DataFrame) -> DataFrame:
    """Genre KPIs split by the listener's stored country (null is a group)."""
    per_user = (validated.groupBy("user_country", "track_genre", "user_id")
                .agg(F.count(F.lit(1)).alias("p"), F.sum("duration_ms").alias("t")))
    return (per_user.groupBy("user_country", "track_genre")
            .agg(F.sum("p").cast("bigint").alias("listen_count"),
                 F.count(F.lit(1)).cast("bigint").alias("unique_listeners"),
                 F.sum("t").cast("bigint").alias("total_listening_time_ms")))


def top_tracks_overall(validated: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-played tracks across genres, ties by ``track_id``.

    The ordering limit runs as a per-task top-k followed by a merge of at most
    ``k`` rows per task, so no task sees all tracks.
    """
    counts = song_play_counts(validated)
    top = counts.orderBy(F.col("song_plays").desc(), F.col("track_id").asc()).limit(k)
    order = Window.orderBy(F.col("song_plays").desc(), F.col("track_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "track_id", "track_name", "track_genre", "song_plays")


def listener_top_genre(validated: DataFrame) -> DataFrame:
    """Each listener's most-played genre (ties by genre text) and its share."""
    per_genre = validated.groupBy("user_id", "track_genre").agg(F.count(F.lit(1)).alias("plays"))
    best = F.min(F.struct((-F.col("plays")).alias("neg_plays"), F.col("track_genre").alias("genre")))
    per_user = per_genre.groupBy("user_id").agg(F.sum("plays").alias("total_plays"),
                                                best.alias("best"))
    return per_user.select(
        "user_id", F.col("total_plays").cast("bigint").alias("total_plays"),
        F.col("best.genre").alias("top_genre"),
        (-F.col("best.neg_plays")).cast("bigint").alias("top_genre_plays"),
        ((-F.col("best.neg_plays")).cast("double") / F.col("total_plays")).alias("top_genre_share"))


# HLL sketch size: 2^14 buckets, about 0.8% standard error on large groups.
SKETCH_LG_K = 14


def approx_distinct(column: str, lg_k: int = SKETCH_LG_K) -> Column:
    """Distinct-count estimate from a DataSketches HLL sketch.

    Sketches merge map-side, so no per-listener rows are shuffled, and they
    hold exact hash lists while a group is small, so small groups (where one
    collision of a plain register sketch would be a large relative error) come
    out exact. The sketch itself can be kept per day and unioned later.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("bigint")


def genre_unique_listeners_approx(dated: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact plays and approximate distinct listeners per date and genre."""
    return (dated.groupBy("metric_date", "track_genre")
            .agg(F.count(F.lit(1)).alias("listen_count"),
                 approx_distinct("user_id", lg_k).alias("approx_unique_listeners")))


def daily_active_listeners_approx(streams: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Raw-log traffic gauge: rows and approximate distinct listeners per UTC
    day, over rows with a user and a listen time (repeats included)."""
    rows = streams.where(F.col("user_id").isNotNull() & F.col("listen_time").isNotNull())
    return (rows.groupBy(utc_date("listen_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("raw_plays"),
                 approx_distinct("user_id", lg_k).alias("approx_listeners")))
