"""Named queries over a folder of input tables.

Each function takes a session and the folder holding ``streams``, ``users``,
``songs``, ``pending_genre_metrics``, ``served_genre_metrics`` and
``job_status`` as Parquet, and returns a DataFrame. Queries that describe a
job's output (clean plays, KPI tables, serving table, daily run) run the job
into a fresh folder below the session's checkpoint folder and return what it
wrote; the others are plain DataFrame plans over the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators import enrich as enrich_ops
from cadenza.operators import audience, history, kpis, overlaps, quality, serving, trends
from cadenza.plans.backfill import backfill_genre_metrics
from cadenza.plans.publish import load_outcomes, publish_kpis_job, publish_metrics
from cadenza.plans.validate import (
    output_paths,
    plan_validation,
    stamp,
    validate_and_enrich_job,
)
from cadenza.schemas import (
    DEFAULT_RUN_DATE,
    GENRE_METRICS,
    SONG_KEY,
    SONG_MANDATORY,
    SONG_ORDER,
    USER_KEY,
    USER_MANDATORY,
    USER_ORDER,
)
from cadenza.session import work_root
from cadenza.sinks.audit import append_status, append_statuses
from cadenza.sources.partitions import read_partition, read_partitioned
from cadenza.sources.tables import read_inputs, read_table

RUN_DATE = DEFAULT_RUN_DATE


def _sets(spark: SparkSession, sf_dir: str):
    streams, users, songs = read_inputs(spark, sf_dir)
    return plan_validation(streams, users, songs)


def _validated(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _sets(spark, sf_dir).validated


# Validation outputs -------------------------------------------------------

def _clean_schema(streams: DataFrame, users: DataFrame, songs: DataFrame):
    """Columns of the clean plays as the validation job stores them."""
    return stamp(plan_validation(streams, users, songs).validated, RUN_DATE).schema


def quarantine_users(spark: SparkSession, sf_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Deduplicated user rows missing an id, name or age, stamped with the run date."""
    return stamp(_sets(spark, sf_dir).bad_users, run_date)


def quarantine_songs(spark: SparkSession, sf_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Deduplicated song rows missing an id, genre or duration, stamped with the run date."""
    return stamp(_sets(spark, sf_dir).bad_songs, run_date)


def quarantine_streams(spark: SparkSession, sf_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Deduplicated plays missing a user, track or listen time, stamped with the run date."""
    return stamp(_sets(spark, sf_dir).bad_streams, run_date)


def quarantine_joined(spark: SparkSession, sf_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Enriched plays failing the range rule (length or age not positive), stamped with the run date."""
    return stamp(_sets(spark, sf_dir).bad_joined, run_date)


def clean_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The user dimension after deduplication and the mandatory-field check."""
    return quality.clean_users(read_table(spark, sf_dir, "users"))


def clean_songs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The song dimension after deduplication and the mandatory-field check."""
    return quality.clean_songs(read_table(spark, sf_dir, "songs"))


def dedup_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per play key over the whole log: its earliest-arriving copy."""
    return quality.dedup_plays(read_table(spark, sf_dir, "streams"))


def orphan_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Complete plays whose song or user is unknown or rejected, with the missing side."""
    sets = _sets(spark, sf_dir)
    return enrich_ops.orphan_plays(sets.present_plays, sets.clean_songs, sets.clean_users)


def dimension_quality_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """User and song rows kept, rejected for missing fields, or dropped as duplicates."""
    users = quality.dimension_outcomes(read_table(spark, sf_dir, "users"), USER_KEY, USER_ORDER,
                                       USER_MANDATORY, "users")
    songs = quality.dimension_outcomes(read_table(spark, sf_dir, "songs"), SONG_KEY, SONG_ORDER,
                                       SONG_MANDATORY, "songs")
    return users.unionByName(songs)


# KPIs and rankings --------------------------------------------------------


def top_songs_per_genre(spark: SparkSession, sf_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """The three most-played songs of each genre over all clean plays, stamped with the run date."""
    dated = kpis.with_metric_date(_validated(spark, sf_dir), kpis.run_date_basis(run_date))
    return kpis.top_songs(dated, 3)


def top_genres(spark: SparkSession, sf_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """The five most-played genres over all clean plays, stamped with the run date."""
    dated = kpis.with_metric_date(_validated(spark, sf_dir), kpis.run_date_basis(run_date))
    return kpis.top_genres(dated, 5)


def song_play_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean plays per song with its genre and name: the input of the top-songs ranking."""
    return kpis.song_play_counts(_validated(spark, sf_dir))


def genre_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every genre ranked by clean plays."""
    return kpis.genre_rank(_validated(spark, sf_dir))


def user_genre_listening_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays and summed track length per genre and listener."""
    return kpis.user_genre_listening_time(_validated(spark, sf_dir))


def event_day_genre_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Genre KPIs per UTC listening day."""
    dated = kpis.with_metric_date(_validated(spark, sf_dir), kpis.event_day_basis())
    return kpis.genre_metrics(dated)


def event_day_top_songs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three most-played songs of each genre on each listening day."""
    dated = kpis.with_metric_date(_validated(spark, sf_dir), kpis.event_day_basis())
    return kpis.top_songs(dated, 3)


def event_day_top_genres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five most-played genres on each listening day."""
    dated = kpis.with_metric_date(_validated(spark, sf_dir), kpis.event_day_basis())
    return kpis.top_genres(dated, 5)


def genre_unique_listeners_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact plays and sketch-estimated distinct listeners per genre and listening day."""
    dated = kpis.with_metric_date(_validated(spark, sf_dir), kpis.event_day_basis())
    return kpis.genre_unique_listeners_approx(dated)


def daily_active_listeners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct listeners, plays and listening time per listening day."""
    return kpis.daily_active_listeners(_validated(spark, sf_dir))


def daily_active_listeners_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw-log rows and sketch-estimated distinct listeners per day: a cheap traffic gauge."""
    return kpis.daily_active_listeners_approx(read_table(spark, sf_dir, "streams"))


def genre_metrics_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Genre KPIs split by the listener's stored country."""
    return kpis.genre_metrics_by_country(_validated(spark, sf_dir))


def hourly_play_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean plays and distinct listeners per UTC hour."""
    return kpis.hourly_play_counts(_validated(spark, sf_dir))


def top_tracks_overall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten most-played tracks across genres."""
    return kpis.top_tracks_overall(_validated(spark, sf_dir), 10)


def listener_top_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each listener's most-played genre and its share of their plays."""
    return kpis.listener_top_genre(_validated(spark, sf_dir))


# Serving ------------------------------------------------------------------

def serving_items(spark: SparkSession, sf_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Typed, defaulted serving items from the pending KPI rows, one per key."""
    return serving.serving_items(read_table(spark, sf_dir, "pending_genre_metrics"), run_date)


def serving_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pending KPI rows that cannot become items, with the reason."""
    return serving.serving_rejects(read_table(spark, sf_dir, "pending_genre_metrics"))


# Jobs end to end ----------------------------------------------------------


# Incremental (one landing day) --------------------------------------------


# Trends -------------------------------------------------------------------

def genre_daily_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per genre and listening day, plays against the previous calendar day."""
    return trends.genre_daily_trend(_validated(spark, sf_dir))


def listener_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per listening day, listeners who also listened the day before or in the week before."""
    return trends.listener_retention(_validated(spark, sf_dir))


def country_top_genres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three most-played genres in each listener country."""
    return kpis.country_top_genres(_validated(spark, sf_dir))


def listened_time_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Genre KPIs per listening day from the time actually listened."""
    return kpis.listened_time_metrics(_validated(spark, sf_dir), read_table(spark, sf_dir, "play_stops"))


def trailing_listeners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct listeners per genre and overall in the 1, 7 and 28 days up to each day."""
    return audience.trailing_listeners(audience.listener_days(_validated(spark, sf_dir)).checkpoint())


def overlapping_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listeners whose plays overlap in time, with how many and the most at once."""
    listened = kpis.with_listened_time(_validated(spark, sf_dir), read_table(spark, sf_dir, "play_stops"))
    return overlaps.overlapping_plays(listened.select("user_id", "track_id", "listen_time", "listened").checkpoint())


# History ------------------------------------------------------------------

def serving_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of each serving item across loads."""
    return history.serving_history(read_table(spark, sf_dir, "serving_writes"))
