"""Declared schemas, keys and row rules of the inputs and outputs.

Input tables may carry extra columns; they pass through. The rules say which
columns must exist, which must be non-null, how duplicates are resolved and
which range rule applies after the enrichment join.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_age", T.LongType()),
    T.StructField("user_country", T.StringType()),
    T.StructField("created_at", T.DateType()),
])

SONGS = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("track_genre", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
])

STREAMS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("listen_time", T.TimestampType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

# Columns of a landed CSV play file, in header order.
LANDING_CSV = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("listen_time", T.TimestampType()),
])

LANDING_PARTITIONS = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

PENDING_METRICS = T.StructType([
    T.StructField("metric_date", T.DateType()),
    T.StructField("track_genre", T.StringType()),
    T.StructField("listen_count", T.LongType()),
    T.StructField("unique_listeners", T.LongType()),
    T.StructField("total_listening_time_ms", T.LongType()),
    T.StructField("avg_listening_time_per_user_ms", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])

# Columns stored in a KPI part file: the KPI date is its folder, not a column.
PENDING_PART_FILE = T.StructType([f for f in PENDING_METRICS.fields if f.name != "metric_date"])

SERVING_DECIMAL = T.DecimalType(38, 18)

SERVED_METRICS = T.StructType([
    T.StructField("metric_date", T.StringType()),
    T.StructField("track_genre", T.StringType()),
    T.StructField("listen_count", T.LongType()),
    T.StructField("unique_listeners", T.LongType()),
    T.StructField("total_listening_time_ms", T.LongType()),
    T.StructField("avg_listening_time_per_user_ms", SERVING_DECIMAL),
    T.StructField("loaded_at", T.TimestampType()),
])

JOB_STATUS = T.StructType([
    T.StructField("job_name", T.StringType()),
    T.StructField("run_date", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

# The audit table written by the jobs: the status log plus a row count.
AUDIT = T.StructType(JOB_STATUS.fields + [T.StructField("row_count", T.LongType())])

# One record per batch of streaming ingest.
BATCH_AUDIT = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_files", T.ArrayType(T.StringType())),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("new_plays", T.LongType()),
    T.StructField("repeats", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

# What each delivered file brought to its batch.
FILE_AUDIT = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("new_plays", T.LongType()),
    T.StructField("repeats", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

GENRE_METRICS = T.StructType([
    T.StructField("metric_date", T.DateType()),
    T.StructField("track_genre", T.StringType()),
    T.StructField("listen_count", T.LongType()),
    T.StructField("unique_listeners", T.LongType()),
    T.StructField("total_listening_time_ms", T.LongType()),
    T.StructField("avg_listening_time_per_user_ms", T.DoubleType()),
])

TOP_SONGS = T.StructType([
    T.StructField("metric_date", T.DateType()),
    T.StructField("track_genre", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("song_plays", T.LongType()),
    T.StructField("rank", T.IntegerType()),
])

TOP_GENRES = T.StructType([
    T.StructField("metric_date", T.DateType()),
    T.StructField("track_genre", T.StringType()),
    T.StructField("total_genre_listens", T.LongType()),
    T.StructField("rank", T.IntegerType()),
])

RANKINGS = T.StructType([
    T.StructField("ranking", T.StringType()),
    T.StructField("metric_date", T.DateType()),
    T.StructField("track_genre", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("plays", T.LongType()),
])

# The served rankings: dates are text, as in the other serving table.
SERVED_RANKINGS = T.StructType([T.StructField("metric_date", T.StringType()) if f.name == "metric_date" else f
                                for f in RANKINGS.fields])

# Validation rules. Required columns must exist; mandatory ones must be non-null.
USER_KEY = ("user_id",)
USER_REQUIRED = ("user_id", "user_name", "user_age", "user_country", "created_at")
USER_MANDATORY = ("user_id", "user_name", "user_age")
USER_ORDER = ("user_name", "user_age", "user_country", "created_at")

SONG_KEY = ("track_id",)
SONG_REQUIRED = ("track_id", "track_name", "track_genre", "duration_ms")
SONG_MANDATORY = ("track_id", "track_genre", "duration_ms")
SONG_ORDER = ("track_name", "track_genre", "duration_ms")

PLAY_KEY = ("user_id", "track_id", "listen_time")
PLAY_REQUIRED = ("user_id", "track_id", "listen_time")
PLAY_ORDER = ("arrived_at", "source_file", "year", "month", "day")

# Columns the KPI job needs from the validated plays.
KPI_REQUIRED = ("track_genre", "track_id", "track_name", "user_id", "duration_ms")

PLAY_COLUMNS = tuple(f.name for f in STREAMS.fields)
VALIDATED_COLUMNS = PLAY_COLUMNS + ("track_name", "track_genre", "duration_ms",
                                    "user_name", "user_age", "user_country", "created_at")

# Play outcomes in validation, in the order they are checked.
REASONS = ("duplicate", "null_field", "no_song", "no_user", "non_positive", "valid")

DEFAULT_RUN_DATE = "2026-04-20"
