"""Validation of the raw inputs: column checks, deduplication, null split.

Deduplication is an aggregation, not a window: each key keeps the least row
under a struct ordering, computed with ``min(struct(...))``. Spark plans it
with a partial (map-side) aggregate before the shuffle, so a key with a very
large number of copies, or the single group formed by null keys, is reduced
inside every map task instead of being shipped whole to one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions import all_present, any_missing, nulls_last_fields
from cadenza.schemas import (
    PLAY_KEY,
    PLAY_ORDER,
    PLAY_REQUIRED,
    SONG_KEY,
    SONG_MANDATORY,
    SONG_ORDER,
    SONG_REQUIRED,
    USER_KEY,
    USER_MANDATORY,
    USER_ORDER,
    USER_REQUIRED,
)


class MissingColumnsError(ValueError):
    """An input lacks columns the job requires."""


def require_columns(df: DataFrame, required: Sequence[str], name: str) -> DataFrame:
    """Fail naming every required column the table lacks; names are case-sensitive.

    Only the analyzed schema is inspected, so no Spark job runs.
    """
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumnsError(f"{name} missing columns: {', '.join(missing)}")
    return df


def dedup_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                 prefer: Sequence[str] = (), copies_column: str | None = None,
                 join_side: bool = False) -> DataFrame:
    """One row per key (null keys form groups too), keeping the least row.

    Rows where every ``prefer`` column is present win over rows where one is
    missing; then the least by ``order`` ascending, nulls last, wins. The
    remaining columns settle ties, and ordering columns the table does not have
    are skipped. Column order is unchanged; ``copies_column`` adds the key's row
    count.

    ``join_side`` is for a table that a larger one joins by this key. The key is
    then read from the kept row, so the join shuffles the result instead of
    reusing the aggregate's partitions. Adaptive execution splits a hot key of the
    larger table only where such a shuffle feeds the join.
    """
    order = [c for c in order if c in df.columns]
    fields = order + [c for c in df.columns if c not in order and (join_side or c not in key)]
    incomplete = [any_missing(df, prefer).alias("_incomplete")] if prefer else []
    aggs = [F.min(F.struct(*incomplete, *nulls_last_fields(fields))).alias("_best")]
    if copies_column:
        aggs.append(F.count(F.lit(1)).alias(copies_column))
    kept = df.groupBy(*key).agg(*aggs)
    columns = [F.col(f"_best._v{fields.index(c)}").alias(c) if c in fields else F.col(c) for c in df.columns]
    if copies_column:
        columns.append(F.col(copies_column))
    return kept.select(*columns)


def dedup_users(users: DataFrame) -> DataFrame:
    """One user per ``user_id``, preferring rows with a name and an age."""
    return dedup_by_key(users, USER_KEY, USER_ORDER, prefer=USER_MANDATORY[1:], join_side=True)


def dedup_songs(songs: DataFrame) -> DataFrame:
    """One song per ``track_id``, preferring rows with a genre and a duration."""
    return dedup_by_key(songs, SONG_KEY, SONG_ORDER, prefer=SONG_MANDATORY[1:], join_side=True)


def dedup_plays(streams: DataFrame) -> DataFrame:
    """One play per ``(user_id, track_id, listen_time)``: its earliest-arriving copy."""
    return dedup_by_key(streams, PLAY_KEY, PLAY_ORDER)


def split_missing(df: DataFrame, mandatory: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: one predicate and its negation, so every row lands in one.

    A NaN in a floating-point column counts as missing. Empty strings pass.
    """
    bad = any_missing(df, mandatory)
    return df.where(~bad), df.where(bad)


def clean_users(users: DataFrame) -> DataFrame:
    require_columns(users, USER_REQUIRED, "users")
    return split_missing(dedup_users(users), USER_MANDATORY)[0]


def clean_songs(songs: DataFrame) -> DataFrame:
    require_columns(songs, SONG_REQUIRED, "songs")
    return split_missing(dedup_songs(songs), SONG_MANDATORY)[0]


def present_plays(streams: DataFrame) -> DataFrame:
    """Deduplicated plays with user, track and listen time all present."""
    require_columns(streams, PLAY_REQUIRED, "streams")
    return dedup_plays(streams).where(all_present(streams, PLAY_REQUIRED))


def positive_rule() -> Column:
    """The range rule applied after enrichment: length and age both positive."""
    return (F.col("duration_ms") > 0) & (F.col("user_age") > 0)


def dimension_outcomes(df: DataFrame, key: Sequence[str], order: Sequence[str],
                       mandatory: Sequence[str], table_name: str) -> DataFrame:
    """Row counts of one dimension by outcome: kept, null_field or duplicate.

    Computed from counts rather than by labelling rows: every row that is not
    the survivor of its key is a duplicate, so duplicates = rows - keys.
    """
    survivors = dedup_by_key(df, key, order, prefer=[c for c in mandatory if c not in key],
                             copies_column="_copies")
    counted = survivors.agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(any_missing(survivors, mandatory)).alias("null_field"),
        F.sum("_copies").alias("rows"))
    return counted.select(
        F.lit(table_name).alias("table_name"),
        F.explode(F.array(
            F.struct(F.lit("kept").alias("reason"), (F.col("keys") - F.col("null_field")).alias("rows")),
            F.struct(F.lit("null_field").alias("reason"), F.col("null_field").alias("rows")),
            F.struct(F.lit("duplicate").alias("reason"), (F.col("rows") - F.col("keys")).alias("rows")),
        )).alias("o")).select("table_name", "o.reason", F.col("o.rows").cast("bigint").alias("rows")) \
        .where(F.col("rows") > 0)
