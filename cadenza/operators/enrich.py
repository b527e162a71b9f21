"""Enrichment of plays with song and user attributes.

Both joins are equi-joins on a single id. No strategy is forced: adaptive
execution picks a broadcast when a dimension proves small at run time and a
sort-merge join otherwise (both dimensions grow with the data). It splits the
partitions of hot tracks and heavy listeners, for which the deduplicated
dimensions reach the joins through a shuffle of their own. Plays
reaching the inner joins are already null-free, and the labelling joins salt
the keys of plays that cannot match, so no null-key group piles up in one
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions import all_present
from cadenza.operators.quality import positive_rule


def _prefix_collisions(dim: DataFrame, taken: Sequence[str], key: str, table: str) -> DataFrame:
    """Rename dimension columns that would collide with ``taken`` to ``<table>_<col>``."""
    for name in dim.columns:
        if name != key and name in taken:
            dim = dim.withColumnRenamed(name, f"{table}_{name}")
    return dim


def enrich(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Inner-join plays to their user and their song; unmatched plays vanish.

    Users come first: most KPIs need no column of theirs, so that the shuffle between
    the joins carries the plays alone. Output: ``user_id, track_id``, the other play
    columns, the song columns, then the user columns.
    """
    songs = _prefix_collisions(songs, plays.columns, "track_id", "song")
    users = _prefix_collisions(users, [*plays.columns, *songs.columns], "user_id", "user")
    joined = plays.join(users, "user_id", "inner").join(songs, "track_id", "inner")
    play_rest = [c for c in plays.columns if c not in ("user_id", "track_id")]
    song_rest = [c for c in songs.columns if c != "track_id"]
    user_rest = [c for c in users.columns if c != "user_id"]
    return joined.select("user_id", "track_id", *play_rest, *song_rest, *user_rest)


def validated_plays(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Enriched plays that pass the range rule (length and age positive)."""
    return enrich(plays, songs, users).where(positive_rule())


def label_plays(plays: DataFrame, songs: DataFrame, users: DataFrame,
                eligible: Column | None = None) -> DataFrame:
    """Every play with its enrichment and outcome, in one pass.

    ``reason`` is ``null_field`` for a play missing a key field, null for a
    play outside ``eligible`` (when given), and otherwise the first that
    applies of ``no_song``, ``no_user``, ``non_positive`` and ``valid``;
    ``missing`` is ``song``, ``user`` or ``both`` for orphans. Song and user
    columns are null where there was no match.

    All plays flow through the same left joins, whose condition lets only
    complete, eligible plays match. The join keys of the other plays are
    replaced by a hash of the row, which cannot match (the condition is false)
    and spreads them over partitions instead of piling null keys into one.
    """
    complete = all_present(plays, ("user_id", "track_id", "listen_time"))
    lookup = complete if eligible is None else (complete & eligible)
    salt = F.xxhash64(*[F.col(c) for c in plays.columns])
    track_key = F.when(lookup, F.col("track_id")).otherwise(salt.cast("string"))
    user_key = F.when(lookup, F.col("user_id")).otherwise(salt)
    left = plays
    if eligible is not None:
        # Reports keep few columns of a play, so the keys travel in the place of all that they are made of.
        left = plays.withColumns({"_lookup": lookup, "_jk_track": track_key, "_jk_user": user_key})
        lookup, track_key, user_key = F.col("_lookup"), F.col("_jk_track"), F.col("_jk_user")
    songs = _prefix_collisions(songs, plays.columns, "track_id", "song")
    song_rest = [c for c in songs.columns if c != "track_id"]
    song_side = songs.select(F.col("track_id").alias("_s_key"), *song_rest, F.lit(True).alias("_song_hit"))
    with_song = left.join(song_side, (track_key == F.col("_s_key")) & lookup, "left")
    users = _prefix_collisions(users, with_song.columns, "user_id", "user")
    user_rest = [c for c in users.columns if c != "user_id"]
    user_side = users.select(F.col("user_id").alias("_u_key"), *user_rest, F.lit(True).alias("_user_hit"))
    joined = with_song.join(user_side, (user_key == F.col("_u_key")) & lookup, "left")
    song_hit = F.col("_song_hit").isNotNull()
    user_hit = F.col("_user_hit").isNotNull()
    reason = (F.when(~complete, "null_field")
              .when(~lookup, F.lit(None).cast("string"))
              .when(~song_hit, "no_song")
              .when(~user_hit, "no_user")
              .when(~positive_rule(), "non_positive")
              .otherwise("valid"))
    missing = (F.when(~lookup, F.lit(None).cast("string"))
               .when(~song_hit & ~user_hit, "both")
               .when(~song_hit, "song")
               .when(~user_hit, "user"))
    play_rest = [c for c in plays.columns if c not in ("user_id", "track_id")]
    return joined.select("user_id", "track_id", *play_rest, *song_rest, *user_rest,
                         reason.alias("reason"), missing.alias("missing"))


def orphan_plays(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Null-free plays whose song or user is unknown or was rejected.

    ``missing`` says which side: ``song``, ``user`` or ``both``. The lookups
    join key columns only, so just the play columns travel through the shuffles.
    """
    song_keys = songs.select("track_id").withColumn("_song_hit", F.lit(True))
    user_keys = users.select("user_id").withColumn("_user_hit", F.lit(True))
    looked_up = plays.join(song_keys, "track_id", "left").join(user_keys, "user_id", "left")
    song_hit = F.col("_song_hit").isNotNull()
    user_hit = F.col("_user_hit").isNotNull()
    missing = (F.when(~song_hit & ~user_hit, "both")
               .when(~song_hit, "song")
               .otherwise("user"))
    return (looked_up.where(~song_hit | ~user_hit)
            .select(*plays.columns, missing.alias("missing")))
