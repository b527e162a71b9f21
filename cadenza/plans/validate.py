"""The validation job: check, deduplicate, quarantine and enrich all raw plays.

Order of the rules: required columns, deduplication, the null split, the
enrichment joins, then the range rule. A song with zero duration therefore
never reaches the songs quarantine; its plays go to the joined quarantine.
Orphan plays (unknown or rejected song or user) do not reach the clean plays.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators import enrich as enrich_ops
from cadenza.operators import quality
from cadenza.schemas import (
    PLAY_REQUIRED,
    SONG_MANDATORY,
    SONG_REQUIRED,
    USER_MANDATORY,
    USER_REQUIRED,
)
from cadenza.session import work_root
from cadenza.sinks.partitioned import COMPRESSION, replace_partition
from cadenza.sources import fs

QUARANTINE_SETS = ("users", "songs", "streams", "joined")
# Orphan plays (unknown or rejected song or user) are kept apart with the side
# that is missing, so they can be replayed once the dimension rows arrive.
ORPHANS = "orphans"


@dataclass
class ValidationSets:
    """The lazily planned outputs of one validation run."""
    clean_users: DataFrame
    clean_songs: DataFrame
    bad_users: DataFrame
    bad_songs: DataFrame
    bad_streams: DataFrame
    present_plays: DataFrame
    enriched: DataFrame

    @property
    def validated(self) -> DataFrame:
        return self.enriched.where(quality.positive_rule())

    @property
    def bad_joined(self) -> DataFrame:
        return self.enriched.where(~quality.positive_rule())


def plan_validation(streams: DataFrame, users: DataFrame, songs: DataFrame) -> ValidationSets:
    """Plan every validation output; nothing runs until a write or an action."""
    quality.require_columns(users, USER_REQUIRED, "users")
    quality.require_columns(songs, SONG_REQUIRED, "songs")
    quality.require_columns(streams, PLAY_REQUIRED, "streams")
    good_users, bad_users = quality.split_missing(quality.dedup_users(users), USER_MANDATORY)
    good_songs, bad_songs = quality.split_missing(quality.dedup_songs(songs), SONG_MANDATORY)
    good_plays, bad_streams = quality.split_missing(quality.dedup_plays(streams), PLAY_REQUIRED)
    enriched = enrich_ops.enrich(good_plays, good_songs, good_users)
    return ValidationSets(good_users, good_songs, bad_users, bad_songs, bad_streams,
                          good_plays, enriched)


def validated_plays(streams: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Clean enriched plays, without the processed date."""
    return plan_validation(streams, users, songs).validated


def stamp(df: DataFrame, run_date: str | dt.date, column: str = "processed_date") -> DataFrame:
    return df.withColumn(column, F.lit(str(run_date)).cast("date"))


def output_paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    paths = {"validated": f"{root}/validated"}
    for name in QUARANTINE_SETS + (ORPHANS,):
        paths[f"bad_{name}"] = f"{root}/bad-records/{name}"
    return paths


def validate_and_enrich_job(streams: DataFrame, users: DataFrame, songs: DataFrame,
                            root: str, run_date: str | dt.date) -> dict[str, int]:
    """Write the clean plays, the four quarantine sets and the orphan plays
    (with the missing side) under ``run_date``.

    Every write replaces only ``run_date``; a quarantine set with no rows
    leaves no folder for that date. The plays are deduplicated, joined and
    labelled in one pass, staged by outcome on shared storage, and each output
    copies its own part. No output repeats a shuffle, none depends on the disks
    of executors, and rows are counted by the task that writes them. Returns row
    counts.
    """
    quality.require_columns(users, USER_REQUIRED, "users")
    quality.require_columns(songs, SONG_REQUIRED, "songs")
    quality.require_columns(streams, PLAY_REQUIRED, "streams")
    paths = output_paths(root)
    spark = streams.sparkSession
    good_users, bad_users = quality.split_missing(quality.dedup_users(users), USER_MANDATORY)
    good_songs, bad_songs = quality.split_missing(quality.dedup_songs(songs), SONG_MANDATORY)
    labelled = enrich_ops.label_plays(quality.dedup_plays(streams), good_songs, good_users)
    enriched_columns = [c for c in labelled.columns if c not in ("reason", "missing")]
    outputs = {
        "validated": (["valid"], enriched_columns),
        "bad_joined": (["non_positive"], enriched_columns),
        "bad_streams": (["null_field"], streams.columns),
        "bad_orphans": (["no_song", "no_user"], [*streams.columns, "missing"]),
    }
    staged = work_root(spark, "labelled-plays")
    counts = {}
    try:
        labelled.write.partitionBy("reason").parquet(staged, compression=COMPRESSION)
        stored = spark.read.schema(labelled.schema).parquet(staged)
        for name, (reasons, columns) in outputs.items():
            part = stored.where(F.col("reason").isin(reasons)).select(*columns)
            counts[name] = replace_partition(stamp(part, run_date), paths[name], "processed_date", run_date)
        for name, part in (("bad_users", bad_users), ("bad_songs", bad_songs)):
            counts[name] = replace_partition(stamp(part, run_date), paths[name], "processed_date", run_date)
    finally:
        fs.delete_tree(spark, staged)
    return counts
