"""Jobs and sinks: reruns, quarantine clearing, upserts, archive, audit, loads."""

from __future__ import annotations

import datetime as dt

import pytest

from cadenza.operators.quality import MissingColumnsError
from cadenza.plans import queries
from cadenza.plans.validate import output_paths, validate_and_enrich_job
from cadenza.schemas import SERVED_METRICS
from cadenza.sinks.audit import read_audit
from cadenza.sources import fs
from cadenza.sources.partitions import latest_partition_date, read_partitioned
from tests.golden import golden_tables


def _counts(spark, path, column):
    if not fs.exists(spark, path):
        return {}
    return {str(r[0]): r[1] for r in read_partitioned(spark, path).groupBy(column).count().collect()}


def test_rerun_replaces_only_its_date(spark, scratch):
    streams, users, songs = golden_tables(spark)
    for day in ("2024-06-24", "2024-06-25", "2024-06-25"):
        validate_and_enrich_job(streams, users, songs, scratch, day)
    paths = output_paths(scratch)
    assert _counts(spark, paths["validated"], "processed_date") == {"2024-06-24": 12, "2024-06-25": 12}
    assert _counts(spark, paths["bad_users"], "processed_date") == {"2024-06-24": 2, "2024-06-25": 2}


def test_rerun_without_rejects_clears_quarantine(spark, scratch):
    streams, users, songs = golden_tables(spark)
    validate_and_enrich_job(streams, users, songs, scratch, "2024-06-25")
    clean_plays = streams.where("user_id IS NOT NULL AND track_id IS NOT NULL AND listen_time IS NOT NULL")
    validate_and_enrich_job(clean_plays, users, songs, scratch, "2024-06-25")
    assert not fs.exists(spark, fs.partition_path(output_paths(scratch)["bad_streams"],
                                                  "processed_date", "2024-06-25"))
    assert _counts(spark, output_paths(scratch)["bad_users"], "processed_date") == {"2024-06-25": 2}


def test_missing_column_fails_naming_it(spark, scratch):
    streams, users, songs = golden_tables(spark)
    with pytest.raises(MissingColumnsError, match="users missing columns: user_country"):
        validate_and_enrich_job(streams, users.drop("user_country"), songs, scratch, "2024-06-25")
    assert not fs.exists(spark, output_paths(scratch)["validated"])


def test_latest_partition_requires_one(spark, scratch):
    with pytest.raises(FileNotFoundError):
        latest_partition_date(spark, f"{scratch}/nothing")
    spark.createDataFrame([(1, "2026-03-09"), (2, "2026-03-10")], "x int, processed_date string") \
        .write.partitionBy("processed_date").parquet(f"{scratch}/v")
    assert latest_partition_date(spark, f"{scratch}/v") == dt.date(2026, 3, 10)


def _served(spark, rows):
    return spark.createDataFrame(rows, SERVED_METRICS)


def test_partition_removal_refuses_foreign_files(spark, scratch):
    spark.createDataFrame([(1, "2026-03-01")], "x int, d string").write.partitionBy("d").parquet(f"{scratch}/t")
    # A file made up for the test, standing in for data some other tool put there.
    with open(f"{scratch}/t/d=2026-03-01/notes.txt", "w") as handle:
        handle.write("kept\n")
    with pytest.raises(fs.ForeignContentError):
        fs.delete_partition(spark, f"{scratch}/t", "d", "2026-03-01")
    assert fs.exists(spark, f"{scratch}/t/d=2026-03-01/notes.txt")


def test_rankings_load_replaces_its_date_only(spark, scratch):
    """Rankings made up for the test: an empty genre fails, an empty name is served as null."""
    from cadenza.plans.publish import publish_rankings_job
    from cadenza.schemas import RANKINGS, SERVED_RANKINGS
    from cadenza.sinks.audit import read_audit
    from cadenza.sources.partitions import read_partitioned

    def load(day, rows):
        table = spark.createDataFrame([(ranking, dt.date.fromisoformat(day), *rest) for ranking, *rest in rows], RANKINGS)
        return publish_rankings_job(table, f"{scratch}/serving", day, f"{scratch}/audit")

    def served():
        return sorted(map(tuple, read_partitioned(spark, f"{scratch}/serving", SERVED_RANKINGS).select(*SERVED_RANKINGS.names).collect()))

    first = [("top_songs", "rock", 1, "A", 5), ("top_songs", "rock", 2, "B", 4)]
    assert load("2026-04-19", first).status == "SUCCESS"
    load("2026-04-20", first)
    outcome = load("2026-04-20", [("top_songs", "pop", 1, "", 9), ("top_songs", "", 1, "C", 9), ("top_genres", "pop", 1, None, 9)])
    assert (outcome.status, outcome.row_count) == ("PARTIAL_SUCCESS", 2)
    assert served() == [("top_genres", "2026-04-20", "pop", 1, None, 9), ("top_songs", "2026-04-19", "rock", 1, "A", 5),
                        ("top_songs", "2026-04-19", "rock", 2, "B", 4), ("top_songs", "2026-04-20", "pop", 1, None, 9)]
    assert load("2026-04-20", []).status == "SUCCESS_NO_DATA"
    assert [row[1] for row in served()] == ["2026-04-19"] * 2
    assert read_audit(spark, f"{scratch}/audit").count() == 4
