"""The golden fixture's expected outcomes, checked by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadenza.operators import kpis
from cadenza.plans.validate import plan_validation
from tests.golden import RUN_DATE, golden_tables


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


@pytest.fixture(scope="module")
def sets(tables):
    streams, users, songs = tables
    return plan_validation(streams, users, songs)


def test_incomplete_twin_loses(sets):
    ana = sets.clean_users.where("user_id = 1").collect()
    assert [r.user_name for r in ana] == ["Ana"]


def test_run_date_genre_metrics(sets):
    dated = kpis.with_metric_date(sets.validated, kpis.run_date_basis(RUN_DATE))
    got = {r.track_genre: (r.listen_count, r.unique_listeners, r.total_listening_time_ms,
                           r.avg_listening_time_per_user_ms, r.metric_date)
           for r in kpis.genre_metrics(dated).collect()}
    day = dt.date(2024, 6, 25)
    assert got == {
        "rock": (6, 2, 12000, 6000.0, day), "jazz": (2, 2, 10000, 5000.0, day),
        "blues": (1, 1, 300, 300.0, day), "folk": (1, 1, 200, 200.0, day),
        "pop": (1, 1, 100, 100.0, day), "soul": (1, 1, 400, 400.0, day)}


def test_rankings_break_ties(sets):
    dated = kpis.with_metric_date(sets.validated, kpis.run_date_basis(RUN_DATE))
    genres = [(r.rank, r.track_genre) for r in kpis.top_genres(dated).orderBy("rank").collect()]
    assert genres == [(1, "rock"), (2, "jazz"), (3, "blues"), (4, "folk"), (5, "pop")]
    rock = [(r.rank, r.track_name, r.song_plays) for r in
            kpis.top_songs(dated).where("track_genre = 'rock'").orderBy("rank").collect()]
    assert rock == [(1, "Alpha", 3), (2, "Beta", 1), (3, "Alpha", 1)]
    jazz = [(r.track_name, r.song_plays) for r in kpis.top_songs(dated).where("track_genre = 'jazz'").collect()]
    assert jazz == [(None, 2)]


def test_event_day_basis_splits_jazz(sets):
    dated = kpis.with_metric_date(sets.validated, kpis.event_day_basis())
    jazz = sorted((r.metric_date, r.listen_count, r.unique_listeners, r.total_listening_time_ms,
                   r.avg_listening_time_per_user_ms)
                  for r in kpis.genre_metrics(dated).where(F.col("track_genre") == "jazz").collect())
    assert jazz == [(dt.date(2024, 6, 24), 1, 1, 5000, 5000.0), (dt.date(2024, 6, 25), 1, 1, 5000, 5000.0)]


def test_orphans_name_the_missing_side(sets):
    from cadenza.operators.enrich import orphan_plays
    got = sorted((r.user_id, r.track_id, r.missing) for r in
                 orphan_plays(sets.present_plays, sets.clean_songs, sets.clean_users).collect())
    assert got == [(1, "n1", "song"), (4, "r1", "user"), (9, "r1", "user")]
