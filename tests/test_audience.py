"""Trailing audiences and overlapping plays, checked by hand. All plays are made up."""

from __future__ import annotations

import datetime as dt

from cadenza.operators.audience import trailing_listeners
from cadenza.operators.overlaps import overlapping_plays

MIDNIGHT = dt.datetime(2026, 3, 11, tzinfo=dt.timezone.utc)


def test_trailing_windows(spark):
    first = dt.date(2026, 3, 1)
    plays = [(0, "rock", 1), (0, "jazz", 1), (0, "rock", 1), (2, "rock", 2), (3, "rock", 1), (9, "rock", 1)]
    days = spark.createDataFrame([(first + dt.timedelta(d), g, u) for d, g, u in plays], "event_date date, track_genre string, user_id long")
    got = {((r.metric_date - first).days, r.track_genre): tuple(r)[2:] for r in trailing_listeners(days, (1, 3)).collect()}
    assert got == {
        (0, "rock"): (1, 1), (1, "rock"): (0, 1), (2, "rock"): (1, 2), (3, "rock"): (1, 2), (4, "rock"): (0, 2), (5, "rock"): (0, 1),
        (9, "rock"): (1, 1), (0, "jazz"): (1, 1), (1, "jazz"): (0, 1), (2, "jazz"): (0, 1),
        (0, None): (1, 1), (1, None): (0, 1), (2, None): (1, 2), (3, None): (1, 2), (4, None): (0, 2), (5, None): (0, 1), (9, None): (1, 1)}


def test_overlaps_across_midnight_and_touching_plays(spark):
    def row(user, track, seconds, length):
        return (user, track, MIDNIGHT + dt.timedelta(seconds=seconds), length * 1000)

    rows = [row(1, "long", -100, 90_000), row(1, "a", 200, 10), row(1, "b", 205, 10), row(1, "c", 86_500, 5), row(1, "none", 206, 0),
            row(2, "a", 0, 60), row(2, "b", 60, 60),  # one starts as the other ends
            row(3, "a", 0, 60), row(3, "b", 0, 60), row(3, "c", 1000, 1)]
    got = sorted(tuple(r)[:4] + (r.peak_at.astimezone(dt.timezone.utc),) for r in overlapping_plays(
        spark.createDataFrame(rows, "user_id long, track_id string, listen_time timestamp, listened long")).collect())
    assert got == [(1, 5, 4, 3, MIDNIGHT + dt.timedelta(seconds=205)), (3, 3, 2, 2, MIDNIGHT)]
