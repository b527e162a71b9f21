"""Invariants at sf0.01 and property tests against brute force on small inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadenza.operators import kpis, quality
from cadenza.plans.validate import plan_validation
from cadenza.schemas import STREAMS
from cadenza.sources.tables import read_inputs


def test_rankings_are_contiguous_and_bounded(spark, sf001):
    streams, users, songs = read_inputs(spark, sf001)
    dated = kpis.with_metric_date(plan_validation(streams, users, songs).validated, kpis.event_day_basis())
    groups = (kpis.top_songs(dated).groupBy("metric_date", "track_genre")
              .agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("hi"), F.min("rank").alias("lo")))
    assert groups.where("n > 3 OR hi <> n OR lo <> 1").count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    streams, users, songs = read_inputs(spark, sf001)
    dated = kpis.with_metric_date(plan_validation(streams, users, songs).validated, kpis.event_day_basis())
    base = sorted(map(tuple, kpis.genre_metrics(dated).collect()))
    shuffled = plan_validation(streams.repartition(3), users.repartition(5), songs.repartition(2))
    again = sorted(map(tuple, kpis.genre_metrics(
        kpis.with_metric_date(shuffled.validated, kpis.event_day_basis())).collect()))
    assert base == again


BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
play_rows = st.lists(st.tuples(
    st.one_of(st.none(), st.integers(1, 3)),
    st.one_of(st.none(), st.sampled_from(["a", "b", "B"])),
    st.one_of(st.none(), st.integers(0, 2)),
    st.integers(0, 3),
    st.sampled_from(["f1", "f2", "f3"])), min_size=0, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=play_rows)
def test_play_dedup_matches_brute_force(spark, rows):
    records = [(u, t, None if m is None else BASE + dt.timedelta(minutes=m), 2026, 3, 1 + a, f,
                BASE + dt.timedelta(days=a)) for u, t, m, a, f in rows]
    df = spark.createDataFrame(records, STREAMS)
    got = sorted(map(tuple, quality.dedup_plays(df).collect()), key=repr)
    best: dict = {}
    for r in records:
        order = (r[7], r[6], r[3], r[4], r[5])
        key = r[:3]
        if key not in best or order < best[key][0]:
            best[key] = (order, r)
    expected = [r for _, r in best.values()]
    assert _comparable(got) == _comparable(expected)


def _comparable(rows):
    """Rows with datetimes as epoch seconds (Spark returns naive local times)."""
    return sorted((tuple(v.timestamp() if isinstance(v, dt.datetime) else v for v in row) for row in rows),
                  key=repr)


file_rows = st.lists(st.tuples(
    st.sampled_from([1, 2, 3, 4, 9, None]),
    st.sampled_from(["r1", "j1", "z1", "n1", "p1", None]),
    st.one_of(st.none(), st.integers(0, 2)),
    st.integers(0, 2)), min_size=0, max_size=30)
