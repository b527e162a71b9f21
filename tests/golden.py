"""A hand-checkable fixture: users, songs and plays with ties, orphans, nulls
and duplicates. The rows are made up for the tests; an empty field is NULL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

USERS_CSV = """\
1,,30,GH,2024-01-01
1,Ana,30,GH,2024-01-01
2,Bo,25,,2024-01-02
3,Cy,0,US,2024-01-03
4,Di,,US,2024-01-04
,Ed,40,US,2024-01-05
,Flo,41,US,2024-01-06"""

SONGS_CSV = """\
r1,Alpha,rock,1000
r2,Beta,rock,2000
r3,Alpha,rock,3000
r4,Delta,rock,4000
j1,,jazz,5000
p1,Echo,pop,100
f1,Foxtrot,folk,200
b1,Golf,blues,300
s1,Hotel,soul,400
z1,India,rock,0
n1,Juliet,,1000"""

STREAMS_CSV = """\
1,r1,2024-06-25 10:00:00
1,r1,2024-06-25 10:00:00
1,r1,2024-06-25 10:05:00
2,r1,2024-06-25 10:10:00
1,r2,2024-06-25 10:15:00
2,r3,2024-06-25 10:20:00
2,r4,2024-06-25 10:25:00
1,j1,2024-06-25 10:30:00
2,j1,2024-06-24 23:59:00
1,p1,2024-06-25 10:35:00
1,f1,2024-06-25 10:40:00
1,b1,2024-06-25 10:45:00
1,s1,2024-06-25 10:50:00
3,r1,2024-06-25 10:55:00
1,z1,2024-06-25 11:00:00
4,r1,2024-06-25 11:05:00
1,n1,2024-06-25 11:10:00
9,r1,2024-06-25 11:15:00
1,,2024-06-25 11:20:00
1,r1,"""

RUN_DATE = "2024-06-25"


def _cells(text: str) -> list[list[str | None]]:
    return [[c if c != "" else None for c in line.split(",")] for line in text.splitlines()]


def _int(v):
    return None if v is None else int(v)


def _date(v):
    return None if v is None else dt.date.fromisoformat(v)


def _ts(v):
    return None if v is None else dt.datetime.fromisoformat(v).replace(tzinfo=dt.timezone.utc)


def golden_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    users = spark.createDataFrame(
        [(_int(a), b, _int(c), d, _date(e)) for a, b, c, d, e in _cells(USERS_CSV)],
        "user_id bigint, user_name string, user_age bigint, user_country string, created_at date")
    songs = spark.createDataFrame(
        [(a, b, c, _int(d)) for a, b, c, d in _cells(SONGS_CSV)],
        "track_id string, track_name string, track_genre string, duration_ms bigint")
    streams = spark.createDataFrame(
        [(_int(a), b, _ts(c)) for a, b, c in _cells(STREAMS_CSV)],
        "user_id bigint, track_id string, listen_time timestamp")
    return streams, users, songs
