"""A hot group of copies: one play delivered as a third of all rows.

Rows are made up for the test. Deduplication must collapse the copies inside
the map tasks (partial aggregation before the shuffle), and the per-row
dispositions must give every copy back, spread over several tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cadenza.operators import quality
from cadenza.schemas import STREAMS

T0 = dt.datetime(2024, 6, 25, 10, 0, tzinfo=dt.timezone.utc)


def _hot_log(spark, copies=40_000, others=80_000):
    hot = spark.range(copies).select(
        F.lit(1).cast("bigint").alias("user_id"), F.lit("r1").alias("track_id"), F.lit(T0).alias("listen_time"),
        F.lit(2024).alias("year"), F.lit(6).alias("month"), F.lit(25).alias("day"),
        F.concat(F.lit("f"), (F.col("id") % 3).cast("string")).alias("source_file"),
        (F.lit(T0) + F.expr("INTERVAL 1 HOUR") * (F.col("id") % 3)).alias("arrived_at"))
    rest = spark.range(others).select(
        (F.col("id") % 4 + 1).cast("bigint").alias("user_id"), F.lit("r2").alias("track_id"),
        (F.lit(T0) + F.expr("INTERVAL 1 SECOND") * F.col("id")).alias("listen_time"),
        F.lit(2024).alias("year"), F.lit(6).alias("month"), F.lit(25).alias("day"),
        F.lit("f0").alias("source_file"), F.lit(T0).alias("arrived_at"))
    return hot.unionByName(rest).select(*STREAMS.names).repartition(8)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_collapses_copies_before_the_shuffle(spark):
    log = _hot_log(spark)
    deduped = quality.dedup_plays(log)
    plan = _plan(deduped)
    assert plan.index("partial_min") > plan.index("Exchange hashpartitioning(user_id")
    hot = deduped.where("track_id = 'r1'").collect()
    assert len(hot) == 1 and hot[0].source_file == "f0"
    assert deduped.count() == 1 + 80_000


def test_hot_track_and_heavy_listener_are_split_in_both_joins(spark):
    """Half of all plays are of one track, and half are by one listener."""
    songs = spark.range(400).select(F.concat(F.lit("t"), "id").alias("track_id"), F.lit("n").alias("track_name"),
                                    F.lit("rock").alias("track_genre"), F.lit(1000).cast("long").alias("duration_ms"))
    users = spark.range(400).select(F.col("id").alias("user_id"), F.lit("n").alias("user_name"),
                                    F.lit(30).cast("long").alias("user_age"), F.lit("DE").alias("user_country"),
                                    F.lit(None).cast("date").alias("created_at"))
    n = F.col("id")
    log = spark.range(400_000).select(
        F.when(n % 4 < 2, 7).otherwise(n % 400).cast("long").alias("user_id"),
        F.concat(F.lit("t"), F.when(n % 2 == 0, 7).otherwise(F.pmod(F.hash("id"), F.lit(400)))).alias("track_id"),
        (F.lit(T0) + F.expr("INTERVAL 1 SECOND") * n).alias("listen_time"),
        F.lit(2024).alias("year"), F.lit(6).alias("month"), F.lit(25).alias("day"),
        F.lit("f0").alias("source_file"), F.lit(T0).alias("arrived_at")).select(*STREAMS.names)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        from cadenza.operators import enrich, kpis
        from cadenza.plans.validate import plan_validation
        sets = plan_validation(log, users, songs)
        metrics = kpis.genre_metrics(kpis.with_metric_date(sets.validated, kpis.event_day_basis()))
        labelled = enrich.label_plays(sets.present_plays, sets.clean_songs, sets.clean_users)
        for result in (metrics, labelled.groupBy("reason").count()):
            assert result.collect()
            plan = _plan(result).split("Initial Plan")[0]
            assert plan.count("SortMergeJoin(skew=true)") == 2
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
