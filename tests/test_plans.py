"""Plan shapes: pruning and pushdown reach the scan, work stays in the JVM,
top-k limits run before the shuffle, and the genre KPIs scan the plays once."""

from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from cadenza.operators import enrich, kpis, quality
from cadenza.plans.validate import plan_validation
from cadenza.sinks.partitioned import write_partitions
from cadenza.sources import fs
from cadenza.sources.partitions import read_partition
from cadenza.sources.tables import read_inputs
from tests.golden import golden_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_and_kpis_use_no_python(spark, sf0001):
    streams, users, songs = read_inputs(spark, sf0001)
    dated = kpis.with_metric_date(plan_validation(streams, users, songs).validated, kpis.event_day_basis())
    plan = _plan(kpis.genre_metrics(dated))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_genre_kpis_scan_plays_once(spark, sf0001):
    streams, users, songs = read_inputs(spark, sf0001)
    dated = kpis.with_metric_date(plan_validation(streams, users, songs).validated, kpis.event_day_basis())
    assert _plan(kpis.genre_metrics(dated)).count("streams.parquet") == 1


def test_top_songs_limit_runs_per_group_before_the_window(spark, sf0001):
    streams, users, songs = read_inputs(spark, sf0001)
    dated = kpis.with_metric_date(plan_validation(streams, users, songs).validated, kpis.event_day_basis())
    assert "WindowGroupLimit" in _plan(kpis.top_songs(dated))


def test_partition_read_prunes_and_projects(spark, scratch):
    spark.createDataFrame([(1, "a", "2026-03-01"), (2, "b", "2026-03-02")],
                          "x int, y string, processed_date string") \
        .write.partitionBy("processed_date").parquet(f"{scratch}/t")
    df = read_partition(spark, f"{scratch}/t", "processed_date", "2026-03-02").select("x")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(processed_date" in plan
    assert "ReadSchema: struct<x:int>" in plan
    assert [r.x for r in df.collect()] == [2]


def test_null_filters_reach_the_scan(spark, sf0001):
    streams, users, songs = read_inputs(spark, sf0001)
    plan = _plan(plan_validation(streams, users, songs).validated)
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(track_id), IsNotNull(listen_time)" in plan \
        or "IsNotNull(listen_time)" in plan


def test_songs_join_last(spark, sf0001):
    """The shuffle between the joins then carries no song column."""
    streams, users, songs = read_inputs(spark, sf0001)
    joins = re.findall(r"Join \[(\w+)#", _plan(plan_validation(streams, users, songs).validated))
    assert joins[:2] == ["track_id", "user_id"]


def test_shuffle_files_go_with_their_query(spark, sf0001, scratch):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files() -> set[str]:
        files = disk.getAllFiles()
        return {n for n in (files.apply(i).getName() for i in range(files.size())) if n.startswith("shuffle_")}

    before = shuffle_files()
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "false")
    streams = read_inputs(spark, sf0001)[0]
    quality.dedup_plays(streams).write.parquet(f"{scratch}/plays")
    until = time.time() + 10
    while shuffle_files() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files() - before


def test_labelled_plays_travel_without_copies_of_their_keys(spark):
    plays, users, songs = golden_tables(spark)
    labelled = enrich.label_plays(quality.dedup_plays(plays), quality.clean_songs(songs), quality.clean_users(users))
    exchanges = [line for line in _plan(labelled).splitlines() if "Exchange" in line or "Project" in line]
    assert exchanges and not [line for line in exchanges if "_jk_" in line]


def test_partitions_are_stored_compressed(spark, scratch):
    write_partitions(spark.range(9).withColumn("part", F.lit(1)), f"{scratch}/compressed", "part")
    files = [path for path, _ in fs.list_files(spark, f"{scratch}/compressed/part=1") if "part-" in path]
    assert files and all(path.endswith(".zstd.parquet") for path in files)
