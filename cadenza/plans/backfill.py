"""Rebuild the genre KPI table for past run dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions import landing_date
from cadenza.operators.history import cumulative_genre_metrics
from cadenza.operators.quality import clean_songs, clean_users
from cadenza.plans.daily import RunLayout
from cadenza.plans.metrics import metrics_paths
from cadenza.schemas import GENRE_METRICS
from cadenza.session import checkpoint_dir
from cadenza.sinks.audit import SUCCESS, SUCCESS_NO_DATA, StageOutcome, append_statuses
from cadenza.sinks.partitioned import replace_partitions
from cadenza.sources.partitions import read_partitioned


def backfill_genre_metrics(streams: DataFrame, users: DataFrame, songs: DataFrame, layout: RunLayout) -> DataFrame:
    """Write one KPI partition per landing day of ``streams``, replacing only those dates,
    and one audit row for each; return the KPI table.

    A landing day up to which no play is valid has no partition, and its audit row says so.
    """
    spark = streams.sparkSession
    checkpoint_dir(spark)
    root = metrics_paths(layout.metrics)["daily_genre_metrics"]
    run_dates = sorted(r[0] for r in streams.select(landing_date()).distinct().collect())
    metrics = cumulative_genre_metrics(streams, run_dates, clean_songs(songs), clean_users(users))
    replace_partitions(metrics, root, "metric_date", run_dates, cluster=True)
    table = read_partitioned(spark, root, GENRE_METRICS)
    plays = dict(table.groupBy("metric_date").agg(F.sum("listen_count")).collect())
    append_statuses(spark, layout.audit, [
        StageOutcome("backfill_kpis", str(day), SUCCESS if day in plays else SUCCESS_NO_DATA, plays.get(day, 0)) for day in run_dates])
    return table.select(*GENRE_METRICS.names)
