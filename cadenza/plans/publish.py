"""The load job: genre KPI rows into the keyed serving table.

Rows that cannot become items (null or empty genre, NaN average) are counted
per date and skipped. The load status per date is SUCCESS without failures,
PARTIAL_SUCCESS with some and FAILED when nothing of the date could load; it
is written to the audit only after the items are in the table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cadenza.functions import date_text
from cadenza.operators import serving
from cadenza.sinks.audit import SUCCESS_NO_DATA, StageOutcome, append_statuses, record_failure, run_stage
from cadenza.sinks.partitioned import replace_partition
from cadenza.sinks.serving import upsert_items


class LoadCountMismatch(RuntimeError):
    """The table received a different number of items than were planned."""


def publish_kpis_job(spark: SparkSession, pending: DataFrame, serving_root: str, staging_root: str,
                     run_date: str | dt.date, audit_root: str | None = None,
                     loaded_at: dt.datetime | None = None) -> list[StageOutcome]:
    """Upsert pending KPI rows and return one outcome per KPI date.

    No pending rows: one ``SUCCESS_NO_DATA`` outcome and no change.
    """
    run_date = str(run_date)
    try:
        outcomes = _load_pending(pending, serving_root, staging_root, run_date, loaded_at)
    except Exception as error:
        if audit_root:
            record_failure(spark, audit_root, "publish_kpis", run_date, error)
        raise
    if audit_root:
        append_statuses(spark, audit_root, outcomes)
    return outcomes


def load_outcomes(planned: DataFrame) -> list[StageOutcome]:
    """One audit row per KPI date from ``serving.load_outcomes``."""
    return [StageOutcome("publish_kpis", r["metric_date"], r["status"], r["loaded_items"],
                         f"{r['loaded_items']} items loaded, {r['failed_rows']} rows failed")
            for r in sorted(planned.collect(), key=lambda r: r["metric_date"])]


def _load_pending(pending: DataFrame, serving_root: str, staging_root: str, run_date: str,
                  loaded_at: dt.datetime | None) -> list[StageOutcome]:
    if pending.isEmpty():
        return [StageOutcome("publish_kpis", run_date, SUCCESS_NO_DATA, 0, "no pending KPI rows")]
    outcomes = load_outcomes(serving.load_outcomes(pending, run_date))
    loaded = upsert_items(serving.serving_items(pending, run_date), serving_root, staging_root, loaded_at)
    expected = sum(o.row_count for o in outcomes)
    if loaded != expected:
        raise LoadCountMismatch(f"planned {expected} items, table received {loaded}")
    return outcomes


def publish_metrics(metrics: DataFrame, serving_root: str, staging_root: str,
                    run_date: str | dt.date, loaded_at: dt.datetime | None = None,
                    whole_dates: Iterable[dt.date] = ()) -> StageOutcome:
    """Upsert computed genre KPIs (date-typed) and return one outcome for the run.

    A row with a null or empty genre is a failed row. ``metrics`` holds all there is of
    ``whole_dates``, so their other items are removed. It is planned twice and should
    be a stored table.
    """
    items, bad = serving.metrics_to_items(metrics)
    failed = bad.count()
    loaded = upsert_items(items, serving_root, staging_root, loaded_at, whole_dates)
    return StageOutcome("publish_kpis", str(run_date), serving.status_of(loaded, failed), loaded,
                        f"{loaded} items loaded, {failed} rows failed")


def publish_rankings_job(rankings: DataFrame, serving_root: str, run_date: str | dt.date, audit_root: str) -> StageOutcome:
    """Load the rankings of ``run_date`` into their serving table and audit the load.

    The load replaces all items of its date, so no rank of an earlier load stays;
    other dates are untouched. A row with a null or empty genre is a failed row and
    leaves the other ranks as they are. An empty track name is served as null.
    ``rankings`` has the columns of ``schemas.RANKINGS``, all of this one date.
    """
    run_date = str(run_date)

    def body() -> StageOutcome:
        bad = F.coalesce(F.col("track_genre") == "", F.lit(True))
        seen = Observation(f"rankings_{uuid.uuid4().hex[:8]}")
        # Counted after the shuffle, so that a repeated task counts nothing twice.
        rows = rankings.repartition("metric_date").observe(seen, F.count_if(bad).alias("failed"))
        items = rows.where(~bad).withColumn("track_name", F.nullif("track_name", F.lit(""))).withColumn("metric_date", date_text("metric_date"))
        loaded = replace_partition(items, serving_root, "metric_date", run_date)
        failed = int(seen.get.get("failed", 0) or 0)
        status = serving.status_of(loaded, failed) if loaded or failed else SUCCESS_NO_DATA
        return StageOutcome("publish_rankings", run_date, status, loaded, f"{loaded} items loaded, {failed} rows failed")

    return run_stage(rankings.sparkSession, audit_root, "publish_rankings", run_date, body)
