"""The run audit: one row per stage run, appended to a Parquet table.

Rows have the status-log columns (job, run date, status, message, write time)
plus the stage's row count. The current status of a job and date is the last
row written for it (see ``run_status_latest``). A failure to write the audit
never hides the stage's own error.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cadenza.schemas import AUDIT

log = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
SUCCESS_NO_DATA = "SUCCESS_NO_DATA"
PARTIAL_SUCCESS = "PARTIAL_SUCCESS"
FAILED = "FAILED"


@dataclass
class StageOutcome:
    job_name: str
    run_date: str
    status: str
    row_count: int
    message: str = ""
    counts: dict[str, int] | None = None


def append_status(spark: SparkSession, audit_root: str, outcome: StageOutcome) -> None:
    append_statuses(spark, audit_root, [outcome])


def append_statuses(spark: SparkSession, audit_root: str, outcomes: list[StageOutcome]) -> None:
    """Append several outcomes in one small write."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(o.job_name, o.run_date, o.status, o.message, now, int(o.row_count)) for o in outcomes]
    if rows:
        spark.createDataFrame(rows, AUDIT).coalesce(1).write.mode("append").parquet(audit_root)


def read_audit(spark: SparkSession, audit_root: str) -> DataFrame:
    return spark.read.schema(AUDIT).parquet(audit_root)


def record_failure(spark: SparkSession, audit_root: str, job_name: str, run_date: str, error: Exception) -> None:
    """Append FAILED with the error's text; if that fails too, log it."""
    try:
        append_status(spark, audit_root, StageOutcome(job_name, run_date, FAILED, 0, str(error)))
    except Exception:
        log.exception("could not record FAILED for %s %s", job_name, run_date)


def run_stage(spark: SparkSession, audit_root: str, job_name: str, run_date: str,
              body: Callable[[], StageOutcome]) -> StageOutcome:
    """Run one stage and append its outcome; on error append FAILED and re-raise."""
    try:
        outcome = body()
    except Exception as error:
        record_failure(spark, audit_root, job_name, run_date, error)
        raise
    append_status(spark, audit_root, outcome)
    return outcome
