"""Command-line entry: run one scheduled day, or one of its stages.

    python -m cadenza.cli daily --inputs /data/music --root /warehouse/music \
        --execution-timestamp 2026-04-20T01:00:00+00:00

The run date is the date part (first ten characters) of the execution
timestamp, as the scheduler passes it in UTC. ``--inputs`` is a folder with
``streams``, ``users`` and ``songs`` Parquet tables.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import functions as F

from cadenza.functions import run_date_from_timestamp
from cadenza.plans.daily import RunLayout, daily_run, kpis_stage, validate_stage
from cadenza.plans.publish import publish_kpis_job
from cadenza.session import build_session
from cadenza.sources.tables import read_inputs, read_table


def run_date_of(spark, timestamp: str) -> str:
    return str(spark.range(1).select(run_date_from_timestamp(F.lit(timestamp))).first()[0])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cadenza")
    parser.add_argument("stage", choices=["daily", "validate", "kpis", "publish"])
    parser.add_argument("--inputs", required=True)
    parser.add_argument("--root", required=True)
    parser.add_argument("--execution-timestamp", required=True)
    args = parser.parse_args(argv)
    spark = build_session()
    run_date = run_date_of(spark, args.execution_timestamp)
    layout = RunLayout(args.root)
    if args.stage == "daily":
        streams, users, songs = read_inputs(spark, args.inputs)
        result = [o.__dict__ for o in daily_run(spark, streams, users, songs, layout, run_date)]
    elif args.stage == "validate":
        streams, users, songs = read_inputs(spark, args.inputs)
        result = validate_stage(spark, streams, users, songs, layout, run_date).counts
    elif args.stage == "kpis":
        result = kpis_stage(spark, layout, run_date).__dict__
    else:
        pending = read_table(spark, args.inputs, "pending_genre_metrics")
        result = [o.__dict__ for o in publish_kpis_job(spark, pending, layout.serving, layout.staging,
                                                       run_date, layout.audit)]
    print(json.dumps(result, default=str))


if __name__ == "__main__":
    main()
