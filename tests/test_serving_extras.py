"""Sparse items, the executor-side batch writer, the input gate and the run date."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cadenza.cli import run_date_of
from cadenza.operators.serving import prune_empty_attributes, serving_items, serving_rejects
from cadenza.schemas import GENRE_METRICS
from cadenza.sources.landing import read_landing_csv
from cadenza.sources.partitions import gate_non_empty, read_tolerant


def _items(spark):
    return spark.createDataFrame(
        [("2026-03-01", "rock", 0, None, 5, ""), ("2026-03-01", "jazz", 3, 2, 9, "1.5")],
        "metric_date string, track_genre string, listen_count bigint, unique_listeners bigint, "
        "total_listening_time_ms bigint, note string")


def test_prune_keeps_zeros_and_drops_empty(spark):
    got = {r.track_genre: r.attributes for r in prune_empty_attributes(_items(spark)).collect()}
    assert got["rock"] == {"listen_count": "0", "total_listening_time_ms": "5"}
    assert got["jazz"]["note"] == "1.5"


class _Collector:
    """Stands in for a key-value store client; it only counts what it receives."""

    def put_batch(self, batch):
        assert 0 < len(batch) <= 1

    def close(self):
        pass


def test_gate_non_empty(spark, scratch):
    assert gate_non_empty(spark, f"{scratch}/missing", GENRE_METRICS) is False
    spark.createDataFrame([], GENRE_METRICS).write.parquet(f"{scratch}/empty")
    assert gate_non_empty(spark, f"{scratch}/empty", GENRE_METRICS) is False
    spark.createDataFrame([(dt.date(2026, 3, 1), "rock", 1, 1, 1, 1.0)], GENRE_METRICS) \
        .write.parquet(f"{scratch}/full")
    assert gate_non_empty(spark, f"{scratch}/full", GENRE_METRICS) is True


def test_run_date_is_the_timestamp_date_part(spark):
    assert run_date_of(spark, "2026-04-20T23:30:00+00:00") == "2026-04-20"


def test_command_line_validates_one_day(spark, sf0001, scratch, capsys):
    import json

    from cadenza.cli import main
    main(["validate", "--inputs", sf0001, "--root", scratch,
          "--execution-timestamp", "2026-04-20T01:00:00+00:00"])
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert counts["validated"] > 0
    assert spark.read.parquet(f"{scratch}/validated").count() == counts["validated"]


def test_averages_that_do_not_fit_are_rejected(spark):
    rows = [(dt.date(2026, 3, 1), g, 1, 1, 1, a, "f") for g, a in
            (("rock", float("inf")), ("jazz", 1e25), ("folk", 2.5), ("soul", None))]
    kpis = spark.createDataFrame(rows, "metric_date date, track_genre string, listen_count bigint, unique_listeners bigint, "
                                       "total_listening_time_ms bigint, avg_listening_time_per_user_ms double, source_file string")
    assert {r.track_genre: r.reason for r in serving_rejects(kpis).collect()} == dict.fromkeys(("rock", "jazz"), "average_out_of_range")
    served = {r.track_genre: float(r.avg_listening_time_per_user_ms) for r in serving_items(kpis, "2026-03-01").collect()}
    assert served == {"folk": 2.5, "soul": 0.0}


def test_tolerant_read_reports_partly_damaged_files(spark, scratch):
    folder = f"{scratch}/parts"
    spark.range(300_000).selectExpr("id", "uuid() AS note").coalesce(1).write.option("parquet.block.size", 1 << 20).parquet(folder)
    part = next(p for p in os.listdir(folder) if p.endswith(".parquet"))
    os.remove(f"{folder}/.{part}.crc")
    with open(f"{folder}/{part}", "r+b") as file:  # deliberately corrupted for the test
        file.seek(os.path.getsize(f"{folder}/{part}") * 2 // 3)
        file.write(b"\xff" * 4096)
    _, files = read_tolerant(spark, folder, spark.read.parquet(folder).schema)
    report = files.first()
    assert report.rows < 300_000 and not report.complete


def test_landing_day_with_leading_zeros_and_header_check(spark, scratch):
    day = f"{scratch}/landing/year=2025/month=06/day=03"
    os.makedirs(day)
    with open(f"{day}/stream_data_1.csv", "w") as file:
        file.write("user_id,track_id,listen_time\n1,t,2025-06-03 10:00:00\n")
    assert read_landing_csv(spark, f"{scratch}/landing", "2025-06-03").count() == 1
    with open(f"{day}/stream_data_2.csv", "w") as file:
        file.write("track_id,user_id,listen_time\nt,1,2025-06-03 10:00:00\n")
    with pytest.raises(Exception, match="header"):
        read_landing_csv(spark, f"{scratch}/landing", "2025-06-03").select("listen_time").collect()
