"""Sources: the CSV landing zone and tolerant Parquet reads."""

from __future__ import annotations

import os

import pytest

from cadenza.schemas import PENDING_PART_FILE
from cadenza.sources.landing import read_landing_csv
from cadenza.sources.partitions import read_tolerant


def _land(root, day_folder, name, text):
    folder = os.path.join(root, day_folder)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as handle:
        handle.write(text)


def test_landing_csv_reads_folders_and_nulls_bad_fields(spark, scratch):
    # Play lines made up for the test; the second file has fields that do not parse.
    _land(scratch, "year=2026/month=3/day=1", "stream_data_20260301_batch1_a.csv",
          "user_id,track_id,listen_time\n1,T1,2026-03-01 10:00:00\n1,T1,2026-03-01 10:00:00\n")
    _land(scratch, "year=2026/month=3/day=2", "stream_data_20260302_batch1_b.csv",
          "user_id,track_id,listen_time\nabc,T2,2026-03-02 11:00:00\n2,,not a time\n")
    _land(scratch, "year=2026/month=3/day=2", "notes.csv", "user_id,track_id,listen_time\n9,T9,2026-03-02 11:00:00\n")
    rows = sorted(read_landing_csv(spark, scratch).collect(), key=lambda r: (r.source_file, str(r.user_id)))
    assert len(rows) == 4
    assert [(r.year, r.month, r.day) for r in rows][:2] == [(2026, 3, 1), (2026, 3, 1)]
    bad = [r for r in rows if r.source_file.endswith("_b.csv")]
    got = sorted(((r.user_id, r.track_id, r.listen_time is None) for r in bad), key=repr)
    assert got == sorted([(2, None, True), (None, "T2", False)], key=repr)
    one_day = read_landing_csv(spark, scratch, "2026-03-01").collect()
    assert {r.source_file for r in one_day} == {"stream_data_20260301_batch1_a.csv"}


def test_landing_csv_rejects_reordered_header(spark, scratch):
    _land(scratch, "year=2026/month=3/day=1", "stream_data_x.csv",
          "track_id,user_id,listen_time\nT1,1,2026-03-01 10:00:00\n")
    with pytest.raises(Exception):
        read_landing_csv(spark, scratch).collect()


def test_tolerant_read_reports_unreadable_files(spark, scratch):
    data_schema = PENDING_PART_FILE
    folder = os.path.join(scratch, "metric_date=2026-03-01")
    spark.createDataFrame([("rock", 1, 1, 1, 1.0, "a")], data_schema).coalesce(1).write.parquet(folder)
    # Made up for the test: a file with a Parquet name that is not Parquet.
    with open(os.path.join(folder, "part-99999-corrupt.snappy.parquet"), "wb") as handle:
        handle.write(b"not parquet at all" * 4)
    rows, files = read_tolerant(spark, folder, data_schema)
    assert rows.count() == 1
    report = {r.part_file: r.gave_rows for r in files.collect()}
    assert report["part-99999-corrupt.snappy.parquet"] is False
    assert sum(report.values()) == 1


def test_lines_that_do_not_parse_are_kept_apart(spark, scratch):
    """Landed lines made up for the test, good and bad."""
    from cadenza.sources.landing import read_landing_lines
    folder = f"{scratch}/landing/year=2026/month=3/day=5"
    os.makedirs(folder)
    lines = ["1,r1,2026-03-05 10:00:00", "1,r1", "x,r1,2026-03-05 10:00:00", "2,r1,2026-02-30 10:00:00", "x,r1,never", "x,r1,never",
             '3,"a,""b""",2026-03-05 10:00:00', '4,"a,b",soon', ",r1,2026-03-05 10:00:00", "5,r1,2026-03-05 10:00:00,more", ",,"]
    with open(f"{folder}/stream_data_1.csv", "w") as file:
        file.write("\n".join(["user_id,track_id,listen_time", *lines]) + "\n")
    plays, bad = read_landing_lines(spark, f"{scratch}/landing", "2026-03-05")
    assert plays.select("user_id").count() == plays.count() == 4
    assert {(r.user_id, r.track_id) for r in plays.collect()} == {(1, "r1"), (3, 'a,"b"'), (None, "r1"), (None, None)}
    assert sorted((r.line, r.reason) for r in bad.collect()) == sorted([
        ("1,r1", "field_count"), ("x,r1,2026-03-05 10:00:00", "user_id"), ("2,r1,2026-02-30 10:00:00", "listen_time"),
        ("x,r1,never", "user_id"), ("x,r1,never", "user_id"), ('4,"a,b",soon', "listen_time"), ("5,r1,2026-03-05 10:00:00,more", "field_count")])
    assert {(str(r.landing_date), r.source_file) for r in bad.collect()} == {("2026-03-05", "stream_data_1.csv")}


def test_catalog_tables_by_name(spark, scratch):
    from cadenza.operators.quality import MissingColumnsError
    from cadenza.schemas import STREAMS
    from cadenza.sources.tables import MissingTableError, register_new_partitions, register_table, scan_catalog_table
    plays = spark.sql("SELECT 1L user_id, 'a' track_id, timestamp'2026-03-05 10:00:00' listen_time, 2026 year, 3 month, day, 'f' source_file, "
                      "timestamp'2026-03-05 11:00:00' arrived_at FROM VALUES (5), (6) AS t(day)")
    name = "plays_by_name"
    with pytest.raises(MissingTableError, match=name):
        scan_catalog_table(spark, name)
    for day, known in ((5, 1), (6, 2)):
        plays.where(f"day = {day}").write.mode("append").partitionBy("year", "month", "day").parquet(f"{scratch}/plays")
        register_table(spark, name, f"{scratch}/plays", STREAMS, ("year", "month", "day"))
        for _ in range(2):
            register_new_partitions(spark, name)
            assert scan_catalog_table(spark, name, ("user_id",)).count() == known
    with pytest.raises(MissingColumnsError, match="genre"):
        scan_catalog_table(spark, name, ("user_id", "genre"))
    spark.sql(f"DROP TABLE {name}")
