"""Streaming: ingest equals the batch job across a restart; the watermark rule."""

from __future__ import annotations

import datetime as dt
import os
import time
from cadenza.schemas import PLAY_COLUMNS, STREAMS
from cadenza.streaming import (
    DedupLayout,
    play_file_stream,
    read_deduped,
    start_dedup,
)
from cadenza.streaming import ingest

T0 = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)


def _land_file(spark, landing, name, rows, order):
    """Write one landed play file (rows made up for the test) with a landing-order mtime."""
    staging = os.path.join(os.path.dirname(landing), "_staging", name)
    spark.createDataFrame(rows, STREAMS).coalesce(1).write.mode("overwrite").parquet(staging)
    part = next(p for p in os.listdir(staging) if p.startswith("part-"))
    os.makedirs(landing, exist_ok=True)
    target = os.path.join(landing, name)
    os.replace(os.path.join(staging, part), target)
    stamp = time.time() - 3600 + order
    os.utime(target, (stamp, stamp))


def _play(user, track, minutes, source, arrived_days=0):
    return (user, track, T0 + dt.timedelta(minutes=minutes), 2026, 3, 10 + arrived_days, source,
            T0 + dt.timedelta(days=arrived_days, hours=1))


def test_watermark_drops_late_and_repeated_plays(spark, scratch):
    landing = f"{scratch}/landing"
    layout = DedupLayout(f"{scratch}/dedup")
    # Batch 1 sets the watermark to max(listen_time) - 2 days = T0 + 1h - 2 days.
    _land_file(spark, landing, "f1.parquet", [_play(1, "a", 0, "f1"), _play(1, "a", 0, "f1"),
                                              _play(2, "a", 60, "f1")], 0)
    _land_file(spark, landing, "f2.parquet", [
        _play(1, "a", 0, "f2", 1),                     # repeat of an emitted key
        _play(3, "a", 60 - 2 * 24 * 60, "f2", 1),      # exactly at the watermark: kept
        _play(4, "a", 59 - 2 * 24 * 60, "f2", 1),      # one minute before it: late
        _play(5, None, 3 * 24 * 60, "f2", 1),          # incomplete key, still moves the watermark
    ], 1)
    _land_file(spark, landing, "f3.parquet", [_play(6, "a", 60, "f3", 2)], 2)
    start_dedup(play_file_stream(spark, landing, max_files_per_trigger=1), layout).awaitTermination()
    got = sorted((r.user_id, r.source_file) for r in read_deduped(spark, layout).select(*PLAY_COLUMNS).collect())
    assert got == [(1, "f1"), (2, "f1"), (3, "f2")]


def test_each_file_of_a_micro_batch_has_its_own_watermark(spark, scratch):
    landing = f"{scratch}/landing"
    layout = DedupLayout(f"{scratch}/dedup")
    late = 59 - 2 * 24 * 60
    _land_file(spark, landing, "f1.parquet", [_play(1, "a", 60, "f1"), _play(2, "a", late, "f1")], 0)
    _land_file(spark, landing, "f2.parquet", [_play(1, "a", 60, "f2", 1), _play(2, "a", late, "f2", 1),
                                              _play(3, "a", late, "f2", 1), _play(4, "a", late + 1, "f2", 1)], 1)
    start_dedup(play_file_stream(spark, landing), layout).awaitTermination()
    assert os.listdir(layout.marks).count("batch_id=0") == 1 and "batch_id=1" not in os.listdir(layout.marks)
    got = sorted((r.user_id, r.source_file) for r in read_deduped(spark, layout).collect())
    assert got == [(1, "f1"), (2, "f1"), (4, "f2")]


def test_micro_batches_are_limited_by_the_size_of_their_files(spark, scratch, monkeypatch):
    landing = f"{scratch}/landing"
    for i in range(4):
        _land_file(spark, landing, f"f{i}.parquet", [_play(i, "a", i, f"f{i}")], i)
    size = os.path.getsize(f"{landing}/f0.parquet")
    monkeypatch.setattr(ingest, "BATCH_BYTES", size * 5 // 2)
    layout = DedupLayout(f"{scratch}/dedup")
    start_dedup(play_file_stream(spark, landing), layout).awaitTermination()
    assert sorted(n for n in os.listdir(layout.marks) if n.startswith("batch_id")) == ["batch_id=0", "batch_id=1"]
