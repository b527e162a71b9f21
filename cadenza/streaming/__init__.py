"""Structured Streaming jobs: ingest and validate landing files, refresh the
KPIs of touched listening days, and bounded-state deduplication."""

from cadenza.streaming.dedup import DedupLayout, dedup_batch, read_deduped, start_dedup
from cadenza.streaming.ingest import play_file_stream, process_batch, refresh_days, start_ingest

__all__ = [
    "DedupLayout", "dedup_batch", "play_file_stream", "process_batch", "read_deduped",
    "refresh_days", "start_dedup", "start_ingest",
]
