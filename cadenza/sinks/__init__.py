"""Sinks: date-partition replacement, keyed upsert, archive and run audit."""
from cadenza.sinks.audit import StageOutcome, append_status, read_audit, run_stage
from cadenza.sinks.partitioned import replace_partition, replace_partitions, write_partitions

__all__ = [
    "StageOutcome", "append_status", "read_audit",
    "replace_partition", "replace_partitions", "run_stage",
    "write_partitions",
]
