"""Sources: Parquet and catalog tables, the CSV landing zone, partitioned tables."""

from cadenza.sources.landing import read_landing_csv, stream_landing_csv
from cadenza.sources.partitions import (
    latest_partition_date,
    read_partition,
    read_partitioned,
    read_tolerant,
    scan_latest_partition,
)
from cadenza.sources.tables import read_inputs, read_table, scan_catalog_table

__all__ = [
    "latest_partition_date", "read_inputs", "read_landing_csv", "read_partition",
    "read_partitioned", "read_table", "read_tolerant", "scan_catalog_table",
    "scan_latest_partition", "stream_landing_csv",
]
