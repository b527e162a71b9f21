"""Column expressions: null rules, ordering keys, UTC dates, decimal text."""

from cadenza.functions.columns import (
    all_present,
    any_missing,
    date_text,
    is_missing,
    landing_date,
    nulls_last_fields,
    partition_value,
    run_date_from_timestamp,
    shortest_decimal,
    utc_date,
    utc_hour_start,
)

__all__ = [
    "all_present", "any_missing", "date_text", "is_missing", "landing_date",
    "nulls_last_fields", "partition_value", "run_date_from_timestamp",
    "shortest_decimal", "utc_date", "utc_hour_start",
]
