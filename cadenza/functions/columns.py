"""Column expressions shared by the operators.

Everything here is a built-in Spark expression (JVM side, inside whole-stage
code generation) except ``shortest_decimal``, which needs the shortest
round-trip text of a double; the JVM's ``Double.toString`` is not always the
shortest, so that one helper runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.schemas import SERVING_DECIMAL

_FLOATING = (T.FloatType, T.DoubleType)


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the value is null, or NaN for a floating-point column."""
    column = F.col(name)
    if isinstance(df.schema[name].dataType, _FLOATING):
        return column.isNull() | F.isnan(column)
    return column.isNull()


def any_missing(df: DataFrame, names: Iterable[str]) -> Column:
    """True when any of the columns is missing (null or NaN)."""
    predicate = F.lit(False)
    for name in names:
        predicate = predicate | is_missing(df, name)
    return predicate


def all_present(df: DataFrame, names: Iterable[str]) -> Column:
    """Negation of ``any_missing``: every column holds a value."""
    return ~any_missing(df, names)


def nulls_last_fields(names: Sequence[str]) -> list[Column]:
    """Struct fields that order ascending with nulls last.

    Spark orders a null struct field before any value, so each column is
    preceded by its null flag: present values (flag false) sort first.
    """
    fields: list[Column] = []
    for i, name in enumerate(names):
        fields.append(F.col(name).isNull().alias(f"_n{i}"))
        fields.append(F.col(name).alias(f"_v{i}"))
    return fields


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_seconds(F.floor(seconds / F.lit(3600)) * F.lit(3600))


def landing_date() -> Column:
    """The landing day of a play file, from its year/month/day folders."""
    return F.make_date(F.col("year"), F.col("month"), F.col("day"))


def run_date_from_timestamp(text: Column | str) -> Column:
    """The date part (first 10 characters) of an ISO timestamp, no zone shift."""
    value = F.col(text) if isinstance(text, str) else text
    return F.to_date(F.substring(value, 1, 10))


def partition_value(path: Column | str, name: str) -> Column:
    """The value of a ``name=value`` segment of a file path, or null."""
    value = F.col(path) if isinstance(path, str) else path
    extracted = F.regexp_extract(value, rf"(?:^|/){name}=([^/]+)", 1)
    return F.when(extracted == "", F.lit(None)).otherwise(extracted)


def date_text(value: Column | str) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    column = F.col(value) if isinstance(value, str) else value
    return F.date_format(column, "yyyy-MM-dd")


@F.pandas_udf(T.StringType())
def _shortest_text(values: pd.Series) -> pd.Series:
    out = []
    for v in values:
        if v is None or pd.isna(v) or not np.isfinite(v):
            out.append(None)
        else:
            out.append(np.format_float_positional(float(v), unique=True, trim="-"))
    return pd.Series(out, dtype=object)


def shortest_decimal(value: Column | str, dtype: T.DecimalType = SERVING_DECIMAL) -> Column:
    """A double as a decimal, going through its shortest round-trip text.

    This is how a float becomes an exact decimal for the serving table: the
    decimal equals the number a reader of the double's text would see.
    NaN and infinities give null.
    """
    column = F.col(value) if isinstance(value, str) else value
    return _shortest_text(column).try_cast(dtype)
