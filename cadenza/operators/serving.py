"""Serving items: genre KPI rows typed and defaulted for the keyed serving table.

An item is keyed by ``(metric_date, track_genre)`` as text. Counts default to 0,
the average becomes ``decimal(38,18)`` through its shortest round-trip text, and
a row whose genre is null or empty, or whose average is NaN, infinite or too
large for the decimal, cannot become an item; it is rejected with a reason and counted as a failed row of its date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions import date_text, shortest_decimal

MEASURES = ("listen_count", "unique_listeners", "total_listening_time_ms")
AVERAGE = "avg_listening_time_per_user_ms"
ITEM_COLUMNS = ("metric_date", "track_genre") + MEASURES + (AVERAGE,)

#: A decimal(38,18) has 20 digits before the point.
LARGEST_AVERAGE = 1e20


def reject_reason() -> Column:
    """Why a KPI row cannot become an item, or null when it can."""
    genre = F.col("track_genre")
    return (F.when(genre.isNull(), "null_genre")
            .when(genre == "", "empty_genre")
            .when(F.isnan(F.col(AVERAGE)), "nan_average")
            .when(F.abs(F.col(AVERAGE)) >= LARGEST_AVERAGE, "average_out_of_range"))


def _item_date(df: DataFrame, run_date: str | dt.date) -> Column:
    """The item date as text; a missing KPI date falls back to the run date."""
    is_text = df.schema["metric_date"].dataType.simpleString() == "string"
    text = F.col("metric_date") if is_text else date_text("metric_date")
    return F.coalesce(text, F.lit(str(run_date)))


def _typed(df: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Pending KPI rows with item-typed columns and ``_reason``."""
    average = F.col(AVERAGE)
    return df.select(
        _item_date(df, run_date).alias("metric_date"),
        "track_genre",
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES],
        F.coalesce(shortest_decimal(F.when(~F.isnan(average), average)),
                   F.lit(0).cast("decimal(38,18)")).alias(AVERAGE),
        reject_reason().alias("_reason"))


def serving_items(kpis: DataFrame, run_date: str | dt.date) -> DataFrame:
    """One item per key among good rows; when good rows of a key differ, the
    greatest by (counts, average) wins. Exact repeats need no special care
    because the choice is a maximum."""
    typed = _typed(kpis, run_date).where(F.col("_reason").isNull())
    best = F.max(F.struct(*MEASURES, AVERAGE))
    return (typed.groupBy("metric_date", "track_genre").agg(best.alias("b"))
            .select("metric_date", "track_genre", *[F.col(f"b.{c}").alias(c) for c in MEASURES + (AVERAGE,)]))


def serving_rejects(kpis: DataFrame) -> DataFrame:
    """Distinct KPI rows (exact repeats once) that cannot become items."""
    return kpis.distinct().withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())


def load_outcomes(kpis: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Per item date: distinct good keys, distinct bad rows and the load status."""
    distinct_rows = kpis.distinct()
    typed = distinct_rows.select(_item_date(distinct_rows, run_date).alias("item_date"),
                                 "track_genre", reject_reason().alias("_reason"))
    good_keys = (typed.where(F.col("_reason").isNull())
                 .select("item_date", "track_genre").distinct()
                 .groupBy("item_date").agg(F.count(F.lit(1)).alias("loaded_items")))
    bad_rows = (typed.where(F.col("_reason").isNotNull())
                .groupBy("item_date").agg(F.count(F.lit(1)).alias("failed_rows")))
    both = good_keys.join(bad_rows, "item_date", "full")
    loaded = F.coalesce("loaded_items", F.lit(0)).cast("bigint")
    failed = F.coalesce("failed_rows", F.lit(0)).cast("bigint")
    return both.select(F.col("item_date").alias("metric_date"), loaded.alias("loaded_items"),
                       failed.alias("failed_rows"), load_status(loaded, failed).alias("status"))


def load_status(loaded: Column, failed: Column) -> Column:
    """SUCCESS with no failures, FAILED with nothing loaded, else PARTIAL_SUCCESS."""
    return (F.when(failed == 0, "SUCCESS")
            .when(loaded == 0, "FAILED")
            .otherwise("PARTIAL_SUCCESS"))


def status_of(loaded: int, failed: int) -> str:
    """``load_status`` for counts already on the driver."""
    if failed == 0:
        return "SUCCESS"
    return "FAILED" if loaded == 0 else "PARTIAL_SUCCESS"


def metrics_to_items(metrics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Computed genre KPIs (date-typed) as ``(items, bad rows)``."""
    typed = _typed(metrics.withColumn("source_file", F.lit(None).cast("string")), "1970-01-01")
    good = typed.where(F.col("_reason").isNull()).select(*ITEM_COLUMNS)
    bad = typed.where(F.col("_reason").isNotNull()).select(*ITEM_COLUMNS, F.col("_reason").alias("reason"))
    return good, bad


def prune_empty_attributes(items: DataFrame, keys: tuple[str, ...] = ("metric_date", "track_genre")) -> DataFrame:
    """Items as sparse attribute maps for a key-value store.

    Each item becomes its key columns plus ``attributes``, a map from column
    name to value text holding only non-null, non-empty values; zeros stay.
    """
    names = [c for c in items.columns if c not in keys]
    pairs = F.map_from_arrays(F.array(*[F.lit(c) for c in names]),
                              F.array(*[F.col(c).cast("string") for c in names]))
    kept = F.map_filter(pairs, lambda k, v: v.isNotNull() & (v != F.lit("")))
    return items.select(*keys, kept.alias("attributes"))
