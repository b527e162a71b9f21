"""Mix sources to target weights by weighted random sampling without replacement.

Every document gets an exponential random key divided by its quality weight. A
source whose target exceeds its size is taken whole as often as it fits; the rest
of the target takes documents in key order while they fit. The document that fits
the remaining gap best closes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.numbering import BUCKETS, running_totals
from cadenza.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>!@^~=+_"


def quality_weight(text: Column) -> Column:
    """Between 0.5 and 1: the share of characters that are not symbols, halved and raised."""
    share = F.length(F.translate(text, SYMBOLS, "")) / F.greatest(F.length(text), F.lit(1))
    return F.lit(0.5) + share / 2


def source_targets(sources: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Share the size of all sources out by weight, none above ``max_epochs`` times its own.

    ``sources`` has one row per source: ``source`` and ``source_size``. Sources in
    code-point order, null last, take the weights in turn. What a full source cannot
    take is shared among the others by weight: with sources sorted by the level at
    which they fill up, running sums give the final level directly.
    """
    everything = Window.partitionBy()
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth % len(weights)).cast("int") + 1)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    by_level = Window.orderBy(F.col("_cap") / F.col("_weight"), "_nth")
    full_before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(full_before), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(full_before), F.lit(0.0))
    open_level = F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level"))
    return (sources.withColumn("_nth", nth).withColumn("_weight", weight).withColumn("_cap", cap)
            .withColumn("_level", left / weight_left)
            .withColumn("_final", F.max(open_level).over(everything))
            .withColumn("target", F.least("_cap", F.coalesce(F.col("_final") * F.col("_weight"), F.col("_cap"))))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 17) -> DataFrame:
    """How often the mix takes each row; one result row per input row.

    Returns id, ``text_hash``, ``size`` (words of the text, 0 for null), ``source_size``,
    ``target`` and ``copies``. Null sources form one source. Rows are taken whole. Rows
    without words add nothing and are taken only in whole epochs. Keys depend on id, text and
    ``seed`` alone, so reruns agree; rows equal in both are taken in either order.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    uniform = (F.pmod(F.xxhash64(F.col(id_col), text, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(
        F.col(id_col), F.col(source_col).alias("source"), F.xxhash64(text).alias("text_hash"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        (-F.log(uniform) / quality_weight(text)).alias("sample_key"),
    ).withColumn("source_key", F.xxhash64(F.col("source").isNull(), "source")).checkpoint()
    sizes = rows.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    keys = sizes.select("source_key", "source")
    targets = (source_targets(sizes.drop("source_key"), weights, max_epochs).alias("t")
               .join(keys.alias("k"), F.col("t.source").eqNullSafe(F.col("k.source")))
               .select("source_key", "source_size", "target"))
    # The share of keys below a key: rising with the key, and nearly uniform.
    bucket = F.least(F.lit(BUCKETS - 1), F.floor((1 - F.exp(-0.75 * F.col("sample_key"))) * BUCKETS)).cast("int")
    ordered = running_totals(rows, "source_key", bucket, ["sample_key", id_col, "text_hash"],
                             F.col("size"), "before", "total")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    drawn = (ordered.join(targets, "source_key").withColumn("epochs", epochs).withColumn("rest", rest)
             .withColumn("drawn", (F.col("size") > 0) & (F.col("before") + F.col("size") <= F.col("rest")))
             .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    gaps = drawn.groupBy("source_key").agg(
        (F.first("rest") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))).alias("gap"))
    off = F.abs(F.col("size") - F.col("gap"))
    closing = (drawn.where(~F.col("drawn") & (F.col("size") > 0)).join(gaps, "source_key").where(off < F.col("gap"))
               .groupBy("source_key").agg(F.min(F.struct(off.alias("off"), "sample_key", "row")).alias("best"))
               .select(F.col("best.row").alias("row"), F.lit(1).alias("closes")))
    return (drawn.join(closing, "row", "left")
            .withColumn("copies", F.col("epochs") + F.col("drawn").cast("long") + F.coalesce("closes", F.lit(0)))
            .select(id_col, "text_hash", "size", "source_size", "target", "copies"))


def repeat_by_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it; all columns stay.

    Rows equal in id and text are counted one by one and share their total evenly.
    """
    mix = mix_sources(docs, id_col=id_col, text_col=text_col, **options)
    copies = (mix.groupBy(F.col(id_col).alias("id"), "text_hash")
              .agg(F.ceil(F.sum("copies") / F.count("*")).cast("int").alias("copies")).where("copies > 0").alias("m"))
    docs = docs.alias("d")
    same = (F.col(f"d.{id_col}").eqNullSafe(F.col("m.id"))
            & (F.xxhash64(F.coalesce(F.col(f"d.{text_col}"), F.lit(""))) == F.col("m.text_hash")))
    once = F.explode(F.sequence(F.lit(1), F.col("m.copies"))).alias("_copy")
    return docs.join(copies, same).select(*[F.col(f"d.`{c}`") for c in docs.columns], once).drop("_copy")
