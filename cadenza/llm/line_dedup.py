"""Remove lines that repeat, exactly or nearly, across a whole corpus.

A line is a set of character shingles: the 12 characters from each word's start on
(from each character on in words over 12 characters, such as addresses and rows of
values, so that every character counts). Scripts without spaces take five characters
from each one on. MinHash values of the sets,
two to a band, bring similar lines together; their exact Jaccard similarity decides,
and one line of each connected group stays. Only DataFrame functions are used.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.components import keeper, linked_groups
from cadenza.session import checkpoint_dir, work_root
from cadenza.sources import fs

#: Thai, Lao, Khmer, Chinese and Japanese characters, which words are not spaced in.
UNSPACED = r"\u0E00-\u0EFF\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
SHINGLE = r"(?=(\S.{0,11}))(?:\S{1,12}+(?!\S)|\S)"
#: The same for lines that hold unspaced characters; ten times slower, so other lines are kept from it.
MIXED_SHINGLE = rf"(?=([{UNSPACED}].{{0,4}}|\S.{{0,11}}))(?:[{UNSPACED}]|[^\s{UNSPACED}]{{1,12}}+(?![^\s{UNSPACED}])|[^\s{UNSPACED}])"
BANDS, ROWS = 6, 2


def _hashes(line: Column) -> Column:
    """The 64-bit hashes of a line's shingles."""
    def found(pattern: str) -> Column:
        return F.regexp_extract_all(line, F.lit(pattern), F.lit(1))
    shingles = F.when(line.rlike(r"[\u0E00-\uFAFF]"), found(MIXED_SHINGLE)).otherwise(found(SHINGLE))
    return F.transform(shingles, lambda s: F.xxhash64(s))


def shingle_set(line: Column) -> Column:
    """The hashes of a line's distinct shingles."""
    return F.array_distinct(_hashes(line))


def band_keys(line: Column) -> Column:
    """One key per band. XOR with a constant reorders the hashes, so each minimum is a MinHash."""
    orders = random.Random(11)

    def keys(hashes: Column) -> Column:
        def lowest() -> Column:
            order = F.lit(orders.getrandbits(63))
            return F.array_min(F.transform(hashes, lambda h: h.bitwiseXOR(order)))
        return F.array(*[F.xxhash64(F.lit(band), *[lowest() for _ in range(ROWS)]) for band in range(BANDS)])

    # The array of one element binds the hashes, which are then computed once.
    return F.element_at(F.transform(F.array(_hashes(line)), keys), 1)


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each line that is not blank: its row's ``id`` and ``text_hash``, ``pos``, ``line`` and hash ``node``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")))
            .select("id", "text_hash", "pos", F.trim("col").alias("line"))
            .where(F.col("line").rlike(r"\S")).withColumn("node", F.xxhash64("line")))


def repeated_lines(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Positions (from 0) of the lines to remove: id, ``text_hash`` and ``removed``.

    Lists only rows that lose a line. Of each group of similar lines the one in the row
    with the smallest id stays, at its first position. Blank lines stay. Rows equal in id
    and text are treated as one; null texts have no lines; null ids sort first.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    lines = _lines(docs, id_col, text_col)
    place = F.struct("id", "text_hash", "pos")
    folder = work_root(spark, "repeated-lines")
    keep = keeper(spark, folder)
    # Equal lines are signed once. Parquet takes far less room here than a checkpoint.
    firsts = keep(lines.groupBy("node").agg(F.min(place).alias("place"), F.count("*").alias("copies"), F.first("line").alias("line"))
                  .withColumn("buckets", band_keys(F.col("line"))))
    members = firsts.select("node", F.explode("buckets").alias("bucket"))
    stored = f"{folder}/compared"

    def store(nodes: DataFrame) -> None:
        """Keep the shingles of the lines that share a bucket.

        The nodes are stored first: Spark then knows their size, and moves them instead of the lines if they are few.
        """
        firsts.join(keep(nodes), "node").select("node", shingle_set(F.col("line")).alias("shingles")).write.parquet(stored)

    def verify(pairs: DataFrame) -> DataFrame:
        table = spark.read.schema("node long, shingles array<long>").parquet(stored)
        both = (pairs.join(table.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
                .join(table.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b"))
        shared = F.size(F.array_intersect("left", "right"))
        return both.where(shared >= threshold * (F.size("left") + F.size("right") - shared)).select("a", "b")

    def contents(chosen: DataFrame) -> DataFrame:
        table = spark.read.schema("node long, shingles array<long>").parquet(stored)
        size = F.size("shingles")
        return table.join(chosen, "node").select("node", F.explode("shingles").alias("item"), F.lit(1.0).alias("weight"),
                                                 size.cast("double").alias("all_weight"), size.cast("long").alias("all_n"))

    roots = linked_groups(members, verify, store, contents, threshold)
    rooted = keep(firsts.join(roots, "node", "left").select("node", "place", "copies", F.coalesce("root", "node").alias("root")))
    groups = (rooted.groupBy("root").agg(F.min("place").alias("kept"), F.sum("copies").alias("size"))
              .where("size > 1").select("root", "kept").checkpoint())
    repeated = rooted.join(groups, "root").select("node", "kept").checkpoint()
    fs.delete_tree(spark, folder)
    return (lines.select("node", "id", "text_hash", "pos").join(repeated, "node")
            .where(~place.eqNullSafe(F.col("kept"))).groupBy("id", "text_hash")
            .agg(F.array_sort(F.collect_set("pos")).alias("removed")).withColumnRenamed("id", id_col))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without their repeated lines; all columns stay.

    Rows that lose every line are dropped: their text stands elsewhere. Rows without a
    repeated line keep their text as it is, null included.
    """
    removed = repeated_lines(docs, id_col=id_col, text_col=text_col, **options).alias("r")
    docs = docs.alias("d")
    same = (F.col(f"d.{id_col}").eqNullSafe(F.col(f"r.{id_col}"))
            & (F.xxhash64(F.coalesce(F.col(f"d.{text_col}"), F.lit(""))) == F.col("r.text_hash")))
    kept = F.filter(F.split(F.col(f"d.{text_col}"), "\n"), lambda line, i: ~F.array_contains(F.col("r.removed"), i))
    text = F.when(F.col("r.removed").isNull(), F.col(f"d.{text_col}")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in docs.columns]
    something = F.col("r.removed").isNull() | F.exists(kept, lambda line: F.trim(line) != "")
    return docs.join(removed, same, "left").where(something).select(*columns)
