"""Shards of nearly equal size that keep equal texts together.

Groups of equal texts cannot be divided. They are packed by best-fit decreasing
in two steps, so that no task sees all groups: hashed cells pack their own groups
into small blocks of fixed capacity, then the blocks are packed into the shards.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.bins import best_fit_decreasing
from cadenza.llm.numbering import hash_bucket, running_totals
from cadenza.session import checkpoint_dir

GROUP = ["size", "text_crc32", "text_hash"]


def shard_documents(docs: DataFrame, shards: int | None = None, shard_bytes: int | None = None,
                    id_col: str = "doc_id", text_col: str = "text", blocks_per_shard: int = 256,
                    groups_per_cell: int = 50_000) -> DataFrame:
    """Assign every row to a shard; return id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Give ``shards`` for a fixed number of shards of nearly equal bytes, or
    ``shard_bytes`` for as few shards of that capacity as best-fit decreasing
    finds. A row's size is its text's UTF-8 bytes plus one; a null text has size 1.
    Rows with equal texts share a shard, null and empty texts alike; a group larger
    than a shard overfills one. ``slot`` numbers a shard's rows from 0 without gaps.
    An empty table gives an empty result.

    Only blocks reach a single task: at most two per ``blocks_per_shard``-th of a
    shard, and one for each ``groups_per_cell`` groups.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
    ).checkpoint()
    groups = rows.groupBy(*GROUP).agg((F.count("*") * F.col("size")).alias("bytes"))
    total, n_groups = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.count("*")).first()
    capacity = shard_bytes or math.ceil(total / shards)
    block = max(1, capacity // blocks_per_shard)
    cells = max(1, math.ceil(n_groups / groups_per_cell))

    def pack_cell(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["bytes", *GROUP], ascending=False)
        return cell.assign(block=best_fit_decreasing(cell["bytes"], block))

    def pack_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values(["bytes", "cell", "block"], ascending=False)
        blocks = blocks.assign(shard=best_fit_decreasing(blocks["bytes"], capacity, shards))
        return blocks[["cell", "block", "bytes", "shard"]]

    packed = (groups.withColumn("cell", hash_bucket(*GROUP, buckets=cells)).groupBy("cell")
              .applyInPandas(pack_cell, "size long, text_crc32 long, text_hash long, bytes long, cell int, block long"))
    packed = packed.checkpoint()
    blocks = (packed.groupBy("cell", "block").agg(F.sum("bytes").alias("bytes"))
              .withColumn("all", F.lit(0)).groupBy("all").applyInPandas(pack_blocks, "cell int, block long, bytes long, shard int"))
    placed = packed.join(blocks.select("cell", "block", "shard"), ["cell", "block"]).select(*GROUP, "shard")
    sharded = rows.join(placed, GROUP).checkpoint()
    return running_totals(sharded, "shard", hash_bucket(id_col, *GROUP), [id_col, *GROUP],
                          F.lit(1), "slot", "shard_rows").select(id_col, "size", "text_crc32", "shard", "slot")
