"""Pack tokenized documents into fixed-length sequences by harmonic classes.

A piece of class k is at most a k-th of a sequence long, and every sequence of the
class takes exactly k pieces. No bin has to be searched, so workers fill sequences
independently. Documents may be cut, so most pieces are cut to fill their class.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.bins import best_fit_decreasing
from cadenza.llm.numbering import hash_bucket, running_totals
from cadenza.llm.tokens import piece_encoder
from cadenza.session import checkpoint_dir

PIECES = "id {id}, start long, length long, ids_crc32 long, doc_tokens long, class int"


@lru_cache(maxsize=None)
def cut_lengths(tokens: int, capacity: int, slack: int) -> tuple[tuple[int, int], ...]:
    """Cut fewer than ``capacity`` tokens into (length, class) pieces.

    A piece stays whole if a sequence of its class leaves at most ``slack`` tokens
    unused. Otherwise the longest exact share of a sequence below it is cut off.
    """
    out = []
    while tokens:
        k = capacity // tokens
        if capacity - k * tokens <= slack:
            return (*out, (tokens, k))
        share = capacity // (k + 1)
        out.append((share, k + 1))
        tokens -= share
    return tuple(out)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every token of every document; return one row per piece.

    A document's ids are its text's (none for null) and then ``end_id``. Columns: id,
    ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset``. Repeated rows are packed each time.
    At most ``k - 1`` pieces of each class are left over after its full sequences. Their
    number depends on ``capacity`` alone, so one task packs them by best fit.
    """
    checkpoint_dir(docs.sparkSession)
    slack = capacity // 32
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(tokenizer)
        for batch in batches:
            out = []
            for doc, text in zip(batch["id"], batch["text"]):
                ids = encoder.encode(text) + end
                tokens, start = len(ids) // 4, 0
                for length, k in (*[(capacity, 1)] * (tokens // capacity), *cut_lengths(tokens % capacity, capacity, slack)):
                    out.append((doc, start, length, zlib.crc32(ids[4 * start: 4 * (start + length)]), tokens, k))
                    start += length
            yield pd.DataFrame(out, columns=["id", "start", "length", "ids_crc32", "doc_tokens", "class"]).astype({"id": batch["id"].dtype})

    id_type = docs.schema[id_col].dataType.simpleString()
    pieces = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
              .mapInPandas(cut, PIECES.format(id=id_type))
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    numbered = running_totals(pieces, "class", hash_bucket("row"), ["row"], F.lit(1), "nth", "in_class")
    full = F.col("nth") < F.col("in_class") - F.col("in_class") % F.col("class")
    numbered = numbered.withColumn("full", full).checkpoint()

    def fill(rest: pd.DataFrame) -> pd.DataFrame:
        rest = rest.sort_values(["length", "row"], ascending=False)
        return pd.DataFrame({"row": rest["row"], "bin": best_fit_decreasing(rest["length"], capacity)})

    # Class k numbers its sequences k, k + step, k + 2 step, ...; the rest has those of class 0.
    step = capacity + 1
    rest = (numbered.where(~F.col("full")).select("row", "length", F.lit(0).alias("all")).groupBy("all").applyInPandas(fill, "row long, bin long"))
    placed = numbered.where("full").withColumn("sequence_id", F.floor(F.col("nth") / F.col("class")) * step + F.col("class"))
    placed = placed.unionByName(numbered.where(~F.col("full")).join(rest, "row")
                                .withColumn("sequence_id", F.col("bin") * step).drop("bin"))
    before = Window.partitionBy("sequence_id").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
        F.col("sequence_id").cast("long").alias("sequence_id"),
        F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long").alias("offset"))
