"""Exact top-k inner products by columnar branch and bound.

Vectors are stored in blocks, one array per dimension. A block of queries meets a
block of candidates: scores grow by some dimensions at a time, and a candidate is
dropped as soon as the mass left in both vectors cannot lift it into the top k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.numbering import hash_bucket
from cadenza.session import checkpoint_dir

#: Sums of products below this are exact in double precision.
EXACT = 2.0 ** 53
DIMENSIONS = 16


def _columns(vectors: pd.Series) -> np.ndarray:
    """One row per dimension; shorter vectors are filled with zeros."""
    width = max(map(len, vectors), default=0)
    if all(len(v) == width for v in vectors):
        return np.ascontiguousarray(np.stack(vectors.to_list()).T, np.float64)
    out = np.zeros((width, len(vectors)))
    for i, vector in enumerate(vectors):
        out[: len(vector), i] = vector
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def block_top_k(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                k: int) -> list[tuple[int, int, int]]:
    """(query id, row id, score) of each query's k best rows of this block, its own row excepted."""
    width = min(len(queries), len(rows))
    queries, rows = queries[:width], rows[:width]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(width, 1)
    if largest >= EXACT:  # whole numbers of any length instead of doubles
        exact = np.array([[int(x) for x in r] for r in rows], object).reshape(rows.shape)
        out = []
        for q, query_id in zip(queries.T, query_ids):
            scores = [max(-(1 << 63), min((1 << 63) - 1, int(x))) for x in np.array([int(x) for x in q], object) @ exact]
            ranked = sorted((-s, int(i)) for s, i in zip(scores, row_ids) if i != query_id)
            out += [(int(query_id), i, -s) for s, i in ranked[:k]]
        return out
    cuts = [*range(0, width, DIMENSIONS), width]
    masses = [(np.sqrt((queries[c:] ** 2).sum(0)), np.sqrt((rows[c:] ** 2).sum(0))) for c in cuts]
    first = queries[: cuts[1]].T @ rows[: cuts[1]] if width else np.zeros((len(query_ids), len(row_ids)))
    out = []
    for i, query_id in enumerate(query_ids):
        alive = np.flatnonzero(row_ids != query_id)
        scores = first[i, alive]
        for at, cut in enumerate(cuts[1:-1], 1):
            reach = masses[at][0][i] * masses[at][1][alive] * (1 + 1e-9) + 1e-6
            if len(alive) > k:
                least = np.partition(scores - reach, -k)[-k]
                keep = scores + reach >= least
                alive, scores = alive[keep], scores[keep]
            end = cuts[at + 1]
            scores = scores + queries[cut:end, i] @ rows[cut:end, alive]
        out += [(int(query_id), int(row_ids[alive[j]]), int(scores[j])) for j in _best(scores, row_ids[alive], k)]
    return out


def top_k_inner_products(vectors: DataFrame, is_query: F.Column, k: int = 10, scale: int = 1024,
                         id_col: str = "vec_id", vector_col: str = "embedding",
                         query_block: int = 1024, row_block: int = 8192) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query row.

    A component x counts as ``floor(scale * x)``. Returns ``query_id``, ``rank`` (from
    1), the row's id and ``score``; ties go to the smaller id. Rows whose vector or id
    is null, or whose vector holds a null or a value that is not finite, take no part.
    Vectors of different lengths are compared over their common dimensions, so empty
    ones score 0. Scores beyond the range of a long are set to its limit. Rows that
    repeat an id are all candidates, except for queries of that id.
    """
    checkpoint_dir(vectors.sparkSession)
    numbers = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("double"))
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), numbers.alias("v"), F.coalesce(is_query, F.lit(False)).alias("is_query")).checkpoint()
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    row_blocks, query_blocks = -(-n_rows // row_block) or 1, -(-n_queries // query_block) or 1

    def columnar(blocks: int, chosen: DataFrame) -> DataFrame:
        def store(block: pd.DataFrame) -> pd.DataFrame:
            columns = _columns(block["v"])
            return pd.DataFrame({"block": block["block"][:1], "ids": [block["id"].to_numpy("<i8").tobytes()],
                                 "columns": [columns.astype("<f8").tobytes()]})
        return (chosen.select(hash_bucket("id", buckets=blocks).alias("block"), "id", "v").groupBy("block")
                .applyInPandas(store, "block int, ids binary, columns binary"))

    # Every query block goes to every row block: the stated work of an exact search.
    candidates = columnar(row_blocks, rows)
    queries = columnar(query_blocks, rows.where("is_query")).select(
        F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("block"),
        F.col("ids").alias("query_ids"), F.col("columns").alias("query_columns"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def load(ids: bytes, columns: bytes) -> tuple[np.ndarray, np.ndarray]:
            ids = np.frombuffer(ids, "<i8")
            return np.frombuffer(columns, "<f8").reshape(-1, len(ids)), ids
        for batch in batches:
            for pair in batch.itertuples():
                found = block_top_k(*load(pair.query_ids, pair.query_columns), *load(pair.ids, pair.columns), k)
                yield pd.DataFrame(found, columns=["query_id", "id", "score"]).astype("int64")

    found = (queries.join(candidates, "block").select("query_ids", "query_columns", "ids", "columns")
             .mapInPandas(search, "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
