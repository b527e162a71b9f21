"""Whitened embeddings: uncorrelated components of unit variance.

Rows with the same vector are grouped first. Each distinct vector enters the fit once,
weighted by its number of rows or by one, and is whitened once; the rows then take
their vector's values. Components are scaled to whole numbers, so that equality,
counts and sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import checkpoint_dir

#: Scaled components are held within plus and minus this, far beyond those of embeddings.
LARGEST = 1 << 52
#: Share of the whole variance below which a component is taken for rounding noise.
NOISE = 1e-12


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector; missing components count as 0."""
    if not len(vectors):
        return np.zeros((0, width))
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_list())
    out = np.zeros((len(vectors), width), vectors.iloc[0].dtype)
    for i, vector in enumerate(vectors):
        out[i, : len(vector)] = vector
    return out


def weighted_covariance(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Covariance of stored ``v`` weighted by ``weight``, centred before multiplying.

    Every task multiplies its own centred vectors. Only sums of products are shuffled:
    their number depends on the vectors' length and the number of tasks.
    """
    width = len(mean)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, weight = np.zeros((width, width)), 0.0
        for batch in batches:
            centred = _matrix(batch["v"], width) - mean
            weights = batch["weight"].to_numpy(float)
            total += (centred * weights[:, None]).T @ centred
            weight += weights.sum()
        i, j = np.triu_indices(width)
        yield pd.DataFrame({"i": i, "j": j, "product": total[i, j]})
        yield pd.DataFrame({"i": [-1], "j": [-1], "product": [weight]})

    sums = vectors.select("v", "weight").mapInPandas(multiply, "i int, j int, product double").groupBy("i", "j").agg(F.sum("product")).collect()
    out, weight = np.zeros((width, width)), 1.0
    for i, j, product in sums:
        if i < 0:
            weight = product
        else:
            out[i, j] = out[j, i] = product
    return out / weight


def exact_deviation(vectors: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Sum over dimensions of ``(n * x - S) ** 2`` in whole numbers, at most the largest long."""
    reach = n * int(np.abs(vectors).max(initial=0)) + max(map(abs, sums), default=0)
    if len(sums) * reach * reach < 1 << 63:
        return ((n * vectors - np.array(sums, np.int64)) ** 2).sum(1)
    exact = ((n * vectors.astype(object) - np.array(sums, object)) ** 2).sum(1)
    return np.array([min(int(x), (1 << 63) - 1) for x in exact], np.int64)


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, count_copies: bool = False,
           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened components of every row; one result row per row and component.

    A component c counts as ``x = floor(scale * c)``. The fit takes each distinct vector
    once, or as often as it occurs with ``count_copies``; n and S are its number of
    vectors and their sum. Columns: id, ``component`` (from 1, by falling variance),
    ``n``, ``deviation`` (sum over dimensions of ``(n * x - S) ** 2``, exact), ``whitened``
    (x less the mean, projected, over the standard deviation), ``explained`` (share of
    the whole variance) and ``identity_error`` (largest difference between the
    whitened covariance and the identity).

    Rows whose vector is null or holds a null or a value that is not finite are left
    out. Shorter vectors are filled with zeros. Directions without variance cannot be
    whitened and have no rows, so fewer components may come back, and none if all
    vectors are equal. Repeated rows repeat.
    """
    checkpoint_dir(vectors.sparkSession)
    finite = F.forall(F.col(vector_col), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    whole = F.transform(F.col(vector_col), lambda c: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), c.cast("double") * scale))))
    rows = vectors.where(F.coalesce(finite, F.lit(False))).select(F.col(id_col).alias("id"), whole.alias("v"))
    # Trailing zeros change nothing, so they must not tell vectors apart.
    text = F.regexp_replace(F.array_join("v", ","), r"(^|,)0(,0)*$", "")
    rows = rows.withColumn("digest", F.unhex(F.md5(text))).checkpoint()
    distinct = (rows.groupBy("digest").agg(F.count("*").alias("copies"), F.max("v").alias("v"))
                .withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long")).checkpoint())
    width, n = distinct.agg(F.max(F.size("v")), F.sum("weight")).first()
    width, n = width or 0, n or 0

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(width, object)
        for batch in batches:
            whole_numbers, weights = _matrix(batch["v"], width).astype(np.int64), batch["weight"].to_numpy(np.int64)
            reach = int(np.abs(whole_numbers).max(initial=0)) * int(weights.sum())
            kind = np.int64 if reach < 1 << 63 else object
            total = total + (whole_numbers.astype(kind) * weights[:, None]).sum(0)
        yield pd.DataFrame({"i": range(width), "sum": pd.Series([str(x) for x in total], dtype=object)})

    added = (distinct.mapInPandas(add, "i int, sum string").groupBy("i")
             .agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")).collect())
    sums = [int(r["sum"]) for r in sorted(added, key=lambda r: r["i"])]
    mean = np.array([s / n for s in sums])
    covariance = weighted_covariance(distinct, mean)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    whole_variance = float(np.trace(covariance))
    kept = np.flatnonzero(values > NOISE * whole_variance)[:components] if whole_variance > 0 else np.zeros(0, int)
    values, axes = values[kept], axes[:, kept]
    if len(kept):  # either sign is an axis; take the one whose largest entry is positive
        axes = axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(len(kept))])
    explained = [float(e / whole_variance) for e in values]

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            numbers = _matrix(batch["v"], width).astype(np.int64)
            yield pd.DataFrame({"digest": batch["digest"], "weight": batch["weight"], "deviation": exact_deviation(numbers, n, sums),
                                "v": list((numbers - mean) @ axes / np.sqrt(values))})

    whitened = distinct.select("digest", "weight", "v").mapInPandas(
        project, "digest binary, weight long, deviation long, v array<double>").checkpoint()
    # The whitened mean is zero up to rounding, because the mean was taken off before.
    error = float(np.abs(weighted_covariance(whitened, np.zeros(len(kept))) - np.eye(len(kept))).max(initial=0))
    return (rows.select("id", "digest").join(whitened, "digest")
            .select("id", "deviation", F.posexplode("v").alias("at", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(F.array(*map(F.lit, explained or [0.0])), F.col("at") + 1).alias("explained"),
                    F.lit(error).alias("identity_error")))
