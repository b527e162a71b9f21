"""Groups of near-duplicate documents by consistent weighted sampling.

A document is a weighted set of five-word shingles: term frequency times an inverse
document frequency. Consistent samples of two such sets agree with a probability
equal to their weighted Jaccard similarity. A second set of samples does the same with
equal weights. Documents that agree on all samples of a band are compared exactly, and
verified links are joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.components import keeper, linked_groups
from cadenza.llm.text_arrays import GROUP_CHARS, TextGroup, text_groups
from cadenza.session import checkpoint_dir, work_root
from cadenza.sources import fs

SHINGLE = 5
BANDS, ROWS = 12, 3
#: Bits of a shingle's hash that identify it within a text.
KEY_BITS = 44
DRAWS = 18
#: Bytes of text whose shingles are counted and signed together.
CHUNK_BYTES = 1 << 23
#: What a shingle of every document still weighs, as samples need weights above 0.
LEAST_WEIGHT = 1e-3


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, ...]:
    """Random r and beta of the sampling scheme, the value that they and c give at weight 1, and hash multipliers."""
    rng = np.random.default_rng(20240607)
    r, c, beta = rng.gamma(2.0, 1.0, 1 << DRAWS), rng.gamma(2.0, 1.0, 1 << DRAWS), rng.random(1 << DRAWS)
    multipliers = rng.integers(1 << 62, (1 << 63) - 1, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    return r, beta, np.log(c) - r * (1 - beta), multipliers


@lru_cache(maxsize=2)
def _values_at(weight: float) -> np.ndarray:
    """The value of every draw at one weight."""
    r, beta, at_one, _ = _draws()
    return at_one - r * np.floor(np.log(weight) / r + beta)


@dataclass
class Shingles:
    """Distinct shingles of some texts, ordered by text: ``bounds`` separates the texts."""

    keys: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @property
    def hashes(self) -> np.ndarray:
        return self.keys & np.uint64((1 << KEY_BITS) - 1)


def shingles(group: TextGroup) -> Shingles:
    """The texts' shingles, weighing their term frequency."""
    start, hashes = group.windows(SHINGLE)
    keys = (group.word_text[start].astype(np.uint64) << np.uint64(KEY_BITS)) | (hashes >> np.uint64(64 - KEY_BITS))
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    weights = np.diff(np.append(first, len(keys))).astype(float)
    keys = keys[first]
    bounds = np.searchsorted(keys, np.arange(len(group.texts) + 1, dtype=np.uint64) << np.uint64(KEY_BITS))
    return Shingles(keys, weights, bounds)


def weighted_shingles(group: TextGroup, counts: list[bytes], n_texts: int) -> Shingles:
    """The texts' shingles, weighing their term frequency times their inverse document frequency.

    ``counts`` holds for each text in how many documents its shingles occur, in their order.
    """
    found = shingles(group)
    found.weights *= inverse_frequency(np.frombuffer(b"".join(counts), np.uint32), n_texts)
    return found


def inverse_frequency(counts: np.ndarray, n_texts: int) -> np.ndarray:
    return np.maximum(np.log(n_texts / counts), LEAST_WEIGHT)


def document_counts(texts: DataFrame) -> DataFrame:
    """In how many documents each shingle occurs, for every ``chunk`` of texts and ``part`` of all hashes.

    A chunk lists its distinct shingles in the order of their hashes. Each part of them goes
    to where the counts of all chunks are added up, and the sums (``counts``) come back in
    the same order. No task holds more than a chunk or a part.
    """
    def occurrences(chunk: pd.DataFrame) -> pd.DataFrame:
        found = [shingles(group).hashes for group in text_groups(chunk["text"].to_list())]
        hashes, counts = np.unique(np.concatenate(found), return_counts=True)
        parts, starts = np.unique(hashes >> np.uint64(32), return_index=True)
        return pd.DataFrame({"chunk": np.full(len(parts), chunk["chunk"].iloc[0]), "part": parts.astype(np.int32),
                             "hashes": _pieces(hashes.astype(np.uint32), starts), "counts": _pieces(counts.astype(np.uint32), starts)})

    def add_up(part: pd.DataFrame) -> pd.DataFrame:
        hashes, counts = (np.frombuffer(b"".join(part[name]), np.uint32) for name in ("hashes", "counts"))
        _, place = np.unique(hashes, return_inverse=True)
        total = np.bincount(place, counts).astype(np.uint32)[place]
        starts = np.cumsum([0, *map(len, part["hashes"])])[:-1] // hashes.itemsize
        return pd.DataFrame({"chunk": part["chunk"], "part": part["part"], "counts": _pieces(total, starts)})

    return (texts.select("chunk", "text").groupBy("chunk").applyInPandas(occurrences, "chunk long, part int, hashes binary, counts binary")
            .groupBy("part").applyInPandas(add_up, "chunk long, part int, counts binary"))


def _pieces(values: np.ndarray, starts: np.ndarray) -> list[bytes]:
    return [values[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(values)])]


def band_keys(found: Shingles, usual: float = 1.0) -> np.ndarray:
    """One 64-bit key per text and band; texts without shingles must be left out before.

    Most shingles should have the weight ``usual``, whose values are looked up.
    """
    r, beta, at_one, multipliers = _draws()
    at_usual = _values_at(usual)
    filled = np.flatnonzero(np.diff(found.bounds))
    starts, hashes = found.bounds[filled], found.hashes
    odd = np.flatnonzero(found.weights != usual)
    log_weight = np.log(found.weights[odd])
    keys = np.zeros((len(filled), BANDS), np.uint64)
    for k, multiplier in enumerate(multipliers):
        draw = ((hashes * multiplier) >> np.uint64(64 - DRAWS)).astype(np.int64)
        value = at_usual[draw]
        if len(odd):
            d = draw[odd]
            value[odd] = at_one[d] - r[d] * np.floor(log_weight / r[d] + beta[d])
        sample = np.minimum.reduceat(value, starts).view(np.uint64) if len(starts) else np.zeros(0, np.uint64)
        band = k // ROWS
        keys[:, band] = (keys[:, band] ^ sample) * multipliers[0] + np.uint64(band + 1)
        keys[:, band] ^= keys[:, band] >> np.uint64(31)
    return keys


def similarities(pairs: pd.DataFrame, n_texts: int) -> np.ndarray:
    """The larger of the weighted and the plain Jaccard similarity of each pair of texts.

    Both sides have a text and its shingles' document counts: ``text_a``, ``counts_a``, ``text_b`` and ``counts_b``.
    """
    left, right = pairs["text_a"].to_list(), pairs["text_b"].to_list()
    counts = pairs["counts_a"].to_list(), pairs["counts_b"].to_list()
    out = np.zeros(len(left))
    first, size = 0, 0
    for i in range(len(left) + 1):
        if i == len(left) or i > first and size + len(left[i]) + len(right[i]) > GROUP_CHARS:
            a, b = (weighted_shingles(TextGroup(0, side[first:i]), of_side[first:i], n_texts) for side, of_side in zip((left, right), counts))
            _, at, bt = np.intersect1d(a.keys, b.keys, assume_unique=True, return_indices=True)
            pair = (a.keys[at] >> np.uint64(KEY_BITS)).astype(np.int64)
            n = i - first
            for wa, wb in ((a.weights, b.weights), (np.ones(len(a.keys)), np.ones(len(b.keys)))):
                shared = np.bincount(pair, np.minimum(wa[at], wb[bt]), n)
                both = [np.bincount(np.repeat(np.arange(n), np.diff(s.bounds)), w, n) for s, w in ((a, wa), (b, wb))]
                out[first:i] = np.maximum(out[first:i], shared / np.maximum(both[0] + both[1] - shared, 1e-9))
            first, size = i, 0
        if i < len(left):
            size += len(left[i]) + len(right[i])
    return out


def duplicate_groups(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The near-duplicate group of every row: id, ``text_hash`` and ``group_id``.

    ``group_id`` is the smallest id of the group; a row without duplicates has its own.
    Equal texts always share a group, null and empty texts alike. Two texts are linked
    if their similarity over five-word shingles reaches ``threshold``, weighted or plain
    (in a very large family the shared shingles are common and weigh less than the
    edits). Texts under five words match only their exact copies. Rows without an id
    count, but do not name a group unless all its ids are null.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("node"))
    n_texts, n_bytes = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    chunks = texts.withColumn("chunk", F.pmod(F.xxhash64("id", "node"), F.lit(n_bytes // CHUNK_BYTES + 1)))

    def sign(key: tuple, chunk: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        groups = list(text_groups(chunk["text"].to_list()))
        found = [shingles(group) for group in groups]
        _, place = np.unique(np.concatenate([f.hashes for f in found]), return_inverse=True)
        counts = np.frombuffer(b"".join(counted.sort_values("part")["counts"]), np.uint32)[place]
        usual = float(inverse_frequency(np.ones(1), n_texts)[0])
        bands, spreads = [], []
        for plain in found:
            here, counts = np.split(counts, [len(plain.keys)])
            weighted = Shingles(plain.keys, plain.weights * inverse_frequency(here, n_texts), plain.bounds)
            even = Shingles(plain.keys, np.ones(len(plain.keys)), plain.bounds)
            keys = iter(np.hstack([band_keys(weighted, usual), band_keys(even)]).view(np.int64))
            bands += [next(keys) if size else [] for size in np.diff(plain.bounds)]
            spreads += _pieces(here, plain.bounds[:-1])
        return pd.DataFrame({"id": chunk["id"], "node": chunk["node"], "bands": bands, "counts": spreads})

    id_type = docs.schema[id_col].dataType.simpleString()
    stored = work_root(spark, "compared-texts")
    keep = keeper(spark, f"{stored}/signed")
    counted = keep(document_counts(chunks))
    signed = keep(chunks.groupBy("chunk").cogroup(counted.groupBy("chunk"))
                  .applyInPandas(sign, f"id {id_type}, node long, bands array<long>, counts binary"))
    nodes = signed.groupBy("node").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    members = nodes.select("node", F.explode("bands").alias("bucket")).checkpoint()
    compared = f"{stored}/compared"

    def store(shared: DataFrame) -> None:
        """Keep the text of the nodes that share a bucket, one copy each, and its shingles' document counts."""
        named = signed.join(shared, "node").groupBy("node").agg(F.min(F.struct("id", "counts")).alias("first")).select("node", "first.*")
        (texts.alias("t").join(named.alias("n").hint("shuffle_hash"),
                               (F.col("t.node") == F.col("n.node")) & F.col("t.id").eqNullSafe(F.col("n.id")))
         .select("n.node", "text", "counts").write.parquet(compared))

    def read_compared() -> DataFrame:
        return spark.read.schema("node long, text string, counts binary").parquet(compared)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[similarities(batch, n_texts) >= threshold, ["a", "b"]]

    def verify(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(read_compared().toDF(side, f"text_{side}", f"counts_{side}"), side)
        return pairs.select("a", "b", "text_a", "counts_a", "text_b", "counts_b").mapInPandas(compare, "a long, b long")

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in text_groups(batch["text"].to_list()):
                here = slice(group.first, group.first + len(group.texts))
                found = weighted_shingles(group, batch["counts"].to_list()[here], n_texts)
                nodes = batch["node"].to_numpy()[here]
                sizes = np.diff(found.bounds)
                text = np.repeat(np.arange(len(nodes)), sizes)
                yield pd.DataFrame({"node": nodes[text], "item": found.hashes.astype(np.int64), "weight": found.weights,
                                    "all_weight": np.bincount(text, found.weights, len(nodes))[text], "all_n": sizes[text]})

    def contents(chosen: DataFrame) -> DataFrame:
        return read_compared().join(chosen, "node").mapInPandas(weigh, "node long, item long, weight double, all_weight double, all_n long")

    roots = linked_groups(members, verify, store, contents, threshold)
    rooted = signed.select("id", "node").join(roots, "node", "left").select(
        "id", "node", F.coalesce("root", "node").alias("root")).checkpoint()
    fs.delete_tree(spark, stored)
    names = rooted.groupBy("root").agg(F.min("id").alias("group_id")).checkpoint()
    return rooted.join(names, "root").select(F.col("id").alias(id_col), F.col("node").alias("text_hash"), "group_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The row with the smallest id (then text) of every near-duplicate group; all columns stay.

    Rows equal in id and text are one document and stay together.
    """
    groups = duplicate_groups(docs, id_col=id_col, text_col=text_col, **options)
    kept = (groups.groupBy("group_id").agg(F.min(F.struct(F.col(id_col).alias("id"), "text_hash")).alias("kept"))
            .select("kept.*").alias("k"))
    docs = docs.alias("d")
    text_hash = F.xxhash64(F.coalesce(F.col(f"d.{text_col}"), F.lit("")))
    same = F.col(f"d.{id_col}").eqNullSafe(F.col("k.id")) & (text_hash == F.col("k.text_hash"))
    return docs.join(kept, same, "left_semi")
