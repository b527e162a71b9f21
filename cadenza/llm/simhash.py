"""Groups of documents whose SimHash fingerprints differ in few bits.

A fingerprint has one bit for each bit of its shingles' hashes: 1 if more than half of
the hashes have it. Fingerprints within the radius agree on most of their eight parts,
so they meet in a bucket of those that share such a choice of parts. Buckets are
compared in vertical layout: one long integer holds the same bit of many fingerprints,
and a few carry-save counters hold all their distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cadenza.llm.components import connected_components
from cadenza.session import checkpoint_dir

BITS, PARTS = 64, 8
SEED = 42
#: Rows compared in one go; a bucket is never divided and holds at most 2 ** (8 * radius) fingerprints.
COMPARED = 1 << 17


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words, repeats included; of all words if there are fewer.

    A to Z count as lower case. Words are separated by spaces and the control
    characters tab to carriage return.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    size = min(words, len(found))
    runs = map(b" ".join, zip(*(found[i:] for i in range(size))))
    return np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), np.uint64, len(found) - size + 1)


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The fingerprint of each text; ``sizes`` says how many of the hashes are whose. Texts without any get 0."""
    out = np.zeros(len(sizes), np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return out
    # Bytes count eight bits side by side, for up to 255 hashes before they are added up.
    chunks = -(-sizes[filled] // 255)
    first_chunk = np.cumsum(chunks) - chunks
    within = np.arange(chunks.sum()) - np.repeat(first_chunk, chunks)
    starts = np.repeat(np.cumsum(sizes[filled]) - sizes[filled], chunks) + 255 * within
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), starts)
        counts = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), first_chunk)
        ahead = 2 * counts > sizes[filled, None]
        out[filled] |= (ahead.astype(np.uint64) << (np.arange(8, dtype=np.uint64) * np.uint64(8) + np.uint64(bit))).sum(1, dtype=np.uint64)
    return out


def fingerprint(text: Column, words: int = 3) -> Column:
    """The SimHash of a text as a long; 0 for a text without words, null included."""
    @F.pandas_udf("long")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            hashes = [shingle_hashes(t, words) for t in texts]
            sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
            joined = np.concatenate(hashes) if len(hashes) else np.zeros(0, np.uint64)
            yield pd.Series(majority_bits(joined, sizes).view(np.int64))

    return sign(text)


def _planes(prints: np.ndarray) -> list[int]:
    """Integer k holds bit k of every fingerprint, the first one's in its lowest place."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little")
    return [int.from_bytes(row.tobytes(), "little") for row in packed]


def _as_int(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def near_pairs(prints: np.ndarray, buckets: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs within one bucket that differ in at most ``radius`` bits.

    Rows of a bucket must be adjacent. Every row is compared with the row ``step``
    places on, for growing steps; rows leave once their bucket is too short for more.
    """
    rows = np.arange(len(prints))
    pairs = [(rows[:0], rows[:0])]
    n_counters = radius.bit_length()
    step = 1
    while True:
        if step & (step - 1) == 0:
            _, run, length = np.unique(buckets[rows], return_inverse=True, return_counts=True)
            rows = rows[length[run] > step]
            if not len(rows):
                break
            planes = _planes(prints[rows])
        alive = _as_int(buckets[rows[:-step]] == buckets[rows[step:]])
        counters, over = [0] * n_counters, 0
        for plane in planes:
            if not alive:
                break
            carry = plane ^ (plane >> step)
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            over |= carry
            beyond, equal = 0, -1
            for i in reversed(range(n_counters)):
                if radius >> i & 1:
                    equal &= counters[i]
                else:
                    beyond, equal = beyond | (equal & counters[i]), equal & ~counters[i]
            alive &= ~(over | beyond)
        if alive:
            found = np.frombuffer(alive.to_bytes(len(rows) // 8 + 1, "little"), np.uint8)
            found = np.flatnonzero(np.unpackbits(found, bitorder="little"))
            pairs.append((rows[found], rows[found + step]))
        step += 1
    return np.concatenate([a for a, _ in pairs]), np.concatenate([b for _, b in pairs])


def near_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """All pairs (``a``, ``b``) of different fingerprints that differ in at most ``radius`` bits.

    ``prints`` holds distinct longs in its column ``print``. Two within the radius agree
    on at least ``8 - radius`` of their eight parts. A fingerprint goes to one bucket for
    each such choice, so the rows grow with the fingerprints, not with their pairs.
    """
    width = BITS // PARTS
    masks = []
    for parts in combinations(range(PARTS), PARTS - radius):
        mask = sum(((1 << width) - 1) << (width * p) for p in parts)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    keys = [F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def pairs(buckets: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
            a, b = near_pairs(prints.view(np.uint64), buckets, radius)
            a, b = prints[a], prints[b]
            return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()

        held, n_held = [], 0
        for batch in batches:
            held.append(batch)
            n_held += len(batch)
            if n_held < COMPARED:
                continue
            rows = pd.concat(held)
            buckets, values = rows["bucket"].to_numpy(np.int64), rows["print"].to_numpy(np.int64)
            last = int(np.searchsorted(buckets, buckets[-1]))  # may go on in the next batch
            yield pairs(buckets[:last], values[:last])
            held = [rows.iloc[last:]]
            n_held = len(held[0])
        if held:
            rows = pd.concat(held)
            yield pairs(rows["bucket"].to_numpy(np.int64), rows["print"].to_numpy(np.int64))

    return (prints.select(F.explode(F.array(*keys)).alias("bucket"), "print").repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(compare, "a long, b long").distinct())


def fingerprint_groups(docs: DataFrame, radius: int = 2, words: int = 3, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The SimHash group of every row: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints over ``words``-word shingles differ in at
    most ``radius`` bits; ``component_id`` is the smallest id that links lead to. Equal
    fingerprints are one node however many documents share them. Texts without words,
    null included, have fingerprint zero, which is linked like any other. Repeated rows
    repeat; a group whose ids are all null has a null ``component_id``.
    """
    checkpoint_dir(docs.sparkSession)
    signed = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), words).alias("print")).checkpoint()
    nodes = signed.groupBy("print").agg(F.min("id").alias("id")).checkpoint()
    roots = connected_components(near_fingerprints(nodes.select("print"), radius))
    rooted = (nodes.join(roots, nodes["print"] == roots["node"], "left")
              .select("print", "id", F.coalesce("root", "print").alias("root")).checkpoint())
    names = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = rooted.select("print", "root").join(names, "root").select("print", "component_id").checkpoint()
    return signed.join(groups, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
