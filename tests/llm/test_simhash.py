"""SimHash groups against brute force on small made-up texts."""

from __future__ import annotations

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cadenza.llm.simhash import fingerprint_groups, near_fingerprints, near_pairs

SCHEMA = "doc_id long, text string, fingerprint int, print string"
BODY = " ".join(f"Word{i} and{i % 9}" for i in range(400))
#: Made-up rows: near copies, too few words, no words, nulls, repeated rows, a very long text.
ROWS = [
    (1, BODY, 1, "x"), (2, BODY.replace("Word9 ", "other "), 1, "x"), (3, BODY.upper().lower(), 2, None), (4, None, 0, "y"),
    (5, "", 0, "y"), (6, " \t\n\x0b", None, None), (7, "two words", 3, "z"), (7, "two words", 3, "z"), (8, "TWO\rWORDS", 4, "z"),
    (9, "É stays one word", 5, "z"), (None, BODY, 6, "z"), (10, "long text " * 60_000, 7, "z"),
]


def expected_print(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(spark):
    got = sorted(fingerprint_groups(spark.createDataFrame(ROWS, SCHEMA)).collect(), key=repr)
    prints = {row: expected_print(row[1]) for row in ROWS}
    groups = {p: {p} for p in prints.values()}
    for a in list(groups):
        for b in list(groups):
            if (a ^ b).bit_count() <= 2:
                groups[a] |= groups[b]
                for p in groups[a]:
                    groups[p] = groups[a]
    smallest = {p: min(row[0] for row in ROWS if row[0] is not None and prints[row] in groups[p]) for p in groups}
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(row[0], f"{prints[row]:016x}", smallest[prints[row]]) for row in ROWS], key=repr)


def test_empty_table(spark):
    assert fingerprint_groups(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_all_near_fingerprints_are_found(spark, radius):
    rng = np.random.default_rng(5)
    bases = rng.integers(0, 1 << 63, 40, np.uint64)
    flips = [int(b) ^ sum(1 << int(k) for k in rng.choice(64, rng.integers(0, 5), replace=False)) for b in bases for _ in range(12)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in flips})
    got = {(r.a, r.b) for r in near_fingerprints(spark.createDataFrame([(v,) for v in values], "print long"), radius).collect()}
    assert got == {(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= radius}


def test_one_large_bucket_is_compared_whole():
    prints = np.arange(3000, dtype=np.uint64)
    a, b = near_pairs(prints, np.zeros(3000, np.int64), 2)
    distance = np.bitwise_count(prints[:, None] ^ prints[None, :])
    assert len(a) == np.triu(distance <= 2, 1).sum() and (np.bitwise_count(prints[a] ^ prints[b]) <= 2).all()
