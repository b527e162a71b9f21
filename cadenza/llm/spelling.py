"""Spelling variants: rare words one edit away from a much more frequent one.

Words of one length form blocks, stored as matrices of letter counts. The product of
two blocks gives the squared distance of every pair. One replaced letter makes it two
and one inserted letter one, so only pairs up to that are compared letter by letter.
Blocks are kept apart by the same bound on a few groups of letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import checkpoint_dir

RUN = re.compile(rb"[a-z\xC0-\xFF]+")
#: Distinct words a task holds before it passes on their counts.
HELD_WORDS = 500_000
#: Words of a block, fewer where they are long.
BLOCK, BLOCK_CHARS = 2048, 1 << 20
#: Pairs of blocks that a task compares.
PAIRS_IN_TASK = 64
#: Letters in groups of about equal frequency in European languages; all others form a group too.
GROUPS = ("ehkoqw", "agnptxz", "dfirvy")


def word_counts(docs: DataFrame, min_chars: int = 6, text_col: str = "text") -> DataFrame:
    """Occurrences ``n`` of every word of at least ``min_chars`` letters in whole texts.

    A word is a maximal run of Latin letters (A to Z, and the characters from U+00C0 to
    U+00FF). Only A to Z are lower-cased. Null texts have no words.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counted() -> pd.DataFrame:
            words = [w for w in found if len(w) >= min_chars]
            return pd.DataFrame({"word": pd.Series([w.decode("latin-1") for w in words], dtype=object),
                                 "n": np.fromiter((found[w] for w in words), np.int64, len(words))})

        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                # Other characters become question marks, which end a word too.
                found.update(RUN.findall((text or "").encode("latin-1", "replace").lower()))
            if len(found) > HELD_WORDS:
                yield counted()
                found.clear()
        yield counted()

    return (docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each word (a row of Latin-1 codes) has each letter."""
    cells = np.arange(len(codes))[:, None] * 256 + codes
    counts = np.bincount(cells.ravel(), minlength=256 * len(codes)).reshape(-1, 256)
    # Single precision is exact while sums of products stay below 2 ** 24.
    return counts.astype(np.float32 if codes.shape[1] < 2048 else np.float64)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between all rows of two blocks of letter counts, as one matrix product."""
    shared = np.flatnonzero(a.any(0) & b.any(0))
    ones = np.ones((max(len(a), len(b)), 1), a.dtype)
    left = np.hstack([a[:, shared], (a * a).sum(1, keepdims=True), ones[: len(a)]])
    right = np.hstack([-2 * b[:, shared], ones[: len(b)], (b * b).sum(1, keepdims=True)])
    return left @ right.T


def one_edit_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words one edit apart; words of ``right`` are as long, or one letter longer."""
    i, j = np.nonzero(squared_distances(letter_counts(left), letter_counts(right)) <= 2)
    length, longer = left.shape[1], right.shape[1] - left.shape[1]
    edits = np.zeros(len(i), bool)
    step = max(1, (1 << 24) // max(length, 1))
    for at in range(0, len(i), step):
        x, y = left[i[at: at + step]], right[j[at: at + step]]
        if longer:
            before = np.logical_and.accumulate(x == y[:, :-1], axis=1).sum(1)
            after = np.logical_and.accumulate((x == y[:, 1:])[:, ::-1], axis=1).sum(1)
            edits[at: at + step] = before + after >= length
        else:
            edits[at: at + step] = (x != y).sum(1) == 1
    return i[edits], j[edits]


def _texts(codes: np.ndarray, places: np.ndarray) -> pd.Series:
    return pd.Series([codes[k].tobytes().decode("latin-1") for k in places], dtype=object)


def _partners() -> list[tuple[int, ...]]:
    """Changes of the group counts that one edit can make, each pair of blocks listed once."""
    unit = np.eye(len(GROUPS) + 1, dtype=int)
    moved = [unit[i] - unit[j] for i in range(len(unit)) for j in range(i)]
    return [tuple(map(int, change)) for change in (0 * unit[0], *moved, *unit)]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart: ``word``, ``n``, ``near`` and ``near_n``, each pair both ways.

    ``words`` is a stored table of distinct ``word``s of Latin-1 letters and their count ``n``.
    Words with equally many letters of each group, and so of one length, form a block. One
    edit adds a letter to one group or moves it to another, so a block meets only its few
    neighbours. Blocks are divided where they would be too large for a task.
    """
    in_groups = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in GROUPS]
    cell = F.array(*in_groups, F.length("word") - sum(in_groups, F.lit(0)))
    placed = words.select("word", "n", F.length("word").alias("length"), cell.alias("cell")).checkpoint()
    in_block = F.greatest(F.lit(1), F.least(F.lit(BLOCK), F.floor(F.lit(BLOCK_CHARS) / F.first("length"))))
    cells = placed.groupBy("cell").agg(F.ceil(F.count("*") / in_block).cast("int").alias("blocks")).checkpoint()

    def store(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"cell": block["cell"][:1], "block": block["block"][:1], "length": block["length"][:1],
                             "ns": [block["n"].to_numpy("<i8").tobytes()], "codes": ["".join(block["word"]).encode("latin-1")]})

    dealt = placed.join(cells, "cell").withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    stored = (dealt.select("cell", "block", "length", "word", "n").groupBy("cell", "block")
              .applyInPandas(store, "cell array<int>, block int, length int, ns binary, codes binary").checkpoint())
    changes = F.explode(F.array(*[F.array(*map(F.lit, change)) for change in _partners()])).alias("change")
    met = (stored.select(F.col("cell").alias("left_cell"), F.col("block").alias("left_block"), F.col("length").alias("left_length"),
                         F.col("ns").alias("left_ns"), F.col("codes").alias("left_codes"), changes)
           .withColumn("cell", F.zip_with("left_cell", "change", lambda x, y: x + y)).join(cells, "cell")
           .withColumn("same_cell", F.col("cell") == F.col("left_cell"))
           .withColumn("block", F.explode(F.sequence(F.when(F.col("same_cell"), F.col("left_block")).otherwise(0), F.col("blocks") - 1)))
           .withColumn("itself", F.col("same_cell") & (F.col("block") == F.col("left_block")))
           .select("cell", "block", "itself", "left_length", "left_ns", "left_codes"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                left = np.frombuffer(pair.left_codes, np.uint8).reshape(-1, pair.left_length)
                right = np.frombuffer(pair.codes, np.uint8).reshape(-1, pair.length)
                i, j = one_edit_pairs(left, right)
                if pair.itself:
                    i, j = i[i < j], j[i < j]
                yield pd.DataFrame({"word": _texts(left, i), "n": np.frombuffer(pair.left_ns, "<i8")[i],
                                    "near": _texts(right, j), "near_n": np.frombuffer(pair.ns, "<i8")[j]})

    # Comparing takes long for the few bytes of a block, so the pairs are dealt out evenly.
    n_tasks = met.count() // PAIRS_IN_TASK + 1
    found = (met.join(stored, ["cell", "block"]).repartition(n_tasks)
             .mapInPandas(compare, "word string, n long, near string, near_n long"))
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return found.select(F.inline(both))


def spelling_forms(docs: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5,
                   text_col: str = "text") -> DataFrame:
    """Every frequent enough word with the usual form that it is a variant of.

    Columns: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Words of at
    least ``min_chars`` letters and ``min_count`` occurrences take part. The most
    frequent word one edit away (ties: the first in code-point order) is the form if it
    occurs at least ``ratio`` times as often, otherwise ``form`` is null. ``root`` is
    where forms of forms end, the word itself if it has none. Repeated rows count each
    time; without words the result is empty.
    """
    checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, min_chars, text_col).where(F.col("n") >= min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")).checkpoint()
    # Counts grow along forms, so there are no circles; each step doubles the distance looked ahead.
    ahead = judged.where("form IS NOT NULL").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        ahead = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            break
    return judged.join(ahead, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
