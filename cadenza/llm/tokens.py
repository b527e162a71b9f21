"""Token ids of whole texts, and token counts through a cache of text digests.

Tokenizer files of the ``tokenizers`` library split text before they merge
characters, and no piece runs from a visible character into white space. Texts are
therefore cut there, each distinct piece is encoded once per worker process, and
the ids are joined. The result equals encoding the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import checkpoint_dir
from cadenza.sources import fs

CACHED_PIECES = 700_000
CACHED_LENGTH = 48
#: White space with the visible characters after it.
PIECE = re.compile(r"\s*\S+|\s+\Z")
#: ASCII punctuation after a letter or digit starts a new piece in every supported split rule.
PUNCTUATION = re.compile(r"(?<=[^\W_])(?=[!-/:-@\[-`{-~])")

#: Texts with these are encoded whole. Lower-casing turns the dotted capital I into a letter and a
#: mark, which belongs to the punctuation after it. Python alone takes the separators for white space.
UNDIVIDED = re.compile("[\u0130\x1c-\x1f]")


class PieceEncoder(dict):
    """Ids of the pieces of a text, as little-endian 32-bit integers, by the text after a space."""

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.parts: dict[str, bytes] = {}

    def library_ids(self, text: str) -> bytes:
        import numpy as np
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def part(self, text: str) -> bytes:
        ids = self.parts.get(text)
        if ids is None:
            ids = self.library_ids(text)
            if len(text) <= CACHED_LENGTH:
                if len(self.parts) >= CACHED_PIECES:
                    self.parts.clear()
                self.parts[text] = ids
        return ids

    def piece(self, text: str) -> bytes:
        if "<|" in text:  # may be a special token, which the library finds before it splits
            return self.library_ids(text)
        return b"".join(map(self.part, PUNCTUATION.split(text)))

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise ValueError("white space before a space")
        ids = b"".join(map(self.piece, PIECE.findall(" " + word)))
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, four bytes each."""
        if UNDIVIDED.search(text):
            return self.library_ids(text)
        first, *words = text.split(" ")
        try:
            if not first or first[-1].isspace():
                raise ValueError("white space before a space")
            return b"".join([*map(self.piece, PIECE.findall(first)), *map(self.__getitem__, words)])
        except ValueError:
            return b"".join(map(self.piece, PIECE.findall(text)))


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per worker process, kept from task to task."""
    return PieceEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_digest(path: str) -> str:
    """Identifies the tokenizer's version: a digest of its file."""
    import hashlib
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Count every text's tokens; return id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``cache`` is a Parquet folder of counts by tokenizer digest and text digest. Texts
    are normalised only by reading null as empty, because any other change could alter
    the count. Digests without a stored count are encoded once, whatever the number of
    copies, and appended before the result is read; it is made if missing. One result
    row per input row; repeated rows repeat.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    version = tokenizer_digest(tokenizer)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    rows = keyed.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes")).checkpoint()

    def stored() -> DataFrame:
        return (spark.read.schema("digest binary, n_tokens long, tokenizer string").parquet(cache)
                .where(F.col("tokenizer") == version).select("digest", "n_tokens"))

    firsts = rows.groupBy("digest").agg(F.min("id").alias("id"))
    if fs.exists(spark, cache):
        firsts = firsts.join(stored(), "digest", "left_anti")
    misses = keyed.alias("k").join(
        firsts.alias("f").hint("shuffle_hash"),
        (F.col("k.digest") == F.col("f.digest")) & F.col("k.id").eqNullSafe(F.col("f.id")), "left_semi")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(tokenizer)
        for batch in batches:
            yield pd.DataFrame({"digest": batch["digest"],
                                "n_tokens": [len(encoder.encode(t)) // 4 for t in batch["text"]]})

    (misses.select("digest", "text").mapInPandas(encode, "digest binary, n_tokens long")
     .groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))
     .withColumn("tokenizer", F.lit(version)).write.mode("append").parquet(cache))
    return rows.join(stored(), "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
