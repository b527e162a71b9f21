"""Toxicity scores for texts whose words may be disguised.

A disguised word (symbols for letters, characters set apart, letters repeated) is
a noisy version of the one meant. Its possible readings form a lattice, and a
character language model of the whole corpus picks the likeliest path through it.
The restored text is scored by a logistic regression on the word parts that mark
toxic documents among the labelled ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.logistic import fit_calibration, fit_sparse, sigmoid
from cadenza.llm.text_arrays import TextGroup, text_groups

#: Letters that a character may stand for.
READINGS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i",
}
#: Characters put between letters to set them apart.
SEPARATORS = ".-_*~'`^,:;/\\#%&=​­"
#: Symbols that also end or follow plain words.
PUNCTUATION = "!|+("
#: Costs in nats: a symbol read as a letter, a separator (or punctuation at the end) dropped, another symbol dropped inside a word and at its end.
SUBSTITUTED, DROPPED, NOISE, TRAILING = 0.2, 0.1, 10.0, 5.0
SYMBOLS = 64
BITS = 19
GRAMS = (4, 5)
_MULTIPLIERS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]
_LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x3000)), bool, 0x3000)
_MARKS = np.isin(np.arange(0x3000), [ord(c) for c in [*READINGS, *SEPARATORS]])
_READABLE = np.isin(np.arange(0x3000), [ord(c) for c in READINGS])


def letters(codes: np.ndarray) -> np.ndarray:
    """Whether each code point is a letter; all from U+3000 on count as letters."""
    return (codes >= 0x3000) | _LETTERS[np.minimum(codes, 0x2FFF)]


def symbols(codes: np.ndarray) -> np.ndarray:
    """Letters as 1 to 63 (a to z have their own number), everything else as 0."""
    plain = codes - np.uint32(97)
    return np.where(letters(codes), np.where(plain < 26, plain + 1, 27 + codes % 37), 0).astype(np.int64)


def count_trigrams(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each run of three symbols occurs in all texts of the corpus.

    The table has one cell for each run, so it does not grow with the corpus.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS ** 3, np.int64)
        for batch in batches:
            for group in text_groups([t.lower() for t in batch["text"]]):
                s = symbols(group.codes)
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(total))
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "n": total[cells]})

    cells = (docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
             .mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(SYMBOLS ** 3, np.int64)
    out[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return out


@dataclass
class Restorer:
    """Finds disguised words and reads them under a character language model."""

    trigrams: np.ndarray
    readings: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        seen = self.trigrams.reshape(SYMBOLS ** 2, SYMBOLS)
        # Unseen runs get a share of the letter's overall frequency.
        overall = (seen.sum(0) + 1) / (seen.sum() + SYMBOLS)
        self.cost = -np.log((seen + 5 * overall) / (seen.sum(1, keepdims=True) + 5))

    def options(self, word: str) -> list[list[tuple[str, float]]]:
        """For each place of the word, what it may stand for and at what cost."""
        out, i = [], 0
        last = max((k for k, c in enumerate(word) if c.isalpha() or c in READINGS), default=-1)
        while i < len(word):
            end = i + 1
            while end < len(word) and word[end] == word[i]:
                end += 1
            char, run = word[i], end - i
            if char.isalpha():
                out.append([(char, 0.0), (char * 2, 0.0)] if run > 2 else [(char * run, 0.0)])
            elif char in READINGS and run < 3:
                dropped = NOISE if end <= last else DROPPED if char in PUNCTUATION else TRAILING
                out.append([(r * run, SUBSTITUTED) for r in READINGS[char]] + [("", dropped)])
            elif char in SEPARATORS or char in READINGS:
                out.append([("", DROPPED)])
            else:
                out.append([(" ", 0.0)])
            i = end
        return out

    def read(self, word: str) -> str:
        """The likeliest reading: Viterbi over the last two symbols of each path."""
        if (known := self.readings.get(word)) is not None:
            return known
        paths = {(0, 0): (0.0, "")}
        for options in [*self.options(word), [(" ", 0.0)]]:
            reached: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, text) in paths.items():
                for emitted, extra in options:
                    x, y, total = a, b, cost + extra
                    for s in symbols(np.array([ord(c) for c in emitted], np.uint32)).tolist():
                        total += float(self.cost[x * SYMBOLS + y, s])
                        x, y = y, s
                    if total < reached.get((x, y), (math.inf, ""))[0]:
                        reached[x, y] = (total, text + emitted)
            paths = reached
        best = min(paths.values())[1].strip()
        if len(word) <= 64:
            if len(self.readings) > 200_000:
                self.readings.clear()
            self.readings[word] = best
        return best

    def suspects(self, group: TextGroup) -> list[tuple[int, int]]:
        """First and last word of every disguised word or run of single letters and symbols read as such."""
        codes = group.codes
        letter = letters(codes)
        small = np.minimum(codes, 0x2FFF)
        marked = _MARKS[small[:-1]] & letter[1:] & (codes[:-1] < 0x3000)
        tripled = np.append((codes[:-2] == codes[1:-1]) & (codes[1:-1] == codes[2:]) & letter[2:], False) if len(codes) > 2 else marked & False
        places = np.flatnonzero(marked | tripled[: len(marked)])
        words = np.searchsorted(group.word_start, places, "right") - 1
        readable = _READABLE[small]
        mixed = np.unique(np.searchsorted(group.word_start, np.flatnonzero(readable), "right") - 1)
        letters_before = np.concatenate([[0], np.cumsum(letter)])
        mixed = mixed[letters_before[group.word_end[mixed]] > letters_before[group.word_start[mixed]]]
        out = [(int(w), int(w)) for w in np.union1d(words, mixed) if w >= 0]
        single = (group.word_end - group.word_start == 1) & (letter | readable)[group.word_start]
        edges = np.flatnonzero(np.diff(single, prepend=False, append=False))
        text_of = group.word_text
        for a, b in zip(edges[0::2].tolist(), edges[1::2].tolist()):
            while b - a >= 3:  # a run may go on into the next text
                end = min(b, int(group.first_word[text_of[a] + 1]))
                if end - a >= 3 and letter[group.word_start[a:end]].any():
                    out.append((a, end - 1))
                a = end
        return sorted(out)

    def restore(self, texts: list[str]) -> list[str]:
        """Lower-case texts with every disguised word read anew; other words stay as they are."""
        out = [t.lower() for t in texts]
        for group in text_groups(list(out)):
            done: dict[int, int] = {}
            pieces: dict[int, list[str]] = {}
            for a, b in self.suspects(group):
                i = int(group.word_text[a])
                text, base = group.texts[i], int(group.text_start[i])
                start, end = int(group.word_start[a]) - base, int(group.word_end[b]) - base
                if start < done.get(i, 0):
                    continue
                word = text[start:end]
                parts = pieces.setdefault(i, [])
                parts += [text[done.get(i, 0): start], self.read("".join(word.split()) if b > a else word)]
                done[i] = end
            for i, parts in pieces.items():
                out[group.first + i] = "".join(parts) + group.texts[i][done[i]:]
        return out


def word_parts(texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's index and the hashed letter runs of its words, a boundary counting as a letter."""
    for group in text_groups(texts):
        letter = letters(group.codes)
        codes = np.where(letter, group.codes, 0).astype(np.uint64)
        runs = []
        for size in GRAMS:
            count = max(len(codes) - size + 1, 0)
            hashed, inside = np.zeros(count, np.uint64), np.ones(count, bool)
            for i in range(size):
                hashed += (codes[i: count + i] + np.uint64(size)) * _MULTIPLIERS[i]
                if 0 < i < size - 1:
                    inside &= letter[i: count + i]
            hashed ^= hashed >> np.uint64(32)
            runs.append(np.where(inside, (hashed * _MULTIPLIERS[0]) >> np.uint64(64 - BITS), 0).astype(np.int32))
        for i, (a, b) in enumerate(zip(group.text_start[:-1].tolist(), group.text_start[1:].tolist())):
            yield group.first + i, [r[max(a - 1, 0): b - 1] for r in runs]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of marking word parts (0 elsewhere), the calibrated score, and the language model's counts."""

    weights: np.ndarray
    intercept: float
    trigrams: np.ndarray

    def score(self, restored: list[str]) -> np.ndarray:
        out = np.full(len(restored), self.intercept)
        for i, runs in word_parts(restored):
            found = np.concatenate(runs)
            found = found[self.weights[found] != 0]
            if len(found):
                out[i] += self.weights[np.unique(found)].sum()
        return sigmoid(out)


def toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, parts: int = 4096,
                   min_rows: int = 3, min_evidence: float = 12.0, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled documents, chosen by a hash of their id.

    The language model counts every document. ``parts`` word parts at most are used:
    those found in ``min_rows`` toxic documents or more whose log-likelihood ratio
    exceeds ``min_evidence``. Without labels every text scores near 0.
    """
    trigrams = count_trigrams(docs, text_col)
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("int").alias("label"))
              .withColumn("order", F.xxhash64("id")).orderBy("order", "id").limit(max_rows))
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "id").select("order", "label", "text").repartition(8))

    def parts_of(batch: pd.DataFrame, restorer: Restorer) -> Iterator[tuple[int, np.ndarray]]:
        for i, runs in word_parts(restorer.restore(batch["text"].to_list())):
            yield i, np.unique(np.concatenate(runs))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, restorer = np.zeros((2, 1 << BITS), np.int64), Restorer(trigrams)
        for batch in batches:
            for i, found in parts_of(batch, restorer):
                total[batch["label"].iloc[i], found] += 1
        used = np.flatnonzero(total.any(0))
        yield pd.DataFrame({"part": used, "clean": total[0, used], "toxic": total[1, used]})

    weights = np.zeros(1 << BITS)
    size = dict(rows.groupBy("label").count().collect())
    clean_rows, toxic_rows = size.get(0, 0), size.get(1, 0)
    if not clean_rows or not toxic_rows:
        return ToxicityModel(weights, 6.0 if toxic_rows else -6.0, trigrams)
    rate, clean_rate = F.col("toxic") / toxic_rows, F.col("clean") / clean_rows
    both = (F.col("toxic") + F.col("clean")) / (toxic_rows + clean_rows)
    evidence = 2 * (F.col("toxic") * F.log(rate / both)
                    + F.when(F.col("clean") > 0, F.col("clean") * F.log(clean_rate / both)).otherwise(0.0))
    marking = (rows.mapInPandas(count, "part int, clean long, toxic long")
               .groupBy("part").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .where((F.col("toxic") >= min_rows) & (rate > clean_rate)).withColumn("evidence", evidence)
               .where(F.col("evidence") > min_evidence).orderBy(F.desc("evidence"), "part").limit(parts).toPandas())
    marks = np.zeros(1 << BITS, bool)
    marks[marking["part"].to_numpy(int)] = True

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(trigrams)
        for batch in batches:
            found = [f[marks[f]].tolist() for _, f in parts_of(batch, restorer)]
            yield pd.DataFrame({"order": batch["order"], "label": batch["label"], "parts": found})

    table = (rows.mapInPandas(marked, "order long, label int, parts array<int>").toPandas()
             .sort_values(["order", "label"], kind="stable"))
    bounds = np.concatenate([[0], np.cumsum(table["parts"].map(len))]).astype(int)
    found = np.concatenate([*table["parts"], np.zeros(0)]).astype(int)
    labelled = table["label"].to_numpy(float)
    fit_rows = max(1, len(labelled) * 4 // 5)
    end = bounds[fit_rows]
    fitted, intercept = fit_sparse(found[:end], np.ones(end), bounds[: fit_rows + 1], labelled[:fit_rows], 1 << BITS, 1e-4, 200, 0.1)
    held = np.bincount(np.repeat(np.arange(len(labelled)), np.diff(bounds)), fitted[found], len(labelled))[fit_rows:] + intercept
    slope, offset = fit_calibration(held, labelled[fit_rows:])
    return ToxicityModel(fitted * slope, intercept * slope + offset, trigrams)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic. Null counts as empty, and every text gets a score."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(model.trigrams)
        for texts in batches:
            yield pd.Series(model.score(restorer.restore(texts.to_list())))

    return score(F.coalesce(text, F.lit("")))
