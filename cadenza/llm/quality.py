"""Keep or reject documents: fixed rules, then a trained quality model.

The model is a logistic regression on hashed word and character n-grams. It is
fitted on labelled rows, calibrated on rows held back from the fit, and applied
in Arrow batches with a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.logistic import fit_calibration, fit_sparse, sigmoid
from cadenza.llm.text_arrays import TextGroup, sums_by_text, text_groups

BITS = 18
CHAR_GRAM = 3
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 5
_SYMBOL = np.isin(np.arange(128), [ord(c) for c in SYMBOLS])
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint64)


@dataclass(frozen=True)
class QualityModel:
    """Feature weights with the intercept and the calibration of their sum."""

    weights: np.ndarray
    intercept: float
    slope: float
    offset: float

    def probability(self, group: TextGroup) -> np.ndarray:
        score = np.full(len(group.texts), self.intercept)
        for features, bounds in feature_runs(group):
            count = np.maximum(bounds[1] - bounds[0], 1)
            total = np.concatenate([[0], np.cumsum(self.weights[features])])
            score += (total[bounds[1]] - total[bounds[0]]) / count
        return sigmoid(self.slope * score + self.offset)


def feature_runs(group: TextGroup) -> Iterator[tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]]:
    """Hashed features of each kind, and where each text's own begin and end."""
    codes = group.codes.astype(np.uint64)
    count = max(len(codes) - CHAR_GRAM + 1, 0)
    hashed = np.zeros(count, np.uint64)
    for i in range(CHAR_GRAM):
        hashed = (hashed + codes[i: count + i]) * _MULTIPLIERS[i]
        hashed ^= hashed >> np.uint64(31)
    last = np.maximum(group.text_start[1:] - CHAR_GRAM + 1, group.text_start[:-1])
    yield (hashed >> np.uint64(7)) % np.uint64(1 << BITS), (np.minimum(group.text_start[:-1], count), np.minimum(last, count))
    yield group.word_hash >> np.uint64(64 - BITS), (group.first_word[:-1], group.first_word[1:])
    start, pairs = group.windows(2)
    bounds = np.searchsorted(start, group.first_word)
    yield pairs >> np.uint64(64 - BITS), (bounds[:-1], bounds[1:])


def train_quality(texts: list[str], labels: np.ndarray) -> QualityModel:
    """Fit on four fifths of the rows and calibrate on the rest."""
    features, values, counts = [], [], []
    for group in text_groups(texts):
        runs = list(feature_runs(group))
        for i in range(len(group.texts)):
            kinds = [np.unique(f[a[i]: b[i]], return_counts=True) for f, (a, b) in runs]
            features += [k[0].astype(np.int32) for k in kinds]
            values += [k[1].astype(np.float32) / max(int(k[1].sum()), 1) for k in kinds]
            counts.append(sum(len(k[0]) for k in kinds))
    features, values = np.concatenate(features), np.concatenate(values)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    fit_rows = max(1, len(labels) * 4 // 5)
    end = bounds[fit_rows]
    weights, intercept = fit_sparse(features[:end], values[:end], bounds[: fit_rows + 1], labels[:fit_rows], 1 << BITS, 1e-6, 80, 1.0)
    held = sums_by_text(weights[features] * values, bounds)[fit_rows:] + intercept
    return QualityModel(weights, intercept, *fit_calibration(held, labels[fit_rows:]))


def quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 4000, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Train on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Without any label the model is neutral and finds every document good.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .withColumn("order", F.xxhash64("id")).orderBy("order", "id").limit(max_rows))
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "id").withColumn("all", F.lit(0)))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "id", "text"]).head(max_rows)
        model = train_quality(rows["text"].to_list(), rows["label"].to_numpy())
        return pd.DataFrame({"weights": [model.weights.astype("<f4").tobytes()], "intercept": [model.intercept],
                             "slope": [model.slope], "offset": [model.offset]})

    found = rows.groupBy("all").applyInPandas(fit, "weights binary, intercept double, slope double, offset double").first()
    if found is None:
        return QualityModel(np.zeros(1 << BITS), 40.0, 1.0, 0.0)
    return QualityModel(np.frombuffer(found.weights, "<f4").astype(float), found.intercept, found.slope, found.offset)


def repeated_words(group: TextGroup, words: int = WINDOW) -> np.ndarray:
    """Words per text that lie in a run of ``words`` words found more than once in it."""
    start, hashes = group.windows(words)
    keys = hashes ^ (group.word_text[start].astype(np.uint64) * _MULTIPLIERS[0] << np.uint64(20))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = start[order[np.append(same, False) | np.insert(same, 0, False)]] if len(order) else start
    edges = np.bincount(again, minlength=len(group.word_start) + 1)[: len(group.word_start) + 1]
    ends = np.bincount(again + words, minlength=len(group.word_start) + 1)[: len(group.word_start) + 1]
    covered = np.cumsum(edges - ends)[: len(group.word_start)] > 0
    return sums_by_text(covered, group.first_word)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = text.split("\n")
    if len(set(lines)) == len(lines):
        return 0
    lines = [line for line in lines if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def judge_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5, min_words: int = 10,
                  max_repeated: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict for every row.

    Returns id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeated`` percent of them in repeated five-word runs), ``kept`` and
    ``quality``, the model's probability of a good text. A null text has no words.
    """
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].to_list()
            for group in text_groups(texts):
                n_words, again = group.n_words, repeated_words(group)
                failed = (n_words < min_words) | (100 * again > max_repeated * n_words)
                quality = model.probability(group)
                yield pd.DataFrame({
                    "id": batch["id"].iloc[group.first: group.first + len(group.texts)].array,
                    "n_words": n_words,
                    "word_chars": sums_by_text(group.word_end - group.word_start, group.first_word),
                    "n_symbols": sums_by_text(_SYMBOL[np.minimum(group.codes, 127)], group.text_start),
                    "n_dup_lines": [repeated_lines(t) for t in group.texts], "n_repeat_words": again,
                    "base_failed": failed, "kept": ~failed & (quality >= threshold), "quality": quality})

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInPandas(judge, f"id {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                "n_repeat_words long, base_failed boolean, kept boolean, quality double")
            .withColumnRenamed("id", id_col))
