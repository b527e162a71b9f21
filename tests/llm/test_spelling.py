"""Spelling variants against brute force on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from cadenza.llm import spelling
from cadenza.llm.spelling import one_edit_pairs, spelling_forms, word_counts

SCHEMA = "doc_id long, text string, word int, n string"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_words_are_runs_of_latin_letters(spark):
    rows = [(1, "Straße-STRASSE naïve中文naïve ÉCOLE it's x_y", 1, "a"), (2, None, 1, "a"), (3, "", None, None), (1, "straße", 1, "a")]
    got = {r.word: r.n for r in word_counts(spark.createDataFrame(rows, SCHEMA), min_chars=5).collect()}
    assert got == {"straße": 2, "strasse": 1, "naïve": 2, "École": 1}


def test_forms_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 16)  # several blocks of each length
    rng = random.Random(3)
    counts = Counter({"necessary": 900, "neccessary": 100, "neccesary": 20, "necesary": 7, "letters": 50, "lettres": 50})
    for _ in range(150):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(6, 8)))
        counts[word] += rng.choice([3, 5, 6, 25, 26, 130])
    long_word = "ab" * 3000  # made up, far longer than any real word
    counts.update({long_word: 30, long_word + "c": 5})
    rows = [(i, " ".join([w] * n), None, None) for i, (w, n) in enumerate(counts.items())]
    got = {r.word: tuple(r) for r in spelling_forms(spark.createDataFrame(rows, SCHEMA)).collect()}
    words = {w: n for w, n in counts.items() if n >= 5}
    near = {w: sorted((o for o in words if one_edit(w, o)), key=lambda o: (-words[o], o)) for w in words}
    form = {w: near[w][0] if near[w] and words[near[w][0]] >= 5 * n else None for w, n in words.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    assert got == {w: (w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert got["neccesary"][1:3] == ("neccessary", "necessary")


def test_anagrams_are_not_near():
    codes = np.frombuffer(b"listensilentlistem", np.uint8).reshape(3, 6)
    i, j = one_edit_pairs(codes, codes)
    assert {(a, b) for a, b in zip(i.tolist(), j.tolist()) if a < b} == {(0, 2)}


def test_no_words(spark):
    for rows in ([], [(1, None, None, None), (2, "few", 1, "x")]):
        assert spelling_forms(spark.createDataFrame(rows, SCHEMA)).collect() == []
