"""Words and word windows of many texts at once, as numpy arrays.

A word is a run of characters other than the space and the control characters
tab to carriage return. Texts are handled whole, in groups of about a million
characters, so memory follows the longest text and not the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np

GROUP_CHARS = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))

    def run(base: np.uint64) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return run(_BASE), run(inverse)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used alone."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


@dataclass
class TextGroup:
    """Some whole texts as one array of code points; ``first`` is the first text's index."""

    first: int
    texts: Sequence[str]

    def __post_init__(self) -> None:
        self.lengths = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        joined = " ".join(self.texts) + " "
        self.codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.text_start = np.concatenate([[0], np.cumsum(self.lengths + 1)])
        space = (self.codes == 32) | (self.codes - np.uint32(9) <= 4)
        edges = np.flatnonzero(np.diff(space, prepend=True))
        self.word_start, self.word_end = edges[0::2], edges[1::2]
        #: Index of each text's first word; one entry more than there are texts.
        self.first_word = np.searchsorted(self.word_start, self.text_start)
        self.n_words = np.diff(self.first_word)

    @cached_property
    def word_text(self) -> np.ndarray:
        """Index (in this group) of the text that holds each word."""
        return np.repeat(np.arange(len(self.texts)), self.n_words)

    @cached_property
    def word_hash(self) -> np.ndarray:
        """A 64-bit hash of each word's characters."""
        size = 1 << max(20, int(len(self.codes)).bit_length())
        powers, inverses = _powers(size)
        sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum((self.codes.astype(np.uint64) + np.uint64(1)) * powers[: len(self.codes)], out=sums[1:])
        return mix((sums[self.word_end] - sums[self.word_start]) * inverses[self.word_start])

    def windows(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and 64-bit hash of every run of ``words`` words inside one text."""
        hashes = self.word_hash
        count = len(hashes) - words + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        start = np.flatnonzero(self.word_text[:count] == self.word_text[words - 1:])
        total = np.zeros(count, np.uint64)
        for i in range(words):
            total = total * _BASE + hashes[i: count + i]
        return start, mix(total[start])


def text_groups(texts: Sequence[str]) -> Iterator[TextGroup]:
    """Split texts into groups of whole texts; a very long text is a group alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > GROUP_CHARS:
            yield TextGroup(first, texts[first:i])
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield TextGroup(first, texts[first:])


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i; empty ranges give 0."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]
