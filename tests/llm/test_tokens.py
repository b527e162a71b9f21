"""Piecewise encoding equals the tokenizer library on random made-up strings."""

from __future__ import annotations

import random

import pytest

from cadenza.llm.tokens import PieceEncoder, tokenizer_path

#: White space, control characters, letters that change when lower-cased, marks, symbols and other scripts.
CHARACTERS = [*"abXYZ09 .,!'-_()#\n\t\r", "\x00", "\x1c", "\x1f", "\x7f", "\x85", "\xa0", " ", "‍", *"İıĞşßÉéǅΣς", "̀", "̇",
              "ั", *"中文漢あกह¿»—€²🙂", "<|endoftext|>", "SİPARİŞİ."]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(name):
    encoder, rng = PieceEncoder(tokenizer_path(name)), random.Random(4)
    texts = ["".join(rng.choices(CHARACTERS, k=rng.randint(0, 14))) for _ in range(10_000)]
    assert [t for t in texts if encoder.encode(t) != encoder.library_ids(t)] == []
