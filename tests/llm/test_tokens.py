"""Word-by-word tokenization against the tokenizers library on whole texts."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarifa.llm import tokens
from tarifa.llm.bpe import ChunkTokenizer
from tarifa.llm.tokens import WordTokenizer, tokenizer_file, word_keys


def mirrored_words() -> list[str]:
    """Two made-up words whose letters are swapped in a pattern that cancels out in polynomial hashes."""
    pattern = "a"
    while len(pattern) < 1024:
        pattern += pattern.translate(str.maketrans("ab", "ba"))
    return [pattern, pattern.translate(str.maketrans("ab", "ba"))]


TEXTS = ["", "Hello, world!  It's 9 o'clock.\n\n\tdef f(x): return x", " ".join(mirrored_words()), "naïve über 東京   x" * 9, "", "same same same", "z" * 700]


def encode(tokenizer: WordTokenizer, texts: list[str]) -> list[list[int]]:
    encoded = [t.encode() for t in texts]
    offsets = np.cumsum([0] + [len(t) for t in encoded])
    ids, bounds = tokenizer.encode(np.frombuffer(b"".join(encoded), np.uint8), offsets)
    return [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)]


@pytest.mark.parametrize("kind", [WordTokenizer, ChunkTokenizer])
@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("window", [16, 1 << 18])
def test_ids_equal_the_library(monkeypatch, kind, file, window):
    monkeypatch.setattr(tokens, "WINDOW_BYTES", window)
    library = Tokenizer.from_file(tokenizer_file(file))
    library.no_truncation()
    library.no_padding()
    tokenizer = kind(tokenizer_file(file))
    for texts in (TEXTS, TEXTS[::-1], [""], []):
        assert encode(tokenizer, texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_with_the_same_hash_stay_apart(monkeypatch):
    def few_keys(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, checks = word_keys(data, starts)
        return keys % np.uint64(3), checks

    monkeypatch.setattr(tokens, "word_keys", few_keys)
    path = tokenizer_file("word_bpe_49k.json")
    library, tokenizer = Tokenizer.from_file(path), WordTokenizer(path)
    for _ in range(2):
        assert encode(tokenizer, TEXTS) == [library.encode(t, add_special_tokens=False).ids for t in TEXTS]


def test_mirrored_words_have_different_hashes():
    data = np.frombuffer("".join(mirrored_words()).encode(), np.uint8)
    keys, checks = word_keys(data, np.array([0, 1024]))
    assert keys[0] != keys[1] and checks[0] != checks[1]
