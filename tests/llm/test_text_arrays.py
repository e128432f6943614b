"""Suffix arrays, word hashing and the word encoder against plain Python."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest

from savorank.llm.quality_rules import text_measures
from savorank.llm.suffix_array import maximal_repeats, suffix_array
from savorank.llm.text_hashing import shingle_sets, text_buffer
from savorank.llm.token_files import WordEncoder


def test_suffix_array_and_maximal_repeats():
    rng = np.random.default_rng(5)
    for _ in range(60):
        parts = [rng.integers(0, 3, rng.integers(0, 22)).tolist() for _ in range(rng.integers(1, 4))]
        offsets = np.cumsum([0] + [len(p) for p in parts])
        symbols = np.array(sum(parts, []), np.uint64)
        suffixes = {int(offsets[k]) + j: tuple(p[j:]) for k, p in enumerate(parts) for j in range(len(p))}
        array, shared = suffix_array(symbols, offsets)
        assert [suffixes[i] for i in array.tolist()] == sorted(suffixes.values())
        for i in range(1, len(array)):
            assert shared[i] == len(os.path.commonprefix([suffixes[array[i]], suffixes[array[i - 1]]]))
        places: dict = {}
        for at, suffix in suffixes.items():
            for n in range(2, len(suffix) + 1):
                places.setdefault(suffix[:n], set()).add(at)
        opens = set(offsets.tolist())
        expected = set()
        for text, found in places.items():
            right = {suffixes[p][len(text)] if len(suffixes[p]) > len(text) else ("end", p) for p in found}
            left = {("start", p) if p in opens else int(symbols[p - 1]) for p in found}
            if len(found) > 1 and len(right) > 1 and len(left) > 1:
                expected.add((len(text), tuple(sorted(found))))
        assert {(n, tuple(sorted(p.tolist()))) for n, p in maximal_repeats(symbols, offsets, 2)} == expected


def test_text_measures():
    texts = ["", None, "  \n ", "one", "a b c a b c a b c", "Line one\nline two\nLine one\n\nLine one", "é ü # * é ü # *",
             "w" * 5000 + " x " * 3000]
    data, offsets = text_buffer(pa.array(texts))
    measures = [m.tolist() for m in text_measures(data, offsets)]
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        repeated = {j + k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 99 else set(range(1, 3001))
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert [m[i] for m in measures[:5]] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]
    assert measures[6][4] == 6 and measures[5][4] == 9  # "a b c a b c" repeats, and the repeats cover all words


def test_shingles_of_short_texts():
    short, same, other, empty = shingle_sets(pa.array(["Two Words", "two  words", "words two", None]), 5)
    assert len(short) == 1 and short == same and short != other and not len(empty)


def test_word_encoder_equals_the_tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("needs TOKENIZER_DIR")
    with open(f"{folder}/word_bpe_49k.json", encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    texts = ["", "Plain words, and more.", "don't 'sx x's ... a1b2 ½ x²", "ÉTÉ naïve é ΑΣ İx ﬁ", "a\tb　c d\n\ne", "中文 😀!"]
    tokens, offsets = encoder.encode(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert tokens[start:end].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
