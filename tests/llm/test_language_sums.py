"""Word probabilities against listing every segmentation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from shelfcast.llm.language import LanguageModel, log_probabilities
from shelfcast.llm.lattice import PieceTable, vocabulary
from shelfcast.llm.tables import tokenizer_file

PATH = tokenizer_file("piece_bpe_32k.model")


def all_ways(word, ids, prob):
    """Summed probability of all segmentations, listed one by one."""
    if not word:
        return 1.0
    return sum(
        (prob[ids[word[:n]]] if word[:n] in ids else prob[-1] if n == 1 else 0.0) * all_ways(word[n:], ids, prob) for n in range(1, len(word) + 1)
    )


def test_sums_equal_enumeration():
    ids = {p: i for i, p in enumerate(["a", "b", "ab", "ba", "aba", " a", "abab"])}
    prob = np.random.default_rng(1).random((len(ids) + 1, 2)) / 9
    for words in (["a"], [" ab", " ba"], [" ababcab", "babababa"], [" abababababa"]):
        found = log_probabilities(words, PieceTable(ids), 4, prob)
        assert found == pytest.approx(np.log([[all_ways(w, ids, p) for p in prob.T] for w in words]))


def test_long_words_and_texts_without_letters():
    # Made-up word counts of two languages.
    model = LanguageModel(PATH, ["one", "two"], pd.DataFrame({"one": [9, 0], "two": [0, 9]}, index=["kala", "stroh"]))
    ids, words = vocabulary(PATH).table, vocabulary(PATH)
    # A word without a break is scored whole, block by block.
    long = log_probabilities([" " + "kala" * 300], ids, words.longest, model.prob)
    assert np.isfinite(long).all() and long[0, 0] > long[0, 1]
    assert model.predict(["kala" * 500, "stroh" * 500, "½ ²", "Ⅳ 12 _", None, ""])[0] == ["one", "two", "und", "und", "und", "und"]
