"""Language identification by summing over all subword segmentations.

Each language is a distribution over the pieces of one fixed public vocabulary.
The probability of a word in a language is the sum over every way to cut the
word into pieces, which a forward pass adds up; the pieces' probabilities are
learned by expectation-maximisation from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.lattice import PieceTable, vocabulary

DOCS_PER_LANGUAGE = 500
ROUNDS = 3
# Training learns from stretches of at most so many letters; scoring takes words of any length whole.
LEARNED_LETTERS = 24
CACHED_WORDS = 150_000
BLOCK_WORDS, BLOCK_LETTERS = 4_000, 512
WORD = regex.compile(r"\p{L}+")
_PREDICTED = "lang_pred string, score double"


class PieceLattices:
    """Words of one length with the piece id of every substring (-1 for none)."""

    def __init__(self, words: list[str], table: PieceTable, longest: int):
        self.length = len(words[0])
        self.spans = [(i, j) for j in range(1, self.length + 1) for i in range(max(0, j - longest), j)]
        ending = table.ending(words, longest)
        self.pieces = np.stack([ending[:, j - 1, i - j] for i, j in self.spans], axis=1)

    def forward(self, prob: np.ndarray) -> np.ndarray:
        """Probability of each prefix under each language; ``prob`` has a last row of tiny values for unknown characters."""
        reached = np.zeros((self.length + 1, len(self.pieces), prob.shape[1]))
        reached[0] = 1
        for k, (i, j) in enumerate(self.spans):
            reached[j] += reached[i] * self._of(k, i, j, prob)
        return reached

    def _of(self, k: int, i: int, j: int, prob: np.ndarray) -> np.ndarray:
        found = prob[self.pieces[:, k]]
        if j - i > 1:
            found[self.pieces[:, k] < 0] = 0
        return found

    def expected_counts(self, prob: np.ndarray, weights: np.ndarray, counts: np.ndarray) -> None:
        """Add how often each piece is used on average, given each word's weight per language."""
        reached = self.forward(prob)
        ahead = np.zeros_like(reached)
        ahead[self.length] = weights / reached[self.length]
        for k in range(len(self.spans) - 1, -1, -1):
            i, j = self.spans[k]
            onward = ahead[j] * self._of(k, i, j, prob)
            ahead[i] += onward
            np.add.at(counts, self.pieces[:, k], onward * reached[i])


def log_probabilities(words: list[str], table: PieceTable, longest: int, prob: np.ndarray) -> np.ndarray:
    """Logarithm of the summed probability of all segmentations of words of one length, per language.

    ``prob`` has a last row of tiny values for characters without a piece. Only
    the sums within the longest piece's reach are kept, and scaled before they
    become too small.
    """
    length, none = len(words[0]), len(prob)
    chances = np.vstack((prob, np.zeros(prob.shape[1])))
    recent = np.zeros((len(words), longest, prob.shape[1]))
    recent[:, -1] = 1
    scale = np.zeros((len(words), prob.shape[1]))
    for low in range(0, length, BLOCK_LETTERS):
        origin = max(0, low - longest)
        pieces = table.ending([w[origin : low + BLOCK_LETTERS] for w in words], longest)[:, low - origin :]
        pieces[:, :, :-1][pieces[:, :, :-1] < 0] = none
        pieces[:, :, -1][pieces[:, :, -1] < 0] = none - 1
        for end in range(pieces.shape[1]):
            total = np.einsum("wsl,wsl->wl", recent, chances[pieces[:, end]])
            recent[:, :-1] = recent[:, 1:]
            recent[:, -1] = total
            if total.min() < 1e-100:
                recent /= total[:, None]
                scale += np.log(total)
    return np.log(recent[:, -1]) + scale


def _by_length(words: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    groups: dict[int, list[int]] = {}
    for at, word in enumerate(words):
        groups.setdefault(len(word), []).append(at)
    for length, places in groups.items():
        together = max(1, min(BLOCK_WORDS, BLOCK_WORDS * LEARNED_LETTERS // length))
        for some in (places[i : i + together] for i in range(0, len(places), together)):
            yield some, [" " + words[at] for at in some]


class LanguageModel:
    """Piece probabilities per language over the vocabulary at ``path``."""

    def __init__(self, path: str, languages: list[str], counts: pd.DataFrame):
        """``counts`` has one row per word and a column per language with its occurrences."""
        self.path, self.languages = path, languages
        words = vocabulary(path)
        size = len(words.pieces) + 1
        lattices = [
            (PieceLattices(units, words.table, words.longest), counts[languages].to_numpy(float)[places]) for places, units in _by_length(list(counts.index))
        ]
        self.prob = np.full((size, len(languages)), 1 / size)
        for _ in range(ROUNDS):
            used = np.full(self.prob.shape, 0.01)
            for lattice, weights in lattices:
                lattice.expected_counts(self.prob, weights, used)
            self.prob = used / used.sum(axis=0)
            self.prob[-1] = self.prob.min(initial=1.0)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.logs = np.empty((0, len(self.languages)), np.float32)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "known": {}, "logs": self.logs[:0], "prob": self.prob.astype(np.float32)}

    def _learn(self, words: list[str]) -> None:
        """Keep the words' log-probabilities per language."""
        pieces, prob = vocabulary(self.path), self.prob.astype(float)
        logs = np.empty((len(words), len(self.languages)), np.float32)
        for places, units in _by_length(words):
            logs[places] = log_probabilities(units, pieces.table, pieces.longest, prob)
        self.known.update(zip(words, range(len(self.logs), len(self.logs) + len(words)), strict=True))
        self.logs = np.concatenate((self.logs, logs))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Most likely language of each text and its posterior probability; ``und`` and 0 without letters."""
        if not self.languages:
            return ["und"] * len(texts), [0.0] * len(texts)
        found = [WORD.findall((t or "").lower()) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self._forget()
        self._learn(sorted({w for words in found for w in words} - self.known.keys()))
        names, scores = [], []
        for words in found:
            if not words:
                names.append("und")
                scores.append(0.0)
                continue
            log = self.logs[[self.known[w] for w in words]].sum(axis=0, dtype=float)
            share = np.exp(log - log.max())
            names.append(self.languages[int(log.argmax())])
            scores.append(float(share.max() / share.sum()))
        return names, scores


def train_language_model(labelled: DataFrame, vocabulary_path: str) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of labelled documents.

    About 500 documents per language are drawn at random with a fixed seed;
    rows without a language are ignored. Their word counts, a table bounded by
    that sample, are fitted in one process.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    sample = labelled.sampleBy("lang", {k: min(1.0, DOCS_PER_LANGUAGE / n) for k, n in sizes.items()}, seed=1)
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"\p{{L}}{{1,{LEARNED_LETTERS}}}"), F.lit(0)))
    counts = sample.select("lang", words.alias("word")).groupBy("word", "lang").count().toPandas()
    table = counts.pivot(index="word", columns="lang", values="count").reindex(columns=languages).fillna(0.0)
    return LanguageModel(vocabulary_path, languages, table)


def language(model: LanguageModel, text: F.Column) -> F.Column:
    """Column expression with ``lang_pred`` and ``score`` of a text."""

    @F.pandas_udf(_PREDICTED)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [model.predict(list(texts[i : i + 1000])) for i in range(0, len(texts), 1000)]
            yield pd.DataFrame({"lang_pred": [n for p in parts for n in p[0]], "score": [s for p in parts for s in p[1]]})

    return predict(text)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of whole texts: ``doc_id``, ``lang_pred`` and ``score`` per input row.

    Texts that are null, empty or without letters get ``und`` and 0. Ties go to
    the language that sorts first. Other columns are ignored.
    """
    return docs.select("doc_id", language(model, F.col("text")).alias("found")).select("doc_id", "found.*")


def with_known_language(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """The documents whose language can be told, with all their columns."""
    found = language(model, F.col("text"))
    return docs.where((found["lang_pred"] != "und") & (found["score"] >= least_score))
