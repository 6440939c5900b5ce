"""Count the tokens that a public tokenizer gives for whole texts.

A huge document is encoded in overlapping chunks with offsets. Two neighbouring
chunks are spliced at a place inside their overlap where both have a token
boundary and agree on the tokens around it; where they never agree, the overlap
is widened, in the end to the whole text.

Shorter documents are encoded whole, or, for a tokenizer that drops white space
before it forms tokens, word by word: every space is then a stable boundary and
each distinct word is encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

HUGE, CHUNK, OVERLAP, AGREEING = 65_536, 32_768, 512, 8
CACHED_WORDS = 1_000_000
SPACES = re.compile(r"[ \t\r\n]+")


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a text, encoding a chunk and its overlap at a time, and more only where neighbours do not agree."""

    def tokens(start: int, end: int) -> list[tuple[int, int, int]]:
        found = tokenizer.encode(text[start:end], add_special_tokens=False)
        return [(start + a, start + b, i) for i, (a, b) in zip(found.ids, found.offsets, strict=True)]

    total, end = 0, min(chunk, len(text))
    current = tokens(0, end)
    while end < len(text):
        shared = overlap
        while True:
            start = max(0, end - shared)
            # Every piece goes on beyond the end by at least its overlap, so wide ones stay few.
            reach = min(len(text), end + max(chunk, shared))
            following = tokens(start, reach)
            joint = splice(current, following)
            if joint or start == 0:
                break
            shared *= 2
        if not joint:
            # No boundary is stable, and the piece holds everything up to the new end.
            total, current = 0, following
        else:
            total += joint[0]
            current = following[joint[1] :]
        end = reach
    return total + len(current)


def splice(left: list[tuple], right: list[tuple]) -> tuple[int, int] | None:
    """Positions in two overlapping token lists from which both go on alike, with tokens on both sides in agreement."""
    places = {token: i for i, token in enumerate(left)}
    run = 0
    for j, token in enumerate(right):
        i = places.get(token)
        run = run + 1 if i is not None and (run == 0 or left[i - 1] == right[j - 1]) else int(i is not None)
        if run == 2 * AGREEING:
            return i - AGREEING + 1, j - AGREEING + 1
    return None


class TokenCounter:
    """Counts tokens with the tokenizer file at ``path``; ``words_apart`` says that it drops white space first."""

    def __init__(self, path: str, words_apart: bool):
        # Spark runs a task per core, so the library's own threads would only compete.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.words_apart = Tokenizer.from_file(path), words_apart
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        short = [t if len(t) <= HUGE else "" for t in texts]
        if self.words_apart:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            split = [SPACES.split(t) for t in short]
            new = list({w for words in split for w in words} - self.known.keys())
            self.known.update(zip(new, self._encoded(new), strict=True))
            counts = [sum(map(self.known.__getitem__, words)) for words in split]
        else:
            counts = self._encoded(short)
        return [n if len(t) <= HUGE else count_in_chunks(self.tokenizer, t) for n, t in zip(counts, texts, strict=True)]


def count_tokens(docs: DataFrame, tokenizer_path: str, words_apart: bool = False) -> DataFrame:
    """Bytes and tokens of whole texts.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, without
    added special tokens. Null and empty texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_path, words_apart)
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = [t or "" for t in rows.column("text").to_pylist()]
                sizes = [len(t.encode("utf-8", "surrogatepass")) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(counter.count(texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
