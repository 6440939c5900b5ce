"""Find benchmark passages inside documents, also lightly edited ones.

A random walk over the characters (the CGK embedding) turns strings at a small
edit distance into sequences that agree in most places: each step emits the
current character and moves on or stays, as a random function of step and
character says, so two walks fall into step again after an edit. Sampling a few
steps gives a key; several samples make it likely that an edited passage shares
one. Every word of a benchmark item starts an indexed walk, every word of a
document starts a probed one. A common key proposes an alignment, and an exact
edit distance over the item-sized window decides.

Edits leave short items too few untouched walks. An item with at most n edits is
instead cut into n + 1 parts, of which one must occur as it is: every such part
in a document proposes an alignment, so short items are found without fail.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shelfcast.llm.shingles import mix
from shelfcast.llm.tables import stored

EDIT_SHARE = 0.1
# With this many samples, at least 98 of 100 items of SAMPLED_CHARS or more share a key at the full share of edits.
SAMPLES, SAMPLED_STEPS = 3, 11
SAMPLED_CHARS = 80
STEPS = SAMPLES * SAMPLED_STEPS
BLOCK_CHARS = 2_000_000
GRAM = 4
FILTER_BITS = 20
BATCH = 1 << 16

_random = np.random.default_rng(17)
_MOVES = _random.integers(0, 2, (STEPS, 256)).astype(np.int32)
_EMITTED = _random.integers(1, 2**63, (STEPS, 256), np.uint64)
# Every step belongs to one sample.
_SAMPLE_OF = _random.permutation(np.repeat(np.arange(SAMPLES), SAMPLED_STEPS))


def plain(text: str | None) -> str:
    """The form that is compared: lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def window_keys(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Walk from every start at once; returns one key per sample and start. ``data`` must go on for STEPS characters after each start."""
    keys = np.zeros((SAMPLES, len(starts)), np.uint64)
    at = starts.astype(np.int32)
    for step in range(STEPS):
        char = data.take(at)
        keys[_SAMPLE_OF[step]] += _EMITTED[step].take(char)
        at += _MOVES[step].take(char)
    return mix(keys)


def codes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """One byte per character (those outside ASCII share the upper half), and where walks start.

    They start at words, and at every character of scripts that set no spaces between words.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    begins = points >= 0x0E00
    begins[1:] |= points[:-1] == 32
    begins[:1] = True
    data = np.where(points < 128, points, 128 + (points ^ points >> 7) % 128).astype(np.uint8)
    return data, np.flatnonzero(begins)


def grams(data: np.ndarray) -> np.ndarray:
    """Overlapping runs of four characters, as numbers."""
    wide = data.astype(np.uint64)
    return wide[:-3] + wide[1:-2] * 2**8 + wide[2:-1] * 2**16 + wide[3:] * 2**24 if len(data) >= GRAM else wide[:0]


def edits_within(item: str, window: str, most: int) -> int | None:
    """Fewest edits that turn the item into some part of the window, or None if that takes more than ``most``.

    A column of the edit table is kept as two numbers whose bits say where the
    distance rises and falls from one character of the item to the next, so one
    character of the window takes a few operations on whole numbers.
    """
    if not item:
        return 0
    places: dict[str, int] = {}
    for i, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << i
    last, full = 1 << len(item) - 1, (1 << len(item)) - 1
    rises, falls, edits = full, 0, len(item)
    fewest = edits
    for char in window:
        same = places.get(char, 0)
        level = (((same & rises) + rises) ^ rises) | same
        up, down = falls | full & ~(level | rises), rises & level
        edits += 1 if up & last else -1 if down & last else 0
        fewest = min(fewest, edits)
        up, down, level = up << 1, down << 1, same | falls
        rises, falls = full & (down | ~(level | up)), full & up & level
    return fewest if fewest <= most else None


class PassageIndex:
    """Keys of every walk, or parts, of a set of benchmark items."""

    def __init__(self, items: list[tuple[object, str]]):
        self.items = [(item_id, plain(text)) for item_id, text in items]
        self.most = np.array([int(EDIT_SHARE * len(text)) for _, text in self.items], np.int64)
        # An edit changes at most four of an item's runs; the others must occur in a document that holds it.
        self.lengths = np.array([len(text) for _, text in self.items], np.int64)
        self.needed = np.maximum(0, self.lengths - GRAM + 1) - GRAM * self.most
        # True where a run of an item falls; others fall there too, at most one in sixteen.
        self.run_bits = max(10, sum(4 + len(text) for _, text in self.items).bit_length() + 4)
        self.runs = np.zeros(1 << self.run_bits, bool)
        parts: dict[str, list[tuple[int, int]]] = {}
        keys, owners, offsets = [np.empty((SAMPLES, 0), np.uint64)], [], []
        for i, (_, text) in enumerate(self.items):
            data, starts = codes(text)
            self.runs[self.run_places(np.uint64(i), grams(data))] = True
            if len(text) < SAMPLED_CHARS:
                # Without edits, the item must occur as whole words.
                cuts = np.linspace(0, len(text), self.most[i] + 2).astype(int)
                for start, end in zip(cuts[:-1], cuts[1:], strict=True) if self.most[i] else ():
                    parts.setdefault(text[start:end], []).append((i, int(start)))
                if text and not self.most[i]:
                    parts.setdefault(f" {text} ", []).append((i, -1))
                continue
            starts = starts[starts + STEPS <= len(data)]
            keys.append(window_keys(data, starts))
            owners.append(np.full(len(starts), i))
            offsets.append(starts)
        self.parts = ahocorasick.Automaton()
        for part, places in parts.items():
            self.parts.add_word(part, (len(part), places))
        self.parts.make_automaton()
        keys = np.concatenate(keys, axis=1)
        self.owners, self.offsets = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (owners, offsets))
        self.order = np.argsort(keys, axis=1)
        self.sorted = np.take_along_axis(keys, self.order, axis=1)
        self.filter = np.zeros((SAMPLES, 1 << FILTER_BITS), bool)
        for sample in range(SAMPLES):
            self.filter[sample, keys[sample] >> np.uint64(64 - FILTER_BITS)] = True

    def run_places(self, item: np.ndarray, run: np.ndarray) -> np.ndarray:
        """Where runs of items fall in the table of runs."""
        mixed = (run + (item << np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.run_bits)).astype(np.int64)

    def by_walk(self, data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Items that share a key with the text, with the character where each would start."""
        if not len(self.owners):
            return
        padded = np.concatenate((data, np.zeros(STEPS, np.uint8)))
        for some in (starts[i : i + BATCH] for i in range(0, len(starts), BATCH)):
            found = []
            for sample, keys in enumerate(window_keys(padded, some)):
                hits = np.flatnonzero(self.filter[sample][keys >> np.uint64(64 - FILTER_BITS)])
                first = np.searchsorted(self.sorted[sample], keys[hits], "left")
                number = np.searchsorted(self.sorted[sample], keys[hits], "right") - first
                within = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
                entries = self.order[sample][np.repeat(first, number) + within]
                found.append((self.owners[entries], np.repeat(some[hits], number) - self.offsets[entries]))
            owners, begins = (np.concatenate(x) for x in zip(*found, strict=True))
            yield owners, begins

    def by_part(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Short items of which a part occurs in the text, with the character where each would start."""
        if not len(self.parts):
            return
        found = ((i, end - length - offset) for end, (length, owners) in self.parts.iter(f" {text} ") for i, offset in owners)
        while len(batch := np.array(list(islice(found, BATCH)), np.int64)):
            yield batch[:, 0], batch[:, 1]

    def likely(self, owners: np.ndarray, starts: np.ndarray, runs: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items with the window of the text that would hold each, where enough of the item's runs occur."""
        most = self.most[owners]
        # Windows reach further by the allowed edits, so proposals that lie closer together are one alignment.
        _, once = np.unique((owners << 40) + starts // (1 + most), return_index=True)
        owners, starts, most = owners[once], starts[once], most[once]
        low = np.maximum(0, starts - 2 * most)
        high = starts + self.lengths[owners] + 3 * most
        longest = int((high - low).max(initial=1))
        step = max(1, 16 * BATCH // longest)
        for some in (slice(i, i + step) for i in range(0, len(owners), step)):
            at = low[some, None] + np.arange(longest)
            there = self.runs[self.run_places(owners[some, None].astype(np.uint64), runs.take(at, mode="clip"))]
            enough = (there & (at < high[some, None])).sum(axis=1) >= self.needed[owners[some]]
            yield from zip(*(x[some][enough].tolist() for x in (owners, low, high)), strict=True)

    def passages(self, text: str | None) -> dict[int, int]:
        """Items that the text holds, by their position in the index, with the fewest edits."""
        text = plain(text)
        if not text:
            return {}
        data, walks = codes(text)
        runs = np.concatenate((grams(data), np.zeros(1, np.uint64)))
        edits: dict[int, int] = {}
        for owners, starts in chain(self.by_walk(data, walks), self.by_part(text)):
            for i, low, high in self.likely(owners, starts, runs):
                if edits.get(i) == 0:
                    continue
                item, window = self.items[i][1], text[low:high]
                # Without allowed edits, an item is looked up as whole words and found as it is.
                count = 0 if not self.most[i] or item in window else edits_within(item, window, int(self.most[i]))
                if count is not None:
                    edits[i] = min(count, edits.get(i, count))
        return edits


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and benchmark items where the document holds the item.

    Takes ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of
    the benchmark; other columns are ignored. Returns ``doc_id``, ``item_id``
    and ``edits``, the fewest character edits between the item and a part of
    the document, at most a tenth of the item's length. Case and white space do
    not count. Null and empty texts hold nothing and are held by nothing; items
    under ten characters must occur as whole words; repeated rows give repeated
    pairs.

    The benchmark is handled in blocks of about two million characters, each
    sent to every task. A block's pairs are stored before the next block is read,
    so the benchmark's size never matters to memory.
    """
    items = benchmark.where("length(trim(text)) > 0").select("item_id", "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    id_type, item_type = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (benchmark, "item_id")))
    found = None
    for block in range(blocks):
        rows = [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        part = docs.select("doc_id", "text").mapInArrow(_search(rows, to_arrow_type(benchmark.schema["item_id"].dataType)), f"doc_id {id_type}, item_id {item_type}, edits int")
        part = stored(part, "benchmark-passages")
        found = part if found is None else found.unionByName(part)
    return found


def _search(items: list[tuple[object, str]], item_type: pa.DataType):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(items)
        for batch in batches:
            held = [(row, i, n) for row, text in enumerate(batch.column("text")) for i, n in index.passages(text.as_py()).items()]
            doc_ids = batch.column("doc_id").take(pa.array([h[0] for h in held], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array([index.items[h[1]][0] for h in held], item_type), pa.array([h[2] for h in held], pa.int32())], ["doc_id", "item_id", "edits"]
            )

    return search


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.

    Documents are told apart by ``doc_id``; one without an id is kept.
    """
    leaked = find_benchmark_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
