"""Sampled subword segmentations that decode to the same text.

A text's segmentations into vocabulary pieces form a lattice. Forward filtering
sums the probability of all ways to reach each position; backward sampling then
draws one segmentation from its exact distribution. The draw is seeded by the
row's key, so a retried task and a later run give the same pieces.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.lattice import UNIT, Vocabulary, vocabulary
from shelfcast.llm.shingles import mix

CACHED_OPTIONS = 6_000_000
TEXT_CHARS = 1_000_000
BLOCK = 512

_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Columns:
    """Arrays of equal length that grow together."""

    def __init__(self, *types: type):
        # Memory is only taken once it is written to, so room for a full cache costs nothing and saves copies.
        self.size, self.columns = 0, [np.empty(1 << 23, t) for t in types]

    def append(self, *new: np.ndarray) -> None:
        end = self.size + len(new[0])
        if end > len(self.columns[0]):
            self.columns = [np.concatenate((c, np.empty(end, c.dtype))) for c in self.columns]
        for column, values in zip(self.columns, new, strict=True):
            column[self.size : end] = values
        self.size = end


class Sampler:
    """Draws segmentations of texts; ``temperature`` above 1 spreads them, below 1 sharpens them.

    Each position inside a distinct unit of text is a node. Its options are the
    pieces that can end there, with their running shares and the node where
    each begins. All nodes' options lie in common arrays, so that the next piece
    is drawn for many units at once.
    """

    def __init__(self, words: Vocabulary, temperature: float = 1.0):
        self.words = words
        self.prob = np.exp(np.array(words.log_prob) / temperature)
        self.byte_prob = np.exp(words.byte_log_prob / temperature)
        self._forget()

    def _forget(self) -> None:
        self.last_node: dict[str, int] = {}
        self.options, self.nodes = _Columns(np.float32, np.int32, np.int32), _Columns(np.int32)

    def _learn(self, units: list[str]) -> None:
        """Forward filtering of units of one length: the share of every piece that can end at each position."""
        length, longest = len(units[0]), self.words.longest
        first = self.nodes.size + length * np.arange(len(units))[:, None]
        reached = np.ones((len(units), length + 1))
        for low in range(0, length, BLOCK):
            high, origin = min(length, low + BLOCK), max(0, low - longest)
            pieces = self.words.table.ending([u[origin:high] for u in units], longest)[:, low - origin :]
            chance = np.where(pieces >= 0, self.prob[pieces], 0.0)
            for row, at in zip(*np.nonzero(pieces[:, :, -1] < 0), strict=True):
                # A character without a piece is spelled; it is noted as a negative code point.
                pieces[row, at, -1] = -2 - ord(units[row][low + at])
                chance[row, at, -1] = self.byte_prob ** len(units[row][low + at].encode("utf-8", "surrogatepass"))
            possible, shares = pieces != -1, np.zeros(pieces.shape, np.float32)
            for end in range(low + 1, high + 1):
                start = max(0, end - longest)
                before = reached[:, start:end]
                running = np.cumsum(before * chance[:, end - low - 1, start - end :], axis=1)
                total = running[:, -1:]
                shares[:, end - low - 1, start - end :] = running / total
                # Only ratios within the longest piece's reach matter, so long units never underflow.
                np.minimum(before / total, 1e250, out=before)
            counts = possible.sum(axis=2, dtype=np.int32).ravel()
            begins = first[:, :, None] + np.arange(low, high)[None, :, None] - np.arange(longest, 0, -1)
            begins[np.broadcast_to((np.arange(low + 1, high + 1)[:, None] == np.arange(longest, 0, -1)), begins.shape)] = -1
            self.nodes.append(self.options.size + np.cumsum(counts, dtype=np.int32) - counts)
            self.options.append(shares[possible], pieces[possible], begins[possible])
        self.last_node.update(zip(units, (first[:, 0] + length - 1).tolist(), strict=True))

    def _nodes_of(self, units: list[str]) -> np.ndarray:
        by_length: dict[int, list[str]] = {}
        for unit in sorted(set(units) - self.last_node.keys()):
            by_length.setdefault(len(unit), []).append(unit)
        for length, new in by_length.items():
            together = max(1, 20_000 // length) if length <= BLOCK else 1
            for i in range(0, len(new), together):
                self._learn(new[i : i + together])
        return np.fromiter(map(self.last_node.__getitem__, units), np.int64, len(units))

    def encode_all(self, texts: list[str], seeds: list[str]) -> list[np.ndarray]:
        """Ids of one sampled segmentation of each text."""
        if self.options.size > CACHED_OPTIONS:
            self._forget()
        units = [UNIT.findall(f" {t}") for t in texts]
        sizes = np.array([len(u) for u in units])
        node = self._nodes_of([u for found in units for u in found])
        # A unit's draws depend on its text's seed and its place in the text alone.
        place = np.arange(len(node)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        seed = np.array([int.from_bytes(hashlib.blake2b(s.encode(), digest_size=8).digest()) for s in seeds], np.uint64)
        state = mix(np.repeat(seed, sizes) + place.astype(np.uint64) * _STEP)
        (shares, pieces, begins), (first_option,) = self.options.columns, self.nodes.columns
        unit, steps, drawn = np.arange(len(node)), np.zeros(len(node), np.int64), []
        while len(unit):
            state = mix(state + _STEP)
            # The last option's share is 1, which no draw reaches.
            draw = (state >> np.uint64(40)).astype(np.float32) * np.float32(2.0**-24)
            option = first_option[node]
            beyond = np.flatnonzero(shares[option] <= draw)
            while len(beyond):
                option[beyond] += 1
                beyond = beyond[shares[option[beyond]] <= draw[beyond]]
            drawn.append((unit, pieces[option]))
            steps[unit] += 1
            node = begins[option]
            going = node >= 0
            unit, node, state = unit[going], node[going], state[going]
        ends = np.cumsum(steps)
        ids = np.empty(steps.sum(), np.int32)
        for step, (unit, piece) in enumerate(drawn):
            ids[ends[unit] - 1 - step] = piece
        return [self._spelled(x) for x in np.split(ids, ends[np.cumsum(sizes)[:-1] - 1])]

    def _spelled(self, ids: np.ndarray) -> np.ndarray:
        """Replace characters without a piece by the pieces of their bytes."""
        unknown = ids < 0
        if not unknown.any():
            return ids
        spelling = [chr(-2 - i).encode("utf-8", "surrogatepass") for i in ids[unknown].tolist()]
        lengths = np.ones(len(ids), np.int64)
        lengths[unknown] = [len(s) for s in spelling]
        longer = np.repeat(ids, lengths)
        longer[longer < 0] = np.array(self.words.byte_ids, np.int32)[np.frombuffer(b"".join(spelling), np.uint8)]
        return longer

    def encode(self, text: str, seed: str) -> list[int]:
        """Ids of one sampled segmentation."""
        return self.encode_all([text], [seed])[0].tolist()


def decode(ids: list[int], words: Vocabulary) -> str:
    """The text that any of its segmentations stands for."""
    return b"".join(map(words.meaning.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


@functools.lru_cache(maxsize=2)
def _sampler(model_path: str, temperature: float) -> Sampler:
    """One sampler per process, so that a worker's next task finds known units."""
    return Sampler(vocabulary(model_path), temperature)


def _bounded(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Runs of rows with ``TEXT_CHARS`` characters at most, unless one text has more."""
    start, chars, texts = 0, 0, []
    for row, text in enumerate(batch.column("text")):
        text = text.as_py() or ""
        if texts and chars + len(text) > TEXT_CHARS:
            yield batch.slice(start, len(texts)), texts
            start, chars, texts = row, 0, []
        texts.append(text)
        chars += len(text)
    if texts:
        yield batch.slice(start, len(texts)), texts


def sample_pieces(docs: DataFrame, model_path: str, temperature: float = 1.0) -> DataFrame:
    """Encode whole texts as sampled pieces.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``pieces`` (ids of the vocabulary at
    ``model_path``), ``n_pieces`` and ``lossless`` (whether decoding the ids
    gave the text back). A null or empty text is one space mark, the prefix
    that every text gets. Rows with the same ``doc_id`` share their seed, so
    repeated rows get equal pieces.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(model_path, temperature)
        for batch in batches:
            for rows, texts in _bounded(batch):
                ids = sampler.encode_all(texts, [str(i) for i in rows.column("doc_id").to_pylist()])
                exact = [decode(x.tolist(), sampler.words) == t for x, t in zip(ids, texts, strict=True)]
                lengths = np.array([len(x) for x in ids])
                column = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), column, pa.array(lengths, pa.int32()), pa.array(exact, pa.bool_())], ["doc_id", "pieces", "n_pieces", "lossless"]
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, pieces array<int>, n_pieces int, lossless boolean")
