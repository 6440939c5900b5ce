"""Pack tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full sequences and a shorter first
piece. What remains is bin packing, solved by bin completion: take the largest
piece left, try the undominated ways to fill the room beside it, fullest first,
and give up a branch once it wastes more room than a better packing may waste.
A best-fit packing is the solution to beat from the start.

Pieces are dealt at random into groups of bounded size that are packed side by
side, so a group costs at most one partly filled sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.byte_pieces import byte_pieces
from shelfcast.llm.tables import stored

CAPACITY = 1024
GROUP_PIECES = 50_000
EFFORT = 200_000


def best_fit(have: list[int]) -> list[list[int]]:
    """Place pieces, longest first, where they leave the least room; ``have`` counts the pieces of each length."""
    capacity = len(have) - 1
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in have]
    rooms = 0  # the lengths of room that some bin has, as bits
    for length in range(capacity, 0, -1):
        for _ in range(have[length]):
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                at = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
            else:
                room, at = capacity, len(bins)
                bins.append([])
            bins[at].append(length)
            by_room[room - length].append(at)
            rooms |= 1 << (room - length)
    return bins


class _Search:
    """Bin completion over ``have``, the number of pieces of each length, within ``effort`` steps."""

    def __init__(self, have: list[int], effort: int):
        self.have, self.effort, self.capacity = list(have), effort, len(have) - 1
        self.lengths = sum(1 << length for length, n in enumerate(have) if n)  # those still available, as bits
        self.total = sum(length * n for length, n in enumerate(have))
        self.best = best_fit(have)
        # No packing has fewer bins than the tokens need, or than there are pieces over half a bin.
        self.least = max(-(-self.total // self.capacity), sum(have[self.capacity // 2 + 1 :]))

    def _take(self, length: int) -> None:
        self.have[length] -= 1
        if not self.have[length]:
            self.lengths ^= 1 << length

    def _give_back(self, length: int) -> None:
        self.have[length] += 1
        self.lengths |= 1 << length

    def _exact(self, need: int, longest: int) -> Iterator[list[int]]:
        """Sets of available pieces, longest first, that fill ``need`` exactly."""
        if need == 0:
            yield []
            return
        length = min(need, longest) + 1
        while self.effort > 0 and (shorter := self.lengths & ((1 << length) - 1)):
            self.effort -= 1
            length = shorter.bit_length() - 1
            self._take(length)
            for rest in self._exact(need - length, length):
                self._give_back(length)
                yield [length, *rest]
                self._take(length)
            self._give_back(length)

    def _dominated(self, filling: list[int], left: int) -> bool:
        """Whether another piece fits too, or a longer one could take the place of one or two in the filling."""
        for length in filling:
            self._take(length)
        spare, within = self.lengths, (1 << (left + 1)) - 1
        for length in filling:
            self._give_back(length)
        some = filling[:8]
        pairs = (x + y for i, x in enumerate(some) for y in some[i + 1 :])
        return bool(spare & within) or any(spare >> (x + 1) & (within >> 1) for x in some) or any(spare >> p & within for p in pairs)

    def _fillings(self, room: int, waste: int) -> Iterator[tuple[int, list[int]]]:
        """Undominated ways to fill ``room`` that leave ``waste`` at most, fullest first."""
        for left in range(min(room, waste) + 1):
            for filling in self._exact(room - left, room - left):
                if not self._dominated(filling, left):
                    yield left, filling

    def run(self) -> list[list[int]]:
        """The bins of the best packing found."""
        bins: list[tuple[int, Iterator]] = []  # the largest piece of each bin and the ways left to fill it
        chosen: list[tuple[int, list[int]]] = []  # the filling of each bin but perhaps the last, with the room it leaves
        wasted = 0
        while len(self.best) > self.least and self.effort > 0:
            allowed = (len(self.best) - 1) * self.capacity - self.total
            if len(bins) == len(chosen) and self.lengths:
                largest = self.lengths.bit_length() - 1
                self._take(largest)
                bins.append((largest, self._fillings(self.capacity - largest, allowed - wasted)))
            elif len(bins) == len(chosen):
                self.best = [[largest, *filling] for (largest, _), (_, filling) in zip(bins, chosen, strict=True)]
                wasted -= self._undo(chosen)
                continue
            found = next(bins[-1][1], None)
            if found and wasted + found[0] <= allowed:
                for length in found[1]:
                    self._take(length)
                wasted += found[0]
                chosen.append(found)
                continue
            self._give_back(bins.pop()[0])
            if not bins:
                break
            wasted -= self._undo(chosen)
        return self.best

    def _undo(self, chosen: list[tuple[int, list[int]]]) -> int:
        left, filling = chosen.pop()
        for length in filling:
            self._give_back(length)
        return left


def fill_bins(lengths: np.ndarray, capacity: int = CAPACITY, effort: int = EFFORT) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece, in as few bins as the search finds within ``effort`` steps."""
    bins = _Search(np.bincount(lengths, minlength=capacity + 1).tolist(), effort).run()
    placed = np.array([length for b in bins for length in b], np.int64)
    sizes = np.array([len(b) for b in bins], np.int64)
    before = np.cumsum(placed) - placed
    first = np.cumsum(sizes) - sizes
    number = np.repeat(np.arange(len(bins)), sizes)
    # The pieces of one length are alike, so the k-th of them takes the k-th place of that length.
    piece, place = np.argsort(lengths, kind="stable"), np.argsort(placed, kind="stable")
    bin_of, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    bin_of[piece] = number[place]
    offset[piece] = (before - np.repeat(before[first], sizes))[place]
    return bin_of, offset


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 2) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``capacity``: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_pieces(tokenizer_path)
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column("text")):
                ids = np.append(tokenizer.encode(text.as_py() or ""), end_id).astype("<u4")
                starts = [0, *range((len(ids) - 1) % capacity + 1, len(ids), capacity)]
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    row.append(i)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(ids[a:b]))
            columns = [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 2) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored. Every document
    ends with ``end_id``, so a null or empty text has one token. Returns one row
    per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``sequence_id`` and ``offset`` (its place in that sequence). Rows
    that repeat a ``doc_id`` are packed each on their own. An empty table gives
    an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity, end_id), "pieces")
    groups = pieces.count() // GROUP_PIECES + 1
    row = F.monotonically_increasing_id()
    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64(row), F.lit(groups)))

    def pack(group: pa.Table) -> pa.Table:
        number, offset = fill_bins(group["length"].to_numpy(), capacity)
        sequence = group["pack"].to_numpy() * 2**32 + number
        return group.drop_columns("pack").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return dealt.groupBy("pack").applyInArrow(pack, f"{fields}, sequence_id long, offset long")
