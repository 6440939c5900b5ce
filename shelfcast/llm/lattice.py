"""Pieces of a public SentencePiece vocabulary and the lattice of a text's segmentations."""

from __future__ import annotations

import functools
import math
import re

import numpy as np

SPACE = "▁"
# No piece joins a letter to a following space, a tab or a line end, so every
# segmentation of a text has a boundary between these units.
UNIT = re.compile(r" *[^ \t\n]+| +|[\t\n]")


_SLOT_BITS = 19
_CHARACTER = np.uint64(0x9E3779B97F4A7C15)
# Each table of pieces places the hashes by another multiplier.
_PLACERS = np.random.default_rng(3).integers(1, 2**63, 16, np.uint64) * np.uint64(2) + np.uint64(1)


class PieceTable:
    """Finds the pieces in many strings at once, through hash tables that each hold one piece a slot."""

    def __init__(self, ids: dict[str, int]):
        names = list(ids)
        keys = np.zeros(len(names), np.uint64)
        for length in {len(n) for n in names}:
            rows = np.array([i for i, n in enumerate(names) if len(n) == length])
            for column in characters([names[i] for i in rows]).T:
                keys[rows] = (keys[rows] ^ column) * _CHARACTER
        values, self.tables = np.array([ids[n] for n in names], np.int32), []
        self.crowded = np.zeros(1 << _SLOT_BITS, bool)
        if len(set(keys.tolist())) < len(keys):
            raise ValueError("two pieces of this vocabulary have the same hash")
        while len(keys):
            placer = _PLACERS[len(self.tables)]
            slots, first = np.unique((keys * placer) >> np.uint64(64 - _SLOT_BITS), return_index=True)
            held, found = np.zeros(1 << _SLOT_BITS, np.uint64), np.full(1 << _SLOT_BITS, -1, np.int32)
            held[slots], found[slots] = keys[first], values[first]
            self.tables.append((placer, held, found))
            keys, values = np.delete(keys, first), np.delete(values, first)
            if len(self.tables) == 1:
                # Only strings that fall on these slots need the later tables.
                self.crowded[(keys * placer) >> np.uint64(64 - _SLOT_BITS)] = True

    def ending(self, strings: list[str], longest: int) -> np.ndarray:
        """Piece ids, or -1, by string, end position and start; the last axis holds the ``longest`` starts before each end, the nearest last."""
        columns = characters(strings)
        length = columns.shape[1]
        found = np.full((*columns.shape, longest), -1, np.int32)
        key = np.zeros(columns.shape, np.uint64)
        for size in range(1, min(longest, length) + 1):
            key = (key[:, : length - size + 1] ^ columns[:, size - 1 :]) * _CHARACTER
            rest, ids = None, np.empty(0)
            for placer, held, values in self.tables:
                sought = key if rest is None else key[rest]
                slot = (sought * placer) >> np.uint64(64 - _SLOT_BITS)
                match = held[slot] == sought
                if rest is None:
                    ids = np.where(match, values[slot], -1)
                    rest = np.nonzero(self.crowded[slot] & ~match)
                else:
                    ids[rest] = np.where(match, values[slot], ids[rest])
            found[:, size - 1 :, -size] = ids
        return found


def characters(strings: list[str]) -> np.ndarray:
    """Code points of strings of one length, a row per string, raised by one."""
    data = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), np.uint32)
    return data.reshape(len(strings), -1).astype(np.uint64) + np.uint64(1)


class Vocabulary:
    """The pieces of a model with their ids and log-probabilities."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {*self.byte_ids, *(i for i in range(size) if model.is_control(i) or model.is_unknown(i))}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        if any(len(UNIT.findall(p.replace(SPACE, " "))) > 1 for p in self.ids):
            raise ValueError("a piece of this vocabulary crosses a word boundary")
        scores = [model.get_score(i) for i in range(size)]
        # Merge-rank scores are whole numbers; by Zipf's law a piece's frequency falls as one over its rank.
        ranked = all(s == int(s) for s in scores)
        self.log_prob = [-math.log(10 - s) if ranked else s for s in scores]
        self.byte_log_prob = min(self.log_prob) - 1
        self.longest = max(map(len, self.ids))
        # What each piece stands for in a text.
        self.meaning = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for value, i in enumerate(self.byte_ids):
            self.meaning[i] = bytes((value,))

    @functools.cached_property
    def table(self) -> PieceTable:
        """The pieces by the text they stand for; a literal space mark has no piece."""
        return PieceTable({p.replace(SPACE, " "): i for p, i in self.ids.items()})


@functools.lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at a path, loaded once per process."""
    return Vocabulary(path)
