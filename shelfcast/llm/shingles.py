"""Sets of five-word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

WORDS = 5
PIECE = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_WHITE_SPACE = np.zeros(256, bool)
_WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[_WHITE_SPACE] = 0
_SHINGLE = np.random.default_rng(7).integers(1, 2**63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    return values * np.uint64(0xD6E8FEB86659FD93)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = 1 << max(16, n.bit_length())
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def _pieces(data: bytes):
    """Cut a long text at white space, so that memory does not follow its length."""
    start = 0
    while start < len(data):
        end = start + PIECE
        while end < len(data) and not _WHITE_SPACE[data[end]]:
            end += 1
        yield data[start:end]
        start = end


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in order. A to Z count as lower case; ASCII white space separates words."""
    found = []
    for piece in _pieces((text or "").encode("utf-8", "surrogatepass").lower()):
        data = np.frombuffer(piece, np.uint8)
        letters = ~_WHITE_SPACE[data]
        starts = np.flatnonzero(letters & ~np.concatenate(([False], letters[:-1])))
        if len(starts):
            up, down = _power_tables(len(data))
            # A polynomial over each word's bytes, shifted back to the word's start.
            found.append(mix(np.add.reduceat(_BYTE_VALUES[data] * up[: len(data)], starts) * down[starts]))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of a text, sorted. A text of one to four words is one shingle; no words, none."""
    words = word_hashes(text)
    if not len(words):
        return words
    span = min(WORDS, len(words))
    count = len(words) - span + 1
    total = np.full(count, span, np.uint64)
    for i in range(span):
        total += words[i : i + count] * _SHINGLE[i]
    total = np.sort(mix(total))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]
