"""Encode texts with a byte-level BPE tokenizer file.

The file of the ``tokenizers`` library names pieces in printable characters, one
for each byte. Its merges are listed in the order of the ids, which is all that
``tiktoken`` needs; that library gives the same ids in a fraction of the time.
"""

from __future__ import annotations

import functools

import numpy as np

# How byte-level tokenizers split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The byte behind each character of a piece's name: printable Latin-1 characters stand for themselves, the others follow from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class BytePieces:
    """The tokenizer at ``path``."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        added = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        byte = byte_characters()
        ranks = {bytes(map(byte.__getitem__, name)): i for name, i in self.library.get_vocab().items() if name not in added}
        self.encoding = tiktoken.Encoding("pieces", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=added)
        self.bytes = [b""] * (max([*ranks.values(), *added.values()]) + 1)
        for piece, i in ranks.items():
            self.bytes[i] = piece

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """Ids of a text; ``special`` says whether the names of special tokens in it stand for those tokens."""
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:
            # Millions of spaces in a row are too much for its splitting; the other library is slower but takes them.
            self.library.encode_special_tokens = not special
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)


@functools.lru_cache(maxsize=2)
def byte_pieces(path: str) -> BytePieces:
    """The tokenizer at a path, loaded once per process."""
    return BytePieces(path)
