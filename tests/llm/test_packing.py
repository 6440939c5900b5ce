"""Packing against exhaustive search and the tokenizer's own ids."""

from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm import packing
from shelfcast.llm.byte_pieces import BytePieces
from shelfcast.llm.tables import tokenizer_file

PATH = tokenizer_file("byte_bpe_50k.json")


def fewest_bins(lengths, capacity):
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            rest = list(rooms)
            rest.remove(room)
            place(i + 1, [*rest, room - lengths[i]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_bins_are_as_few_as_possible():
    draw, better = random.Random(1), 0
    for k in range(400):
        capacity = draw.choice([10, 20, 30])
        low, high = (1, capacity) if k % 2 else (capacity // 5, capacity // 2 + 1)
        lengths = sorted((draw.randint(low, high) for _ in range(draw.randint(1, 10))), reverse=True)
        number, offset = packing.fill_bins(np.array(lengths), capacity)
        assert number.max() + 1 == fewest_bins(lengths, capacity)
        better += number.max() + 1 < len(packing.best_fit(np.bincount(lengths, minlength=capacity + 1).tolist()))
        for b in range(number.max() + 1):
            inside = sorted((offset[i], lengths[i]) for i in np.flatnonzero(number == b))
            assert [o for o, _ in inside] == [sum(n for _, n in inside[:j]) for j in range(len(inside))]
            assert sum(n for _, n in inside) <= capacity
    assert better


def test_ids_equal_the_library():
    pieces, library = BytePieces(PATH), Tokenizer.from_file(PATH)
    # Made-up texts with special names, odd spaces, other scripts and a run of spaces that one of the libraries refuses.
    for text in ("", "a<|endoftext|>b  c\n\n d", "été 123 　x\x00 汉字 \U0001f600's", " " * 1_500_000 + "x"):
        for special in (True, False):
            library.encode_special_tokens = not special
            assert pieces.encode(text, special).tolist() == library.encode(text, add_special_tokens=False).ids


def test_pieces_hold_the_documents(spark):
    # Made-up texts: null, empty, repeated rows, a special name, and one that needs several sequences.
    texts = [(1, None), (2, ""), (3, "one two three"), (3, "one two three"), (4, "a<|endoftext|>b"), (5, "seven green birds " * 700), (None, "no id")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").select("*", *[F.lit(1).alias(c) for c in ("pack", "piece", "offset", "length")])
    rows = packing.pack_documents(docs, PATH, capacity=64).collect()
    library, want = Tokenizer.from_file(PATH), []
    for doc_id, text in texts:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        first = (len(ids) - 1) % 64 + 1
        for k, start in enumerate([0, *range(first, len(ids), 64)]):
            part = ids[start : first if k == 0 else start + 64]
            want.append((doc_id, k, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:5]) for r in rows)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for inside in map(sorted, sequences.values()):
        assert [o for o, _ in inside] == [sum(n for _, n in inside[:j]) for j in range(len(inside))]
    assert len(sequences) == -(-sum(r["length"] for r in rows) // 64)
    assert packing.pack_documents(docs.limit(0), PATH).count() == 0
