"""Tokenizer alignment against comparing every pair of tokens."""

from __future__ import annotations

import collections
import hashlib

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm import alignment
from shelfcast.llm.byte_pieces import byte_characters
from shelfcast.llm.tables import tokenizer_file

PATHS = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def test_merge_in_pieces_of_any_size():
    draw = np.random.default_rng(0)
    for _ in range(300):
        length = int(draw.integers(1, 40))
        a, b = (np.append(np.flatnonzero(draw.random(length - 1) < draw.random()) + 1, length) for _ in range(2))
        found = alignment.Alignment(a, b, int(draw.integers(1, 9)))
        spans_a, spans_b = (list(zip([0, *ends], ends)) for ends in (a.tolist(), b.tolist()))
        want = {(i, j) for i, (p, q) in enumerate(spans_a) for j, (r, s) in enumerate(spans_b) if max(p, r) < min(q, s)}
        links = list(zip(found.link_a.tolist(), found.link_b.tolist()))
        assert len(links) == len(set(links)) and set(links) == want
        assert found.closes_a.tolist() == np.isin(a, b).tolist() and found.closes_b.tolist() == np.isin(b, a).tolist()


def spelled(text):
    """Ids and bytes of both tokenizers' tokens, straight from their libraries."""
    library = Tokenizer.from_file(PATHS[0])
    library.encode_special_tokens = True
    byte = byte_characters()
    a = library.encode(f" {text}", add_special_tokens=False)
    pieces = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    b = pieces.encode(text)
    names = [pieces.id_to_piece(i) for i in b]
    return (
        [(i, bytes(byte[c] for c in t)) for i, t in zip(a.ids, a.tokens)],
        [(i, bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode()) for i, n in zip(b, names)],
    )


def aligned(texts):
    """The expected result by brute force."""
    links, rows = [], []
    for text in texts:
        a, b = spelled(text) if text else ([], [])
        whole = f" {text}".encode()
        if any(b"".join(t for _, t in side) != whole for side in (a, b)):
            a, b = [], []
        (ends_a, ends_b) = (np.cumsum([len(t) for _, t in side], dtype=int).tolist() for side in (a, b))
        spans = [[(e - len(t), e, i) for e, (i, t) in zip(ends, side)] for ends, side in ((ends_a, a), (ends_b, b))]
        links.append([(i, j) for p, q, i in spans[0] for r, s, j in spans[1] if max(p, r) < min(q, s)])
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append("|".join(",".join(str(i) for _, e, i in side if start < e <= end) for side in spans))
            start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append([len(a), len(b), len(groups), len(links[-1]), digest])
    counts = collections.Counter(pair for found in links for pair in set(found))
    highest = collections.defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    return [(*row[:4], sum(counts[p] == highest[p[0]] for p in found), sum(counts[p] for p in found), row[4]) for row, found in zip(rows, links)]


def test_documents_equal_brute_force(spark):
    # Made-up texts: null, empty, white space, repeated rows, special names, a literal space mark, other scripts and a long one.
    texts = [None, "", " ", "\n\n x", "a<|endoftext|></s>b", "the▁mark", "汉字 été \U0001f600\x00", "one two one two", "one two one two", "one three", "Unbelievably-long words! " * 60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("*", *[F.lit(1).alias(c) for c in ("block", "pair", "links", "count")])
    found = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_tokenizers(docs.repartition(3), *PATHS).collect()}
    assert [found[i] for i in range(len(texts))] == aligned(texts)
    assert alignment.align_tokenizers(docs.limit(0), *PATHS).count() == 0
