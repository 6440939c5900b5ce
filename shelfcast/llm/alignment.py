"""Align the tokens that two tokenizers give for the same text.

Both token lists cut the text's bytes, so aligning them means merging two sorted
lists of byte ends. The merge is split along diagonals of its path, found by
binary search, into pieces of equal work. Each piece emits the overlapping
tokens on its own; looking one token back across its border stitches the groups
that close there.

How often an overlapping pair of ids occurs is counted over all documents. For
this, documents are handled in blocks: a block numbers its distinct pairs, so a
pair that every document holds costs one row a block, and its documents only
carry the numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.byte_pieces import byte_pieces
from shelfcast.llm.lattice import vocabulary
from shelfcast.llm.tables import stored

BLOCK_CHARS = 1_000_000
PIECE_WORK = 65_536
_SIZES = ("n_a", "n_b", "n_groups", "n_links")


def merge_path(left: np.ndarray, right: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """How many elements of each sorted list lie before every ``work``-th element of their merge, where the left one goes first among equals."""
    n, m = len(left), len(right)
    diagonal = np.append(np.arange(0, n + m, work), n + m)
    low, high = np.maximum(0, diagonal - m), np.minimum(diagonal, n)
    while (searching := low < high).any():
        middle = (low + high) // 2
        first = searching & (left[np.minimum(middle, n - 1)] <= right[np.clip(diagonal - 1 - middle, 0, m - 1)])
        low, high = np.where(first, middle + 1, low), np.where(searching & ~first, middle, high)
    return low, diagonal - low


class Alignment:
    """Overlaps and groups of two lists of token ends over the same bytes.

    ``link_a`` and ``link_b`` are the positions of overlapping tokens; ``closes_a``
    and ``closes_b`` mark the tokens at which both lists end together.
    """

    def __init__(self, ends_a: np.ndarray, ends_b: np.ndarray, work: int = PIECE_WORK):
        self.closes_a, self.closes_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
        links_a, links_b = [], []
        splits = np.stack(merge_path(ends_a, ends_b, work), axis=1).tolist() if len(ends_a) and len(ends_b) else []
        for (a, b), (next_a, next_b) in zip(splits, splits[1:]):
            piece_a, piece_b = ends_a[a:next_a], ends_b[b:next_b]
            # A token overlaps what the other list has open where it ends.
            links_a.append(np.arange(a, next_a))
            links_b.append(b + np.searchsorted(piece_b, piece_a, "left"))
            open_a = a + np.searchsorted(piece_a, piece_b, "right")
            # Where both end together, the left token came first and has the link, perhaps in the piece before.
            both = (open_a > 0) & (ends_a[open_a - 1] == piece_b)
            self.closes_a[open_a[both] - 1] = True
            self.closes_b[b:next_b] = both
            links_a.append(open_a[~both])
            links_b.append(np.arange(b, next_b)[~both])
        self.link_a = np.concatenate(links_a) if links_a else np.empty(0, np.int64)
        self.link_b = np.concatenate(links_b) if links_b else np.empty(0, np.int64)

    def in_groups(self) -> np.ndarray:
        """Positions of all tokens, those of the second list after those of the first, group by group."""
        group_a, group_b = (np.cumsum(c) - c for c in (self.closes_a, self.closes_b))
        until_a, until_b = (np.append(0, np.flatnonzero(c) + 1) for c in (self.closes_a, self.closes_b))
        order = np.empty(len(group_a) + len(group_b), np.int64)
        order[np.arange(len(group_a)) + until_b[group_a]] = np.arange(len(group_a))
        order[np.arange(len(group_b)) + until_a[group_b + 1]] = len(group_a) + np.arange(len(group_b))
        return order


class Aligner:
    """Aligns the byte-level tokenizer at ``path_a`` with the SentencePiece model at ``path_b``."""

    def __init__(self, path_a: str, path_b: str):
        import sentencepiece

        self.a, self.b = byte_pieces(path_a), sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.bytes_a, self.bytes_b = self.a.bytes, vocabulary(path_b).meaning
        self.size_a, self.size_b = (np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))
        # How a token is written in a list of groups, inside a group and at the end of its half.
        self.names = [f"{i}{mark}" for size, close in ((len(self.size_a), "|"), (len(self.size_b), ";")) for i in range(size) for mark in (",", close)]

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text with a leading space by both tokenizers; none where either does not give the text's bytes back."""
        none = np.empty(0, np.int64)
        if not text:
            return none, none
        whole = f" {text}".encode()
        a = self.a.encode(f" {text}", special=False).astype(np.int64)
        b = self.b.encode(text, num_threads=1)
        same = all(b"".join(map(table.__getitem__, ids)) == whole for table, ids in ((self.bytes_a, a.tolist()), (self.bytes_b, b)))
        return (a, np.array(b, np.int64)) if same else (none, none)

    def align(self, texts: list[str]) -> tuple[dict[str, np.ndarray], list[str], np.ndarray, np.ndarray]:
        """Per text its sizes and the digest of its groups; per link its text and its pair of ids."""
        found = [self.tokens(t) for t in texts]
        counts = {f"n_{side}": np.array([len(f[i]) for f in found]) for i, side in enumerate("ab")}
        a, b = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        # All texts in a row: where one ends, both lists end together.
        aligned = Alignment(np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b]))
        text_a = np.repeat(np.arange(len(texts)), counts["n_a"])
        of_link = text_a[aligned.link_a]
        counts["n_groups"] = np.bincount(text_a[aligned.closes_a], minlength=len(texts))
        counts["n_links"] = np.bincount(of_link, minlength=len(texts))
        written = np.concatenate((2 * a + aligned.closes_a, 2 * (len(self.size_a) + b) + aligned.closes_b))[aligned.in_groups()]
        digests, start = [], 0
        for size in (counts["n_a"] + counts["n_b"]).tolist():
            groups = "".join(map(self.names.__getitem__, written[start : start + size].tolist()))[:-1]
            digests.append(hashlib.sha256(groups.encode()).hexdigest() if size else "")
            start += size
        return counts, digests, of_link, (a[aligned.link_a] << 32) | b[aligned.link_b]


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    start, chars, texts = 0, 0, []
    for text in batch.column("text"):
        texts.append(text.as_py() or "")
        chars += len(texts[-1])
        if chars > BLOCK_CHARS:
            yield batch.slice(start, len(texts)), texts
            start, chars, texts = start + len(texts), 0, []
    if texts:
        yield batch.slice(start, len(texts)), texts


def _packed(numbers: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending numbers and how often each occurs, as compressed bytes."""
    return pa.compress(np.concatenate((np.diff(numbers, prepend=0), times)).astype(np.uint32).tobytes(), "zstd", asbytes=True)


def aligned_blocks(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align each document and number the id pairs of each block of documents.

    Besides the documents' sizes and digests, ``links`` holds their pairs'
    numbers; the first document of a block carries its ``pairs`` in the order of
    their numbers and in how many of its documents each is ``held``.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {id_type}, {', '.join(f'{s} long' for s in _SIZES)}, groups_sha256 string, block long, links binary, n_packed int, pairs array<long>, held array<int>"
    names = [f.split()[0] for f in fields.split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(path_a, path_b), TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, texts in _blocks(batch):
                counts, digests, of_link, pair = aligner.align(texts)
                pairs, number = np.unique(pair, return_inverse=True)
                # Common pairs get small numbers, which pack well.
                rank = np.empty(len(pairs), np.int64)
                often = np.argsort(-np.bincount(number, minlength=len(pairs)), kind="stable")
                rank[often] = np.arange(len(pairs))
                own, times = np.unique(of_link * max(1, len(pairs)) + rank[number], return_counts=True)
                text, number = np.divmod(own, max(1, len(pairs)))
                borders = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
                links = [_packed(number[i:j], times[i:j]) for i, j in zip(borders, borders[1:])]
                held = np.bincount(number, minlength=len(pairs))
                others = [None] * (len(texts) - 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        *(pa.array(counts[s], pa.int64()) for s in _SIZES),
                        pa.array(digests, pa.string()),
                        pa.array([block] * len(texts), pa.int64()),
                        pa.array(links, pa.binary()),
                        pa.array(np.diff(borders), pa.int32()),
                        pa.array([pairs[often], *others], pa.list_(pa.int64())),
                        pa.array([held, *others], pa.list_(pa.int32())),
                    ],
                    names,
                )
                block += 1

    return docs.select("doc_id", "text").mapInArrow(align, fields)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """For each block the ``count`` of documents that hold each of its pairs anywhere, and whether it is the ``best`` of its first id."""
    listed = blocks.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("number", "pair"))
    listed = listed.select("block", "number", F.col("pair.pairs").alias("pair"), F.col("pair.held").alias("held"))
    first = F.shiftright("pair", 32).alias("first")
    counts = stored(listed.groupBy("pair").agg(F.sum("held").alias("count")).select("pair", first, "count"), "pair-counts")
    highest = counts.groupBy("first").agg(F.max("count").alias("highest"))
    rated = counts.join(highest, "first").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    return listed.join(rated, "pair").select(F.col("block").alias("of_block"), "number", "count", "best")


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) with those of a SentencePiece model (B).

    Takes ``doc_id`` and ``text``; other columns are ignored. Each text gets a
    leading space. Returns one row per input row: ``doc_id``; the numbers of
    tokens ``n_a`` and ``n_b``, of groups between common ends ``n_groups`` and of
    overlapping pairs ``n_links``; ``n_best``, the links whose pair of ids is held
    by as many documents as any pair with the same A id; ``count_sum``, the
    documents that hold a link's pair, summed over the links; and
    ``groups_sha256``, of the groups written as ``a1,a2|b1;a3|b2,b3``. Null and
    empty texts, and those that either tokenizer does not give back byte for
    byte, count as without tokens: zeros and an empty digest. Each row counts as
    a document, repeated ones too. An empty table gives an empty result.
    """
    blocks = stored(aligned_blocks(docs, path_a, path_b), "aligned")
    names = ["doc_id", *_SIZES, "n_best", "count_sum", "groups_sha256"]

    def add_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs["number"].to_numpy())
        count, best = (pairs[c].to_numpy()[order] for c in ("count", "best"))
        sums = []
        for links, n in zip(texts["links"], texts["n_packed"].to_pylist(), strict=True):
            steps, times = np.frombuffer(pa.decompress(links.as_py(), 8 * n, "zstd"), np.uint32).astype(np.int64).reshape(2, n)
            number = np.cumsum(steps)
            sums.append((int(times @ best[number]), int(times @ count[number])))
        found = texts.append_column("n_best", pa.array([s[0] for s in sums], pa.int64())).append_column("count_sum", pa.array([s[1] for s in sums], pa.int64()))
        return found.select(names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {', '.join(f'{s} long' for s in names[1:-1])}, groups_sha256 string"
    return blocks.drop("pairs", "held").groupBy("block").cogroup(pair_counts(blocks).groupBy("of_block")).applyInArrow(add_up, schema)
