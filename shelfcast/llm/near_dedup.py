"""Similarity join of documents on five-word shingles with signature trees.

Two documents link when the Jaccard similarity of their shingle sets reaches
0.75. Documents with equal sets collapse first. Min-hash bands bring documents
that can link into common blocks. Inside a block the members become the leaves
of a signature tree: every node holds the OR of its members' token bitmaps and
the range of their sizes, and a dual traversal drops every pair of nodes whose
greatest possible overlap is too small. Pairs of leaves that remain are compared
exactly on their whole shingle sets.

A first pass compares each member only with its block's smallest one, which
already joins large groups of copies; the trees then look for pairs between
different components alone, so a group of n copies never costs n * n pairs.

A pair at the threshold itself misses all 24 bands with probability 3e-9; more
similar pairs even less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import components
from shelfcast.llm.shingles import mix, shingle_set
from shelfcast.llm.tables import stored

BANDS, ROWS = 24, 2
SIGNATURE_BITS = 2048
FAN_OUT = 8
BLOCK_MEMBERS = 2000

_SEEDS = np.random.default_rng(11).integers(1, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of min-hashes; equal keys put documents into a common block."""
    smallest = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        part = shingles[start : start + 1024]
        np.minimum(smallest, (mix(part)[:, None] * _SEEDS[None, :]).min(axis=0), out=smallest)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in smallest.reshape(ROWS, BANDS):
        keys = mix(keys + mix(row))
    return keys.view(np.int64)


def token_bitmap(shingles: np.ndarray) -> bytes:
    """One bit per hashed shingle."""
    bits = np.zeros(SIGNATURE_BITS, bool)
    bits[(shingles >> np.uint64(7)) % np.uint64(SIGNATURE_BITS)] = True
    return np.packbits(bits).tobytes()


def enough_overlap(shared, size_a, size_b):
    """Whether the intersection reaches 75 % of the union."""
    return 100 * shared >= 75 * (size_a + size_b - shared)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py())
            if len(shingles):
                order = np.arange(1, len(shingles) + 1, dtype=np.uint64)
                # Two sums over the whole set identify it with 128 bits.
                key = np.array([mix(shingles).sum(), (mix(shingles ^ np.uint64(0x5BD1E995)) * (order | np.uint64(1))).sum()])
                rows.append((len(shingles), key.tobytes(), band_keys(shingles), token_bitmap(shingles)))
            else:
                rows.append((0, None, None, None))
        n, key, bands, bitmap = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(key, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(bitmap, pa.binary())],
            ["doc_id", "n_shingles", "set_key", "bands", "bitmap"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t.as_py()).tobytes() for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["id", "shingles"])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True):
            a, b = (np.frombuffer(x.as_py(), np.uint64) for x in (a, b))
            merged = np.sort(np.concatenate((a, b)), kind="stable")
            linked.append(bool(enough_overlap(int((merged[1:] == merged[:-1]).sum()), len(a), len(b))))
        kept = batch.filter(pa.array(linked, pa.bool_()))
        yield pa.RecordBatch.from_arrays([kept.column("a"), kept.column("b")], ["a", "b"])


class SignatureTree:
    """Bitmaps and size ranges of documents, level by level from the leaves to the root."""

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray):
        ones = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, ones)]
        while len(self.levels[-1][0]) > 1:
            bits, least, most, ones = self.levels[-1]
            starts = np.arange(0, len(bits), FAN_OUT)
            self.levels.append(
                (np.bitwise_or.reduceat(bits, starts), np.minimum.reduceat(least, starts), np.maximum.reduceat(most, starts), np.minimum.reduceat(ones, starts))
            )

    def may_link(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether some pair of documents below two nodes can still overlap enough.

        A document has at least as many shingles outside the other as it has
        bits outside the other node's bitmap, so its size less those bits
        bounds the overlap. The overlap must reach 3/7 of the two sizes' sum.
        """
        bits, least, most, ones = self.levels[level]
        common = np.empty(len(a), np.int64)
        for i in range(0, len(a), 4096):
            part = slice(i, i + 4096)
            common[part] = np.bitwise_count(bits[a[part]] & bits[b[part]]).sum(axis=1, dtype=np.int64)
        fits = np.ones(len(a), bool)
        for x, y in ((a, b), (b, a)):
            fits &= 4 * most[x] >= 3 * least[y]
            # size_x - bits outside >= 3/7 (size_x + size_y), at its most favourable sizes
            fits &= 4 * most[x] - 7 * np.maximum(ones[x] - common, 0) >= 3 * least[y]
        return fits

    def pairs(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Dual traversal: pairs of leaves of different groups that can link."""
        a = b = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            fits = self.may_link(level, a, b)
            a, b = a[fits], b[fits]
            if level:
                below = len(self.levels[level - 1][0])
                step = np.arange(FAN_OUT)
                left = (a[:, None, None] * FAN_OUT + step[None, :, None]) + 0 * step[None, None, :]
                right = (b[:, None, None] * FAN_OUT + step[None, None, :]) + 0 * step[None, :, None]
                inside = (left < below) & (right < below) & (left <= right)
                a, b = left[inside], right[inside]
        different = groups[a] != groups[b]
        return a[different], b[different]


def _block_pairs(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values(["n_shingles", "bitmap"])
    bitmaps = np.frombuffer(b"".join(block["bitmap"]), np.uint64).reshape(len(block), -1)
    a, b = SignatureTree(bitmaps, block["n_shingles"].to_numpy()).pairs(block["component"].to_numpy())
    ids, parts = block["id"].to_numpy(), block["part"].to_numpy()
    across = (parts[a] != parts[b]) | (key[1] == key[2])
    return pd.DataFrame({"a": ids[a][across], "b": ids[b][across]})


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose shingle sets overlap enough."""
    pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("shingles_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("shingles_b")), "b"
    )
    id_type = sets.schema["id"].dataType.simpleString()
    return both.select("a", "b", "shingles_a", "shingles_b").mapInArrow(_verified, f"a {id_type}, b {id_type}")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that are linked through similar ones.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``n_shingles`` (size of its shingle set) and
    ``component_id`` (smallest ``doc_id`` reachable by links, itself included).
    A null or blank text has no shingles and links with nothing. Rows that
    repeat a ``doc_id`` count as one document; a row without ``doc_id`` has no
    component.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    profiles = stored(
        texts.mapInArrow(_profiles, f"doc_id {id_type}, n_shingles long, set_key binary, bands array<bigint>, bitmap binary"),
        "shingle-profiles",
    )
    named = profiles.where("doc_id IS NOT NULL AND n_shingles > 0")
    # Documents with equal sets share one node, named by their smallest id.
    nodes = stored(named.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.min_by(F.struct("n_shingles", "bands", "bitmap"), "doc_id").alias("p")).select("set_key", "id", "p.*"), "nodes")
    placed = nodes.select("id", F.explode("bands").alias("block"))
    shared = placed.groupBy("block").agg(F.min("id").alias("leader"), F.count("*").alias("members")).where("members > 1")
    members = stored(placed.join(shared, "block"), "blocks")
    suspects = members.select(F.col("id").alias("doc_id")).distinct()
    sets = stored(texts.join(suspects, "doc_id").mapInArrow(_shingle_sets, f"id {id_type}, shingles binary"), "shingle-sets")

    first_links = stored(_links(members.select(F.col("leader").alias("a"), F.col("id").alias("b")), sets), "links")
    first = components(first_links)
    labelled = members.join(first, F.col("id") == F.col("node"), "left").select("block", "members", "id", F.coalesce("component", "id").alias("component"))
    mixed = labelled.groupBy("block").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("block")
    # A large block is cut into parts and every two parts meet in a group of their own.
    parts = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    open_blocks = (
        labelled.join(mixed, "block")
        .withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("block", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "id", "component")
        .join(nodes.select("id", "n_shingles", "bitmap"), "id")
    )
    more = open_blocks.groupBy("block", "i", "j").applyInPandas(_block_pairs, f"a {id_type}, b {id_type}")
    final = components(first_links.unionByName(_links(more, sets)))

    found = nodes.select("set_key", "id").join(final, F.col("id") == F.col("node"), "left").select("set_key", F.coalesce("component", "id").alias("component"))
    return profiles.join(found, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of near-duplicates, the one with the smallest ``doc_id``, and all their columns."""
    dropped = near_duplicates(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
