"""Mine hard negatives: vectors of other labels that score nearly as high as an anchor's positives.

Anchors are a stated part of the table and meet every row, so the comparison is
laid out in blocks: rows and anchors are packed into matrices of bounded size,
and every pair of blocks is one product of matrices. A block hands on only what
can still matter, the best positives of each anchor and, once those are known,
the first negatives of each positive's window.

What is left is shuffled by anchor and sorted by descending score within the
partitions. One pass over that order opens a window at every positive and emits
the negatives that fall into it, without holding an anchor's rows in memory.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.tables import stored

BLOCK_ROWS = 8_192
SCALE = 256
POSITIVES, NEGATIVES, NEAREST = 5, 5, 80
_BLOCK = "ids binary, labels binary, vectors binary, scores binary"
_PAIR = "anchor_id long, score long, other_id long"


def _usable(embeddings: DataFrame) -> DataFrame:
    """Rows with an id, a label and a vector of finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)


def _packed(rows: DataFrame, scale: int) -> DataFrame:
    """Rows as matrices of whole numbers, ``BLOCK_ROWS`` to a block; ``scores`` are those of an anchor's positives."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            widths = np.diff(vectors.offsets.to_numpy())
            for width in np.unique(widths):
                same = batch.filter(pa.array(widths == width))
                for start in range(0, same.num_rows, BLOCK_ROWS):
                    part = same.slice(start, BLOCK_ROWS)
                    whole = np.floor(scale * part.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float))
                    columns = [part.column("vec_id").to_numpy(), part.column("label").to_numpy().astype(np.int64), whole, part.column("scores").flatten().to_numpy()]
                    yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], ["ids", "labels", "vectors", "scores"])

    return rows.select("vec_id", "label", "embedding", "scores").mapInArrow(pack, _BLOCK)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """For every anchor of every pair of blocks: its id, label and positives' scores, and the ids, labels and scores of the other rows."""
    for batch in batches:
        for pair in batch.to_pylist():
            ids, labels, anchors, anchor_labels = (np.frombuffer(pair[c], np.int64) for c in ("ids", "labels", "anchor_ids", "anchor_labels"))
            rows, queries = (np.frombuffer(pair[c]).reshape(n, -1) for c, n in (("vectors", len(ids)), ("anchor_vectors", len(anchors))))
            if rows.shape[1] != queries.shape[1]:
                continue
            windows = np.frombuffer(pair["anchor_scores"], np.int64).reshape(len(anchors), -1)
            # Sums of whole numbers are exact in floating point as long as they stay below 2**53.
            exact = np.abs(rows).max() * np.abs(queries).max() * rows.shape[1] < 2**53
            for start in range(0, len(anchors), 256):
                part = slice(start, start + 256)
                scores = queries[part] @ rows.T if exact else _long_products(queries[part], rows)
                for anchor, label, window, score in zip(anchors[part], anchor_labels[part], windows[part], scores.astype(np.int64)):
                    yield anchor, label, window, ids, labels, score


def _long_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Products of huge components, summed as Python integers and held within 64 bits."""
    a, b = (np.array([[int(x) for x in row] for row in m.tolist()], object) for m in (queries, rows))
    return np.clip(a @ b.T, -(2**63), 2**63 - 1)


def _first(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest scores, ties by smaller id."""
    if len(scores) > n:
        # Everything that ties with the n-th score takes part in the order.
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
        return near[np.lexsort((ids[near], -scores[near]))][:n]
    return np.lexsort((ids, -scores))


def _best_positives(batches: Iterator[pa.RecordBatch], positives: int) -> Iterator[pa.RecordBatch]:
    for anchor, label, _, ids, labels, scores in _products(batches):
        same = np.flatnonzero((labels == label) & (ids != anchor))
        same = same[_first(ids[same], scores[same], positives)]
        yield _pairs(anchor, scores[same], ids[same])


def _first_negatives(batches: Iterator[pa.RecordBatch], negatives: int, nearest: int) -> Iterator[pa.RecordBatch]:
    for anchor, label, window, ids, labels, scores in _products(batches):
        found = [np.empty(0, np.int64)]
        for positive in np.unique(window[window >= 0]):
            # The bounds are whole numbers, so no product can overflow.
            least = -(-nearest * int(positive) // 100)
            inside = np.flatnonzero((scores >= least) & (scores <= positive) & (labels != label))
            found.append(inside[_first(ids[inside], scores[inside], negatives)])
        chosen = np.unique(np.concatenate(found))
        yield _pairs(anchor, scores[chosen], ids[chosen])


def _pairs(anchor: int, scores: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), anchor)), pa.array(scores), pa.array(ids)], ["anchor_id", "score", "other_id"])


def _mined(batches: Iterator[pa.RecordBatch], negatives: int, nearest: int) -> Iterator[pa.RecordBatch]:
    """Emit each positive's negatives from pairs sorted by anchor, descending score, positives first, and id."""
    anchor, windows = None, []
    for batch in batches:
        found = []
        for current, score, is_negative, other in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "score", "is_negative", "other_id")), strict=True):
            if current != anchor:
                anchor, windows = current, []
            if not is_negative:
                windows.append([other, score, 0])
                continue
            # Scores only fall from here on, so a full or passed window never takes another negative.
            windows = [w for w in windows if w[2] < negatives and nearest * w[1] <= 100 * score]
            for window in windows:
                window[2] += 1
                found.append((anchor, window[0], window[2], other, window[1], score))
        columns = list(zip(*found, strict=True)) or [[]] * 6
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], _MINED_NAMES)


_MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_MINED_NAMES = [c.split()[0] for c in _MINED.split(", ")]


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, nearest: int = NEAREST, scale: int = SCALE
) -> DataFrame:
    """Find hard negatives for the rows chosen by ``is_anchor``.

    Takes ``vec_id``, ``label`` and ``embedding``; other columns are ignored. A
    score is the inner product of two vectors whose components x became
    ``floor(scale * x)``; higher scores come first, ties by smaller id. An
    anchor's positives are its first ``positives`` other rows of the same label.
    For each, the first ``negatives`` rows of other labels are returned that
    score no higher than it and at least ``nearest`` percent of it:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without an id or label, or with a null, empty or not wholly finite
    vector, take no part; vectors of different lengths don't meet. A positive
    below zero has no window. A repeated ``vec_id`` counts as many rows, of
    which none is a positive of another; as an anchor, one of them is used. Scores are held within 64 bits. An
    empty table gives an empty result.
    """
    rows = _usable(embeddings)
    blocks = stored(_packed(rows.withColumn("scores", F.array().cast("array<long>")), scale), "vectors")

    def compared(anchors: DataFrame, name: str, choose) -> DataFrame:
        queries = stored(_packed(anchors, scale), f"{name}-anchors").select(*[F.col(c).alias(f"anchor_{c}") for c in ("ids", "labels", "vectors", "scores")])
        return blocks.hint("shuffle_replicate_nl").crossJoin(queries).mapInArrow(choose, _PAIR)

    chosen = rows.where(is_anchor).dropDuplicates(["vec_id"])
    none = F.array_repeat(F.lit(-1).cast("long"), positives)
    near = compared(chosen.withColumn("scores", none), "positive", functools.partial(_best_positives, positives=positives))
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    best = stored(near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives), "positives")

    scores = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("found"))
    padded = F.slice(F.concat("found", none), 1, positives)
    far = compared(chosen.join(scores, "vec_id").withColumn("scores", padded), "negative", functools.partial(_first_negatives, negatives=negatives, nearest=nearest))

    pairs = best.select("anchor_id", "score", F.lit(False).alias("is_negative"), "other_id").unionByName(far.withColumn("is_negative", F.lit(True)))
    in_order = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "is_negative", "other_id")
    return in_order.mapInArrow(functools.partial(_mined, negatives=negatives, nearest=nearest), _MINED)
