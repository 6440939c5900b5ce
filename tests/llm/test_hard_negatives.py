"""Hard negatives against scoring and sorting every pair."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def mined(rows, is_anchor, positives=5, negatives=5, nearest=80):
    """The expected result by brute force."""
    usable = [(i, lab, [math.floor(256 * x) for x in v]) for i, lab, v in rows if i is not None and lab is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, label, vector in (r for r in usable if is_anchor(r[0])):
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, lab) for i, lab, v in usable if len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            window = [s for s in scored if s[2] != label and nearest * -p <= 100 * -s[0] <= 100 * -p]
            found |= {(anchor, positive, k + 1, i, -p, -n) for k, (n, i, _) in enumerate(window[:negatives])}
    return found


@pytest.mark.parametrize("block_rows", [7, 10_000])
def test_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    draw = random.Random(3)
    # Made-up vectors: coarse values give many ties; some rows are copies, null, not finite, huge, empty or of another length.
    rows = [(i, draw.randint(0, 3), [draw.randint(-1, 4) / 8 for _ in range(3)]) for i in range(120)]
    rows += [(200 + i, i % 4, rows[0][2]) for i in range(20)]
    rows += [(300, None, [0.5] * 3), (310, 1, None), (320, 1, []), (330, 1, [0.5, None, 1.0]), (340, 2, [float("nan")] * 3), (350, 2, [float("inf"), 0.0, 0.0])]
    rows += [(360, 1, [1.0, 1.0]), (361, 1, [1.0, 0.875]), (362, 2, [0.875, 1.0]), (370, 0, [2.0**41, 0.0, 0.0]), (None, 1, [0.5] * 3)]
    table = spark.createDataFrame(rows, SCHEMA).select("*", *[F.lit(1).alias(c) for c in ("scores", "score", "anchor_id", "ids")])
    result = hard_negatives.mine_hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0).collect()
    assert len(result) == len(set(result))
    assert {tuple(r) for r in result} == mined(rows, lambda i: i % 10 == 0)


def test_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
