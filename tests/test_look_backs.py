"""Merged long frames equal frames that are summed anew for every row."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shelfcast.operators.features import STATS, feature_names, fill_undefined, geometric_interval_features, lag_columns, rolling_columns
from shelfcast.schema import CELL, FACT_SCHEMA, SALE

LOOK_BACKS = (1, 2, 4, 8, 16, 32, 64)


def test_merged_frames_equal_sliding_frames(spark):
    draw = random.Random(5)
    # Made-up series: missing days, a constant one, a single row, negative and very large values.
    series = {(1, 1): [draw.randint(-2, 9) for _ in range(150)], (1, 2): [3] * 150, (2, 1): [7], (2, 2): [draw.choice([0, 0, 5, 2_000_000]) for _ in range(150)]}
    rows = [(dt.date(2021, 1, 1) + dt.timedelta(days=i), shop, item, v) for (shop, item), values in series.items() for i, v in enumerate(values) if i % 11 != 4 and not 60 < i < 70]
    panel = spark.createDataFrame(rows, FACT_SCHEMA)
    names = [n for n in feature_names(LOOK_BACKS) if not n.startswith("cum_")]
    wide = fill_undefined(panel.select(*CELL, SALE, *lag_columns(LOOK_BACKS), *rolling_columns(LOOK_BACKS)), names)
    want = {(*r[:3], d): [r[SALE], r[f"{d}_day_lag"], *(r[f"{d}_day_rolling_{s}"] for s in STATS)] for r in wide.collect() for d in LOOK_BACKS}
    found = {tuple(r)[:4]: list(r)[4:] for r in geometric_interval_features(panel, LOOK_BACKS).collect()}
    assert found.keys() == want.keys()
    for key, values in want.items():
        assert found[key] == pytest.approx(values, rel=1e-9, abs=1e-9), key
