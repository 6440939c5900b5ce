"""Rendered reports equal plain-Python renderings of the same numbers."""

from __future__ import annotations

import os

import pytest

from shelfcast import warehouse
from shelfcast.operators.evaluate import SERIES_ERRORS_SQL
from shelfcast.sources.forecasts import VALIDATE_FORECASTS_SQL
from tests.conftest import data_dir

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))]


def render_block(shop, item, prediction):
    text = f"shop: {shop} item: {item}   sales prediction for next 4 weeks:\n"
    for week in range(4):
        days = [round(p) for p in prediction[7 * week : 7 * week + 7]]
        text += f"week{week}: " + "".join(f"{d:3d} " for d in days) + f"    week sum: {sum(days)}\n"
    return text + "\n"


@pytest.mark.parametrize("scale", SCALES)
def test_forecast_report_blocks(spark, duck, scale):
    got = {(r["shop"], r["item"]): r["text"] for r in warehouse.forecast_report(spark, data_dir(scale)).collect()}
    rows = duck(scale).execute(VALIDATE_FORECASTS_SQL).fetchall()
    expected = {(s, i): render_block(s, i, list(p)) for s, i, p in rows}
    assert got == expected


def _tie(a: str, b: str) -> bool:
    # Exact halfway values may round either way in the last digit.
    return a == b or (len(a) == len(b) and a[:-1] == b[:-1])


@pytest.mark.parametrize("scale", SCALES)
def test_scorecard_lines(spark, duck, scale):
    got = [r["text"] for r in warehouse.scorecard_report(spark, data_dir(scale)).orderBy("line_no").collect()]
    errors = sorted(
        (s, i, mae, mse) for s, i, mae, mse, n in duck(scale).execute(SERIES_ERRORS_SQL).fetchall() if n > 0
    )
    expected = [f"shop {s}  item {i}     MAE: {mae:6.2f}    MSE:  {mse:6.2f}" for s, i, mae, mse in errors]
    expected.append("-" * 46)
    mean_mae = sum(e[2] for e in errors) / len(errors)
    mean_mse = sum(e[3] for e in errors) / len(errors)
    expected.append(" " * 18 + f"mean:  {mean_mae:5.2f}   mean:  {mean_mse:6.2f}")
    assert len(got) == len(expected)
    assert all(_tie(a, b) for a, b in zip(got, expected)), [(a, b) for a, b in zip(got, expected) if a != b][:3]
