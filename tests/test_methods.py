"""Forecast methods side by side: the detrended model, its ranges, the choice per series, and catalog tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from shelfcast import warehouse
from shelfcast.operators.features import with_detrended_features
from shelfcast.operators.model import fit_predict_detrended
from shelfcast.plans.catalog import forecast_catalog_table
from shelfcast.plans.intervals import past_errors
from shelfcast.plans.methods import choose_methods
from shelfcast.schema import FACT_SCHEMA
from shelfcast.session import fresh_path
from tests.conftest import data_dir

D0 = dt.date(2021, 1, 1)


def panel_of(spark, series):
    rows = [(D0 + dt.timedelta(days=i), shop, item, int(v)) for (shop, item), values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def detrended_forecast(values, horizon=28):
    """The same forecast of one gapless series, frame by frame in NumPy."""
    day = np.arange(len(values), dtype=float)
    slope = ((day - day.mean()) * (values - values.mean())).mean() / day.var()
    line = values.mean() + slope * (np.arange(len(values) + horizon) - day.mean())
    rest = values - line[: len(values)]

    def stats(frame):
        n, apart = len(frame), frame - frame.mean()
        spread, varied = (apart**2).sum(), np.ptp(frame) > 1e-9
        variance = spread / (n - 1) if n > 1 else 1.0
        shape = (math.sqrt(n) * (apart**3).sum() / spread**1.5, n * (apart**4).sum() / spread**2 - 3) if varied else (1.0, 1.0)
        return [frame.sum(), frame.mean(), frame.min(), frame.max(), math.sqrt(variance), variance, *shape]

    rows = []
    for t in range(len(rest)):
        lags = [rest[t - d] if t >= d else 1.0 for d in (1, 2, 10)]
        rows.append(stats(rest[: t + 1]) + lags + [x for d in (1, 2, 10) for x in stats(rest[max(0, t - d) : t + 1])])
    x, y = np.array(rows), rest[horizon:]
    train = x[:-horizon]
    scale = np.where(train.std(axis=0) <= 1e-9, 1.0, train.std(axis=0))
    beta = np.linalg.lstsq((train - train.mean(axis=0)) / scale, y - y.mean(), rcond=1e-7)[0]
    return (x[-horizon:] - train.mean(axis=0)) / scale @ beta + y.mean() + line[-horizon:]


def test_detrended_forecast(spark):
    draw = np.random.default_rng(4)
    # Made-up series: rising sales, the same with 50 more a day, none at all, and a straight line.
    rising = draw.poisson(3 + np.arange(160) / 20)
    series = {(1, 1): rising, (1, 2): rising + 50, (2, 1): np.zeros(160), (2, 2): np.arange(160)}
    found = {(r["shop"], r["item"]): r["prediction"] for r in fit_predict_detrended(with_detrended_features(panel_of(spark, series))).collect()}
    assert found[1, 1] == pytest.approx(detrended_forecast(rising.astype(float)), abs=1e-6)
    assert found[1, 2] == pytest.approx([p + 50 for p in found[1, 1]], abs=1e-6)
    assert found[2, 1] == [0.0] * 28
    assert found[2, 2] == pytest.approx(np.arange(160, 188), abs=1e-6)


def test_equal_methods_tie(spark):
    # Made-up trial errors.
    rows = [("model", 1, 1, 2.0), ("seasonal", 1, 1, 2.0009), ("mean", 1, 1, 2.0011), ("detrended", 1, 2, 0.5), ("model", 1, 2, 0.6), ("mean", 1, 3, 1.0)]
    found = {r["item"]: (r["method"], r["trial_mae"]) for r in choose_methods(spark.createDataFrame(rows, "method string, shop long, item long, mae double")).collect()}
    assert found == {1: ("seasonal", 2.0009), 2: ("detrended", 0.5), 3: ("mean", 1.0)}


@pytest.mark.parametrize("coverage", [80, 90, 95, 100])
def test_ranges_hold_their_share_of_past_errors(spark, coverage):
    draw = np.random.default_rng(coverage)
    errors = {item: draw.integers(-9, 9, n).astype(float).tolist() for item, n in enumerate((1, 2, 9, 10, 28, 110, 112))}
    pairs = spark.createDataFrame([(1, item, 0.0, e) for item, es in errors.items() for e in es] + [(1, 99, 0.0, None)], "shop long, item long, prediction double, actual double")
    found = {r["item"]: r for r in past_errors(pairs, coverage).collect()}
    assert found.keys() == errors.keys()
    for item, es in errors.items():
        n, tail = len(es), round(1000 - 10 * coverage) // 2
        low, high = (sorted(es)[max(1, -(-share * n // 1000)) - 1] for share in (tail, 1000 - tail))
        assert tuple(found[item])[2:] == (low, high, n)
        assert sum(low <= e <= high for e in es) >= coverage * n / 100


def test_best_method_follows_the_trial(spark):
    rows = warehouse.forecast_best_method(spark, data_dir("sf0.001")).collect()
    scores = {r["method"] for r in rows}
    plain = {(r["shop"], r["item"], r["step"]): r["prediction"] for r in warehouse.naive_mean_forecast(spark, data_dir("sf0.001")).collect()}
    assert scores <= {"mean", "seasonal", "model", "detrended"} and len(rows) == len(plain)
    assert all(r["prediction"] == pytest.approx(plain[r["shop"], r["item"], r["step"]]) for r in rows if r["method"] == "mean")


def test_baselines_score_alike_beside_the_model(spark):
    scored = warehouse.score_trained_forecasts(spark, data_dir("sf0.001")).toPandas()
    means = scored[scored["n_scored"] > 0].groupby("method")[["mae", "mse"]].mean()
    for r in warehouse.naive_baseline_scores(spark, data_dir("sf0.001")).collect():
        assert means.loc[r["method"]].tolist() == pytest.approx([r["mean_mae"], r["mean_mse"]])
    assert set(means.index) == {"mean", "seasonal", "model", "detrended"}


def test_catalog_tables_are_replaced(spark):
    table = f"{data_dir('sf0.001')}/daily_sales.parquet"
    # A view of the same name must not stand in for the table.
    spark.range(1).createOrReplaceTempView("shop_facts")
    expected = {(r["shop"], r["item"]): r["prediction"] for r in warehouse.forecast_array(spark, data_dir("sf0.001")).collect()}
    for _ in range(2):
        found = forecast_catalog_table(spark, table, "shop_facts", fresh_path(spark, "catalog"))
        assert {(r["shop"], r["item"]): pytest.approx(r["prediction"]) for r in found.collect()} == expected
    assert spark.sql("SELECT * FROM default.shop_facts_prediction").count() == len(expected)
    assert spark.table("default.shop_facts").columns == ["date", "shop", "item", "sale"]
    spark.catalog.dropTempView("shop_facts")
