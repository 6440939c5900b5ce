"""The documented example run, rebuilt from its fixed series parameters.

Three shops by four items, 1,000 training days from 2015-03-21 and 56 held-out
days; the published scorecard means are MAE 5.57 and MSE 60.24, scored with
each forecast compared to the actual 28 observed dates later. Rebuilt from the
fixed parameters, every published figure is reproduced to its two decimals.
"""

from __future__ import annotations

import pytest

from shelfcast.operators import evaluate, synth
from shelfcast.plans.forecast import forecast_facts
from shelfcast.schema import PARAMS_SCHEMA

# Amplitude and phase of each (shop, item) series of the example run.
FIXED_PARAMS = [
    (0, 0, 3.778, 36.00),
    (0, 1, 17.76, 20.07),
    (0, 2, 17.36, 2.840),
    (0, 3, 10.25, 35.65),
    (1, 0, 15.36, 1.160),
    (1, 1, 0.189, 35.79),
    (1, 2, 17.35, 32.29),
    (1, 3, 1.904, 34.64),
    (2, 0, 2.008, 33.55),
    (2, 1, 4.186, 19.75),
    (2, 2, 19.36, 7.907),
    (2, 3, 17.10, 33.62),
]


# Published scorecard of the example run: (shop, item) -> (MAE, MSE).
PUBLISHED_SCORES = {
    (0, 0): (1.95, 5.22),
    (0, 1): (8.90, 105.28),
    (0, 2): (9.37, 111.57),
    (0, 3): (5.01, 33.36),
    (1, 0): (7.60, 78.29),
    (1, 1): (0.00, 0.00),
    (1, 2): (8.80, 105.32),
    (1, 3): (1.09, 1.60),
    (2, 0): (1.14, 1.69),
    (2, 1): (2.18, 6.29),
    (2, 2): (11.02, 151.59),
    (2, 3): (9.74, 122.64),
}


@pytest.fixture(scope="module")
def scenario(spark):
    params = spark.createDataFrame(FIXED_PARAMS, PARAMS_SCHEMA)
    train = synth.expand_params(params, "2015-03-21", 1000)
    actual = synth.expand_params(params, "2017-12-15", 56)
    forecast = forecast_facts(train).select("shop", "item", "prediction").cache()
    return train, actual, forecast


def test_training_table_shape(scenario):
    train, _, forecast = scenario
    assert train.agg({"date": "max"}).first()[0].isoformat() == "2017-12-14"
    first = [r["sale"] for r in train.where("shop = 0 AND item = 1").orderBy("date").limit(6).collect()]
    assert first[:4] == [18, 11, 6, 14]
    assert train.where("shop = 1 AND item = 1").count() == 0
    assert forecast.count() == 12


def test_zero_series_forecasts_zero(scenario):
    _, _, forecast = scenario
    row = forecast.where("shop = 1 AND item = 1").first()
    assert row["prediction"] == pytest.approx([0.0] * 28, abs=1e-9)


def test_scorecard_reproduces_the_published_one(scenario):
    _, actual, forecast = scenario
    errors = evaluate.score_shifted_by_horizon(forecast, actual)
    got = {(r["shop"], r["item"]): (round(r["mae"], 2), round(r["mse"], 2)) for r in errors.collect()}
    assert got == PUBLISHED_SCORES
    overall = evaluate.macro_errors(errors).first()
    assert overall["n_series"] == 12
    assert round(overall["mean_mae"], 2) == 5.57 and round(overall["mean_mse"], 2) == 60.24
    same_date = evaluate.series_errors(evaluate.forecast_actual_pairs(forecast, actual, "2017-12-14"))
    zero = same_date.where("shop = 1 AND item = 1").first()
    assert zero["mae"] == pytest.approx(0.0, abs=1e-9)
