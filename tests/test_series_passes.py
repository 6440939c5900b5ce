"""Features derived series by series: equal to window functions, and used without wide intermediate tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import features, model
from shelfcast.operators.panel import calendar_days, densify, series_facts, series_pairs
from shelfcast.plans import methods
from shelfcast.plans.backtest import backtest, backtest_pairs
from shelfcast.plans.forecast import forecast_facts
from shelfcast.plans.intervals import past_errors
from shelfcast.plans.merge import refresh_changed_series
from shelfcast.schema import CELL, FACT_SCHEMA, SALE

D0 = dt.date(2021, 1, 1)


@pytest.fixture
def panel(spark):
    # Made-up panel: quiet, busy and returned sales, one bulk order, no sales at all, a short series, and closing days.
    draw = np.random.default_rng(5)
    series = {1: draw.poisson(0.3, 90), 2: draw.poisson(900, 90), 3: draw.integers(-5, 9, 90), 4: np.zeros(90), 5: draw.poisson(2, 9)}
    series[1][50] = 1_000_000
    rows = [(D0 + dt.timedelta(days=d), 1, item, int(v)) for item, values in series.items() for d, v in enumerate(values) if d not in (7, 40, 41)]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_features_equal_window_functions(panel):
    names = features.feature_names()
    windows = panel.select(*CELL, SALE, *features.cumulative_columns(), *features.lag_columns(), *features.rolling_columns(), features.target_column())
    expected, found = (df.toPandas().sort_values(["item", "date"]) for df in (windows, features.raw_features(panel, horizon=28)))
    assert features.raw_features(panel, horizon=28).dtypes == windows.dtypes
    for name in [*names, "target"]:
        np.testing.assert_allclose(found[name].to_numpy(float), expected[name].to_numpy(float), rtol=1e-7, atol=1e-7, err_msg=name)


def test_forecasts_from_a_panel_equal_those_from_its_feature_table(panel):
    labelled = features.labelled_features(panel)
    pairs = {
        "model": (model.fit_predict(labelled), model.fit_predict(panel, label=features.label_series())),
        "detrended": (
            model.fit_predict_detrended(features.with_detrended_features(panel)),
            model.fit_predict_detrended(panel, label=features.label_detrended_series()),
        ),
    }
    both = model.fit_predict_both(panel, features.label_series(), features.label_detrended_series()).collect()
    for method, frames in pairs.items():
        expected, found = ({r["item"]: r["prediction"] for r in df.collect()} for df in frames)
        together = {r["item"]: r["prediction"] for r in both if r["method"] == method}
        assert expected.keys() == found.keys() == together.keys() == {1, 2, 3, 4}
        for item, prediction in expected.items():
            size = max(1.0, float(np.abs(prediction).max()))
            np.testing.assert_allclose(np.array([found[item], together[item]]) / size, np.array([prediction] * 2) / size, atol=1e-6)


# A window over each row's frame costs more than the fit itself, so none may come before a fit.
JOBS = {
    "all methods": methods.forecast_methods,
    "refreshed series": lambda facts: refresh_changed_series(facts.where("item < 3"), facts, forecast_facts(facts.where("item < 3"))),
    "past errors": lambda facts: past_errors(backtest_pairs(facts, 1)),
    "backtest": lambda facts: backtest(facts, 1),
    "forecast": forecast_facts,
}


@pytest.mark.parametrize("job", JOBS)
def test_no_window_before_the_fit(panel, job):
    assert "Window" not in JOBS[job](panel)._jdf.queryExecution().optimizedPlan().toString()


# Days without a sale need no rows of their own: the calendar is not joined with the series.
@pytest.mark.parametrize("job", ["all methods", "backtest", "past errors", "forecast"])
def test_no_dense_grid_before_the_fit(panel, job, monkeypatch):
    seen, group = [], model._fit_groups
    monkeypatch.setattr(model, "_fit_groups", lambda rows, *a, **k: (seen.append(rows.count()), group(rows, *a, **k))[1])
    sparse = panel.where("sale <> 0 AND item < 5")
    JOBS[job](sparse)
    assert seen and all(n <= sparse.count() + 4 for n in seen)


def test_sparse_series_give_the_forecasts_of_the_dense_panel(panel):
    # Split cells are summed, and item 4, which sold nothing, keeps its place.
    sparse = panel.where("sale <> 0 OR item = 4 AND date = '2021-01-01'").unionByName(panel.where("item = 3"))
    expected, found = ({r["item"]: r for r in df.collect()} for df in (model.fit_predict(densify(sparse), label=features.label_series()), forecast_facts(sparse)))
    assert expected.keys() == found.keys() == {1, 2, 3, 4, 5}
    for item, row in expected.items():
        assert found[item]["last_date"] == row["last_date"]
        np.testing.assert_allclose(found[item]["prediction"], row["prediction"], rtol=1e-9, atol=1e-9)


def test_series_that_never_change_are_forecast_without_features(panel):
    # Items 4 and 6 never change; the short item 5 has no sale on most of the calendar.
    facts = panel.where("item <> 1").unionByName(panel.where("item = 4").withColumn("item", F.lit(6).cast("long")).withColumn(SALE, F.lit(3)))
    derive = features.label_series()

    def label(day, sale):
        assert sale.min() < sale.max(), "features of a series that never changes"
        return derive(day, sale)

    days, cutoff = calendar_days(facts), D0 + dt.timedelta(days=60)
    rows = series_facts(facts, series_pairs(facts).withColumn("_first", F.lit(D0)), int(days[-1]))
    for forecast, whole in (
        (model.fit_predict(rows, label=label, days=days), model.fit_predict(densify(facts), label=derive)),
        (model.fit_predict_at_cutoffs(rows, [cutoff], label, days=days), model.fit_predict(densify(facts.where(F.col("date") <= F.lit(cutoff))), label=derive)),
    ):
        found, expected = ({r["item"]: r["prediction"] for r in df.collect()} for df in (forecast, whole))
        assert found.keys() == expected.keys() == {2, 3, 4, 5, 6}
        assert found[4] == [0.0] * 28 and found[6] == [3.0] * 28
        for item, prediction in expected.items():
            np.testing.assert_allclose(found[item], prediction, rtol=1e-6, atol=1e-6)


def test_past_errors_from_rows_that_add_up_to_valid_facts(panel):
    # Every cell of item 3 comes in two parts.
    facts = panel.where("item < 5")
    parts = facts.where("item <> 3").unionByName(facts.where("item = 3").withColumn(SALE, F.explode(F.array(F.col(SALE) - 20, F.lit(20)))))
    found, expected = ({r["item"]: r for r in past_errors(backtest_pairs(df, 1)).collect()} for df in (parts, facts))
    assert found.keys() == expected.keys() == {1, 2, 3, 4}
    for item, row in expected.items():
        assert found[item]["n_errors"] == row["n_errors"] == 28
        np.testing.assert_allclose([found[item]["low"], found[item]["high"]], [row["low"], row["high"]], rtol=1e-9, atol=1e-9)


def test_no_window_before_stored_features(panel):
    for derived in (features.feature_table(panel), features.fill_with_training_mean(panel), features.labelled_features(panel)):
        assert "Window" not in derived._jdf.queryExecution().optimizedPlan().toString()


def test_mean_filling_derives_the_wide_rows_once(panel):
    filled = features.fill_with_training_mean(panel)
    plan = filled._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("FlatMapGroupsInArrow") == 1 and "Join" not in plan
    names = features.feature_names()
    raw, found = (df.toPandas().sort_values(["item", "date"]).reset_index(drop=True) for df in (features.raw_features(panel), filled))
    expected = raw[names].astype(float)
    np.testing.assert_allclose(found[names], expected.fillna(expected.mean()), rtol=1e-9)


def test_mean_filling_without_defined_values(spark):
    # One day has no lag, spread or shape, so these take 0.
    row = features.fill_with_training_mean(spark.createDataFrame([(D0, 1, 1, 4)], FACT_SCHEMA)).first()
    assert (row["cum_mean"], row["1_day_lag"], row["cum_std"], row["10_day_rolling_kurt"]) == (4.0, 0.0, 0.0, 0.0)
    assert features.fill_with_training_mean(spark.createDataFrame([], FACT_SCHEMA)).count() == 0
