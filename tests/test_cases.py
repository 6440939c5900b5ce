"""Hand-built cases for the edge semantics of panels, features, model, scoring and reports."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import evaluate, features, model, panel
from shelfcast.plans.forecast import forecast_facts
from shelfcast.schema import FACT_SCHEMA, FORECAST_SCHEMA
from shelfcast.sources.facts import split_valid, valid_facts
from shelfcast.sources.forecasts import lookup, validate_forecasts

D0 = dt.date(2020, 1, 1)


def facts_df(spark, rows):
    return spark.createDataFrame([(D0 + dt.timedelta(days=d), s, i, v) for d, s, i, v in rows], FACT_SCHEMA)


def series(spark, values, shop=0, item=0, shuffle=True):
    rows = [(k, shop, item, v) for k, v in enumerate(values)]
    if shuffle:
        random.Random(7).shuffle(rows)
    return facts_df(spark, rows)


def test_densify_modes(spark):
    facts = facts_df(spark, [(0, 0, 0, 2), (1, 1, 1, 7), (3, 0, 0, 5)])
    observed = panel.densify(facts)
    assert observed.count() == 12 and observed.where("sale = 0").count() == 9
    contiguous = panel.densify(facts, panel.CONTIGUOUS)
    assert contiguous.count() == 16 and contiguous.where("sale = 0").count() == 13
    pairs = panel.densify(facts, pairs=panel.OBSERVED)
    assert pairs.count() == 6 and pairs.where("sale = 0").count() == 3
    row = features.raw_features(observed).where("shop = 0 AND item = 0 AND date = '2020-01-04'").first()
    assert row["2_day_lag"] == 2 and row["2_day_rolling_sum"] == 5


def test_densify_laws(spark):
    facts = facts_df(spark, [(0, 0, 0, 2), (1, 1, 1, 7), (3, 0, 0, -5), (3, 1, 0, 0)])
    dense = panel.densify(facts)
    again = panel.densify(dense)
    assert sorted(dense.collect()) == sorted(again.collect())
    assert dense.agg(F.sum("sale")).first()[0] == 4
    nonzero = {tuple(r) for r in dense.where("sale != 0").collect()}
    assert nonzero == {tuple(r) for r in facts.where("sale != 0").collect()}
    gaps = panel.panel_gaps(facts)
    assert sorted(gaps.unionByName(facts).collect()) == sorted(dense.collect())


def test_window_features_match_worked_values(spark):
    dense = panel.densify(series(spark, [2, 7, 0, 0, 0]))
    rows = features.raw_features(dense).orderBy("date").collect()

    def got(c):
        return [r[c] for r in rows]

    assert got("cum_sum") == [2, 9, 9, 9, 9]
    assert got("cum_mean") == pytest.approx([2, 4.5, 3, 2.25, 1.8])
    assert got("cum_var")[0] is None and got("cum_var")[1:] == pytest.approx([12.5, 13, 10.916667, 9.2], abs=1e-6)
    assert got("cum_skew")[0] is None and got("cum_skew")[1:] == pytest.approx([0, 0.470330, 0.900382, 1.233224], abs=1e-6)
    assert got("cum_kurt")[0] is None and got("cum_kurt")[1:] == pytest.approx([-2, -1.5, -0.910320, -0.184192], abs=1e-6)
    assert got("2_day_lag") == [None, None, 2, 7, 0]
    assert got("2_day_rolling_sum") == [2, 9, 9, 7, 0]
    assert got("2_day_rolling_std")[0] is None and got("2_day_rolling_std")[1:] == pytest.approx([3.535534, 3.605551, 4.041452, 0], abs=1e-6)
    assert got("2_day_rolling_skew")[4] is None and got("2_day_rolling_kurt")[4] is None
    filled = features.feature_table(dense).orderBy("date").collect()
    assert filled[4]["2_day_rolling_skew"] == 1.0 and filled[0]["2_day_lag"] == 1
    assert dict(features.feature_table(dense).dtypes)["2_day_lag"] == "int"


def test_later_sales_never_change_earlier_features(spark):
    a = features.feature_table(panel.densify(series(spark, [3, 1, 4, 1, 5, 9, 2, 6])))
    b = features.feature_table(panel.densify(series(spark, [3, 1, 4, 1, 5, 90, 20, 60])))

    def early(df):
        return sorted(df.where("date < '2020-01-06'").drop("sale").collect())

    assert early(a) == early(b)


def test_calendar_gap_shifts_lags_not_rolling_frames(spark):
    # Day 2 has no fact anywhere: the observed calendar skips it.
    facts = facts_df(spark, [(0, 0, 0, 1), (1, 0, 0, 2), (3, 0, 0, 4)])
    rows = features.raw_features(panel.densify(facts)).orderBy("date").collect()
    assert [r["1_day_lag"] for r in rows] == [None, 1, 2]
    assert [r["1_day_rolling_sum"] for r in rows] == [1, 3, 4]


def forecast_values(spark, values):
    out = model.forecast_long(forecast_facts(panel.densify(series(spark, values)).select("date", "shop", "item", "sale")))
    return [r["prediction"] for r in out.orderBy("step").collect()], out


def test_linear_series_is_extrapolated_in_order(spark):
    preds, out = forecast_values(spark, list(range(1, 201)))
    assert preds == pytest.approx(list(range(201, 229)), abs=1e-6)
    first = out.orderBy("step").first()
    assert first["forecast_date"] == D0 + dt.timedelta(days=200)


def test_falling_series_is_not_clipped(spark):
    preds, _ = forecast_values(spark, list(range(200, 0, -1)))
    assert preds == pytest.approx([-k for k in range(0, 28)], abs=1e-6)


def test_short_series_get_no_forecast(spark):
    preds, _ = forecast_values(spark, list(range(1, 29)))
    assert preds == []


def test_all_zero_series_forecasts_zero(spark):
    facts = facts_df(spark, [(d, 0, 0, 1 + d % 3) for d in range(60)] + [(0, 1, 1, 0)])
    out = model.forecast_long(forecast_facts(facts)).where("shop = 1 AND item = 0")
    assert [r["prediction"] for r in out.collect()] == pytest.approx([0.0] * 28)


def test_model_matches_independent_numpy_fit(spark):
    rng = np.random.default_rng(3)
    values = [int(v) for v in rng.poisson(6, 120)]
    dense = panel.densify(series(spark, values))
    labelled = features.labelled_features(dense).orderBy("date").toPandas()
    names = features.feature_names()
    x = labelled[names].to_numpy(float)
    y = labelled["target"].to_numpy(float)
    train = ~np.isnan(y)
    mu = x[train].mean(0)
    sd = x[train].std(0)
    const = x[train].max(0) == x[train].min(0)
    sd[const] = 1.0
    z = (x - mu) / sd
    z[:, const] = 0.0
    beta = np.linalg.pinv(z[train], rcond=1e-10) @ (y[train] - y[train].mean())
    expected = z[-28:] @ beta + y[train].mean()
    got = model.fit_predict(features.labelled_features(dense)).first()["prediction"]
    assert got == pytest.approx(list(expected), rel=1e-6, abs=1e-6)


def accepted_of(spark, rows):
    return validate_forecasts(spark.createDataFrame(rows, FORECAST_SCHEMA))


def test_scoring_offsets(spark):
    accepted, _ = accepted_of(spark, [(0, 0, [float(k) for k in range(1, 29)])])
    last_train = "2019-12-31"
    holdout = facts_df(spark, [(k - 1, 0, 0, k) for k in range(1, 57)])
    same_date = evaluate.series_errors(evaluate.forecast_actual_pairs(accepted, holdout, last_train)).first()
    assert same_date["mae"] == 0 and same_date["n_scored"] == 28
    offset = evaluate.score_shifted_by_horizon(accepted, holdout).first()
    assert offset["mae"] == pytest.approx(28) and offset["mse"] == pytest.approx(784)


def test_series_missing_from_actuals_scores_against_zero(spark):
    accepted, _ = accepted_of(spark, [(0, 0, [2.0] * 28), (5, 5, [1.0] * 28)])
    holdout = facts_df(spark, [(k, 0, 0, 2) for k in range(28)])
    errors = {(r["shop"], r["item"]): r for r in evaluate.series_errors(evaluate.forecast_actual_pairs(accepted, holdout, "2019-12-31")).collect()}
    assert errors[(0, 0)]["mae"] == 0 and errors[(5, 5)]["mae"] == 1 and errors[(5, 5)]["n_scored"] == 28


def test_validation_reasons(spark):
    ok = [0.5] * 28
    rows = [
        (0, 0, ok),
        (0, 1, None),
        (0, 2, [1.0] * 27),
        (0, 3, ok[:27] + [float("nan")]),
        (1, 0, ok),
        (1, 0, ok),
        (1, 1, ok[:27] + [float("inf")]),
    ]
    accepted, rejected = accepted_of(spark, rows)
    assert [(r["shop"], r["item"]) for r in accepted.collect()] == [(0, 0)]
    reasons = sorted((r["shop"], r["item"], r["reason"]) for r in rejected.collect())
    assert reasons == [
        (0, 1, "null"),
        (0, 2, "length"),
        (0, 3, "not_finite"),
        (1, 0, "repeated_series"),
        (1, 0, "repeated_series"),
        (1, 1, "not_finite"),
    ]


def test_lookup_treats_zero_as_a_key(spark):
    rows = [(s, i, [0.0] * 28) for s in range(3) for i in range(4)]
    df = spark.createDataFrame(rows, FORECAST_SCHEMA)
    assert lookup(df, shop=0).count() == 4
    assert lookup(df, item=0).count() == 3
    assert lookup(df, shop=0, item=0).count() == 1
    assert lookup(df).count() == 12


def test_ingest_keeps_one_row_per_cell(spark):
    raw = facts_df(spark, [(0, 0, 0, 3), (0, 0, 0, 3), (0, 0, 0, 4), (1, 0, 0, 0), (2, 0, 0, -2)])
    raw = raw.unionByName(spark.createDataFrame([(D0, 0, None, 5), (None, 0, 1, 5)], FACT_SCHEMA))
    got = sorted((r["date"], r["sale"]) for r in valid_facts(raw).collect())
    assert got == [(D0, 7), (D0 + dt.timedelta(days=1), 0), (D0 + dt.timedelta(days=2), -2)]
    _, rejected = split_valid(raw)
    assert sorted(r["reason"] for r in rejected.collect()) == ["date", "item"]


def test_detrended_series_sum_to_zero(spark):
    dense = panel.densify(series(spark, [1, 5, 2, 8, 3, 9, 4]))
    out = features.detrend(dense).agg(F.sum("detrended")).first()[0]
    assert math.isclose(out, 0.0, abs_tol=1e-9)


def test_forecast_array_round_trip(spark):
    arrays = forecast_facts(panel.densify(series(spark, [3, 1, 4, 1, 5, 9, 2, 6] * 8)).select("date", "shop", "item", "sale"))
    rows = model.forecast_long(arrays)
    back = model.forecast_array(rows.orderBy(F.rand(5)))
    assert [list(r["prediction"]) for r in back.collect()] == [list(r["prediction"]) for r in arrays.collect()]
    again = model.forecast_long(back.join(arrays.select("shop", "item", "last_date"), ["shop", "item"]))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows.collect()))
