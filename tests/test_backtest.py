"""The one-pass backtest equals forecasting each cut-off's history separately."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.evaluate import score_forecast_rows
from shelfcast.operators.model import forecast_long
from shelfcast.plans.backtest import backtest, cutoffs_of
from shelfcast.plans.forecast import forecast_facts
from shelfcast.schema import FACT_SCHEMA

D0 = dt.date(2021, 1, 1)


def made_up_history(spark):
    # Made-up facts: three shops, four items, one closing day, an item that
    # starts late and a shop that opens after the first cut-off.
    rng = np.random.default_rng(11)
    rows = []
    for d in range(200):
        day = D0 + dt.timedelta(days=d)
        if d == 40:
            continue
        for shop in (1, 2, 3):
            if shop == 3 and d < 150:
                continue
            for item in (7, 8, 9, 10):
                if item == 10 and d < 90:
                    continue
                v = int(rng.poisson(2 + item % 4))
                if v:
                    rows.append((day, shop, item, v))
    return spark.createDataFrame(rows, FACT_SCHEMA)


def one_cutoff_at_a_time(facts, origins=4, horizon=28):
    last = facts.agg(F.max("date")).first()[0]
    runs = []
    for cutoff in cutoffs_of(last, origins, horizon):
        forecast = forecast_facts(facts.where(F.col("date") <= F.lit(cutoff))).withColumn("last_date", F.lit(cutoff))
        errors = score_forecast_rows(forecast_long(forecast), facts)
        runs += [(cutoff, r["shop"], r["item"], r["mae"], r["mse"], r["n_scored"]) for r in errors.collect()]
    return runs


def test_one_pass_backtest_equals_separate_runs(spark):
    facts = made_up_history(spark)
    got = {(r[0], r[1], r[2]): r[3:] for r in backtest(facts).collect()}
    expected = {(r[0], r[1], r[2]): r[3:] for r in one_cutoff_at_a_time(facts)}
    assert set(got) == set(expected)
    for key, (mae, mse, n) in expected.items():
        g = got[key]
        assert g[2] == n
        assert g[0] == pytest.approx(mae, rel=1e-7, abs=1e-7) and g[1] == pytest.approx(mse, rel=1e-7, abs=1e-7)
