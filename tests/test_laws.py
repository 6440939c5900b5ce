"""Laws of the merge, refresh, coefficient, storage and lookup jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import features, model
from shelfcast.operators.panel import densify
from shelfcast.plans.forecast import forecast_facts
from shelfcast.plans.merge import merge_facts, refresh_changed_series
from shelfcast.schema import FACT_SCHEMA
from shelfcast.sources.facts import read_facts_by_shop, write_facts_by_shop
from shelfcast.sources.forecasts import lookup, read_forecasts
from tests.conftest import data_dir

D0 = dt.date(2022, 3, 1)


def made_up_facts(spark, days=90, restate=None):
    # Made-up daily sales for the test: two shops, three items, Poisson units.
    rng = np.random.default_rng(5)
    rows = []
    for shop in (1, 2):
        for item in (10, 11, 12):
            for d in range(days):
                v = int(rng.poisson(3 + item % 3))
                if v:
                    rows.append((D0 + dt.timedelta(days=d), shop, item, v))
    if restate:
        rows = [(d, s, i, restate[(d, s, i)]) if (d, s, i) in restate else (d, s, i, v) for d, s, i, v in rows]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_coefficients_reproduce_the_forecast(spark):
    panel = densify(made_up_facts(spark))
    labelled = features.labelled_features(panel)
    coef = {(r["shop"], r["item"]): r for r in model.fit_coefficients(labelled).collect()}
    preds = {(r["shop"], r["item"]): r["prediction"] for r in model.fit_predict(labelled).collect()}
    rows = labelled.where("target IS NULL").orderBy("shop", "item", "date").toPandas()
    names = features.feature_names()
    for key, group in rows.groupby(["shop", "item"]):
        c = coef[key]
        x = group[names].to_numpy(float)
        recon = c["intercept"] + x @ np.array(c["coefficients"])
        assert recon == pytest.approx(preds[key], rel=1e-6, abs=1e-6)


def test_refresh_matches_full_recompute(spark):
    before = made_up_facts(spark)
    first = before.orderBy("date").first()
    after = made_up_facts(spark, restate={(first["date"], first["shop"], first["item"]): 40})
    previous = forecast_facts(before)
    refreshed = refresh_changed_series(before, after, previous)
    flags = {(r["shop"], r["item"]): r["refreshed"] for r in refreshed.collect()}
    assert sum(flags.values()) == 1
    full = {(r["shop"], r["item"]): r["prediction"] for r in forecast_facts(after).collect()}
    got = {(r["shop"], r["item"]): r["prediction"] for r in refreshed.collect()}
    assert set(got) == set(full)
    for key in full:
        assert got[key] == pytest.approx(full[key], rel=1e-9, abs=1e-9)


def test_merging_the_same_source_twice_changes_nothing(spark):
    target = made_up_facts(spark, days=20)
    source = spark.createDataFrame(
        [(D0, 1, 10, 99), (D0 + dt.timedelta(days=30), 3, 10, 5)], FACT_SCHEMA
    )
    once = merge_facts(target, source)
    twice = merge_facts(once, source)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == target.count() + 1
    assert once.where("shop = 1 AND item = 10 AND date = '2022-03-01'").first()["sale"] == 99


def test_shop_partitioned_table_prunes_other_shops(spark):
    facts = made_up_facts(spark, days=10)
    path = os.path.join(tempfile.mkdtemp(prefix="facts-"), "by_shop")
    write_facts_by_shop(facts, path)
    one = read_facts_by_shop(spark, path, shop=2)
    assert sorted(one.collect()) == sorted(facts.where("shop = 2").collect())
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shop" in plan and "= 2)" in plan
    assert sorted(read_facts_by_shop(spark, path).collect()) == sorted(facts.collect())


def test_lookup_filters_reach_the_scan(spark):
    df = lookup(read_forecasts(spark, os.path.join(data_dir("sf0.01"), "forecasts.parquet")), shop=10001, item=0)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(shop), IsNotNull(item), EqualTo(shop,10001), EqualTo(item,0)]" in plan
    assert df.count() == 0 and df.where(F.col("shop") != 10001).count() == 0


def test_upsert_rewrites_only_touched_months_and_is_idempotent(spark):
    from shelfcast.plans.merge import read_facts_by_month, upsert_into, write_facts_by_month

    target = made_up_facts(spark, days=75)
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "facts")
    write_facts_by_month(target, path)
    untouched = os.path.join(path, "month=2022-04-01")
    before = sorted(os.listdir(untouched))
    source = spark.createDataFrame([(D0, 1, 10, 99), (D0 + dt.timedelta(days=80), 3, 10, 5)], FACT_SCHEMA)
    upsert_into(spark, path, source)
    once = sorted(read_facts_by_month(spark, path).collect())
    assert once == sorted(merge_facts(target, source).collect())
    assert sorted(os.listdir(untouched)) == before
    upsert_into(spark, path, source)
    assert sorted(read_facts_by_month(spark, path).collect()) == once


def test_upsert_adds_up_the_feed_once(spark, monkeypatch):
    from shelfcast.plans import merge
    from shelfcast.schema import EVENT_SCHEMA

    # Made-up till lines for the test.
    root = tempfile.mkdtemp(prefix="feed-")
    sold = dt.datetime(2022, 3, 2, 12)
    lines = [(n, 1, 10, 2, sold, sold, "UTC", "till 1") for n in (1, 2, 2)]
    spark.createDataFrame(lines, EVENT_SCHEMA).write.parquet(f"{root}/events")
    made_up_facts(spark, days=3).write.parquet(f"{root}/history")
    plans, upsert = [], merge.upsert_into
    monkeypatch.setattr(merge, "upsert_into", lambda s, path, source: (plans.append(source._jdf.queryExecution().optimizedPlan().toString()), upsert(s, path, source)))
    merged = merge.upsert_daily_facts(spark, [f"{root}/history"], f"{root}/events", f"{root}/facts")
    assert merged.where("date = '2022-03-02' AND shop = 1 AND item = 10").first()["sale"] == 4
    assert len(plans) == 1 and "Aggregate" not in plans[0]


def test_forecast_ignores_row_order_and_partition_count(spark):
    facts = made_up_facts(spark, days=70)
    shuffled = facts.repartition(7).orderBy(F.rand(3))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        narrow = {(r["shop"], r["item"]): r["prediction"] for r in forecast_facts(shuffled).collect()}
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        wide = {(r["shop"], r["item"]): r["prediction"] for r in forecast_facts(facts).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert set(narrow) == set(wide)
    for key in wide:
        assert narrow[key] == pytest.approx(wide[key], rel=1e-9, abs=1e-9)
