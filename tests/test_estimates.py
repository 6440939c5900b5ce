"""Approximate jobs stay within their stated error of exact answers computed in DuckDB."""

from __future__ import annotations

import math
import os

import pytest

from shelfcast import warehouse
from shelfcast.sources.facts import INGEST_DAILY_SALES_SQL
from tests.conftest import data_dir

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))]


@pytest.mark.parametrize("scale", SCALES)
def test_sale_quantiles_rank_within_one_percent(spark, duck, scale):
    got = {r["shop"]: r for r in warehouse.approx_sale_quantiles(spark, data_dir(scale)).collect()}
    con = duck(scale)
    values = {}
    for shop, sale in con.execute(f"SELECT shop, sale FROM ({INGEST_DAILY_SALES_SQL})").fetchall():
        values.setdefault(shop, []).append(sale)
    assert set(got) == set(values)
    for shop, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[shop]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[shop][col]
            # ranks (1-based) holding value v
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * n, (shop, col, v, target, lo, hi)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_series_per_day_within_error(spark, duck, scale):
    got = {r["local_date"]: r["approx_series"] for r in warehouse.approx_distinct_series(spark, data_dir(scale)).collect()}
    exact = dict(
        duck(scale)
        .execute(
            "SELECT CAST(timezone(shop_tz, sold_at) AS DATE) AS d, count(DISTINCT (shop, item)) FROM sale_events "
            "WHERE item IS NOT NULL GROUP BY d"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for day, n in exact.items():
        allowed = 0.05 if n < 100 else 0.15
        assert abs(got[day] - n) <= max(1, allowed * n), (day, got[day], n)


@pytest.mark.parametrize("scale", SCALES)
def test_top_items_are_the_heavy_hitters(spark, duck, scale):
    got = {r["item"]: r["approx_units"] for r in warehouse.approx_top_items(spark, data_dir(scale)).collect()}
    rows = duck(scale).execute(
        "SELECT item, sum(qty) FROM (SELECT DISTINCT * FROM sale_events) WHERE item IS NOT NULL AND qty > 0 GROUP BY item"
    ).fetchall()
    units = dict(rows)
    total = sum(units.values())
    must = {i for i, u in units.items() if u > 0.01 * total}
    may = {i for i, u in units.items() if u > 0.009 * total}
    assert must <= set(got) <= may
    for item, est in got.items():
        assert abs(est - units[item]) <= 0.001 * total
