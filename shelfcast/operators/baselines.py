"""Baseline forecasts a model has to beat: series mean and seasonal naive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.model import forecast_long
from shelfcast.operators.panel import series_pairs
from shelfcast.schema import DATE, HORIZON, KEYS, SALE


def naive_mean_forecast(facts: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Each series' mean daily sale over the dense panel, repeated for every step.

    The panel's zeros add nothing to a sum, so the mean is the series' fact
    total over the number of observed dates and no panel is built. Step k is
    dated T + k, where T is the last fact date.
    """
    span = facts.agg(F.countDistinct(DATE).alias("_days"), F.max(DATE).alias("_last"))
    totals = facts.groupBy(*KEYS).agg(F.sum(F.col(SALE).cast("long")).alias("_units"))
    series = series_pairs(facts).join(totals, list(KEYS), "left").crossJoin(F.broadcast(span))
    mean = F.coalesce(F.col("_units"), F.lit(0)) / F.col("_days")
    return forecast_long(series.select(*KEYS, F.col("_last").alias("last_date"), F.array_repeat(mean, horizon).alias("prediction")))


def seasonal_naive_forecast(facts: DataFrame, horizon: int = HORIZON, season: int = 7) -> DataFrame:
    """Repeat each series' last ``season`` days: step k takes the sale on
    ``T - season + ((k - 1) mod season) + 1``, 0 when there is none.

    Only the facts of those days are grouped, into one short array per series.
    """
    span = facts.agg(F.max(DATE).alias("_last"))
    back = F.datediff("_last", DATE)
    recent = facts.crossJoin(F.broadcast(span)).where(back < season)
    days = F.array(*[F.coalesce(F.sum(F.when(back == season - 1 - i, F.col(SALE))), F.lit(0)).cast("double") for i in range(season)])
    series = series_pairs(facts).join(recent.groupBy(*KEYS).agg(days.alias("_days")), list(KEYS), "left").crossJoin(F.broadcast(span))
    sold = F.coalesce(F.col("_days"), F.array_repeat(F.lit(0.0), season))
    repeated = F.slice(F.flatten(F.array_repeat(sold, -(-horizon // season))), 1, horizon)
    return forecast_long(series.select(*KEYS, F.col("_last").alias("last_date"), repeated.alias("prediction")))


# SQL statements of the baselines and their holdout scores, for cross-checking.
def _dense_cte() -> str:
    from shelfcast.operators.panel import DENSE_PANEL_CTE

    return DENSE_PANEL_CTE


NAIVE_MEAN_FORECAST_SQL = (
    f"{_dense_cte()}, m AS (SELECT shop, item, avg(sale) AS prediction, max(date) AS last FROM dense GROUP BY shop, item) "
    f"SELECT shop, item, CAST(k AS INTEGER) AS step, last + CAST(k AS INTEGER) AS forecast_date, prediction FROM m CROSS JOIN range(1, {HORIZON + 1}) t(k)"
)
_CONTIGUOUS_CTE = (
    "WITH valid AS (SELECT date, shop, item, CAST(SUM(sale) AS INTEGER) AS sale FROM (SELECT DISTINCT date, shop, item, sale FROM daily_sales "
    "WHERE date IS NOT NULL AND shop IS NOT NULL AND item IS NOT NULL AND sale IS NOT NULL) GROUP BY date, shop, item), "
    "b AS (SELECT min(date) AS first, max(date) AS last FROM valid), "
    "series AS (SELECT s.shop, i.item FROM (SELECT DISTINCT shop FROM valid) s CROSS JOIN (SELECT DISTINCT item FROM valid) i)"
)
SEASONAL_NAIVE_FORECAST_SQL = (
    f"{_CONTIGUOUS_CTE} SELECT s.shop, s.item, CAST(k AS INTEGER) AS step, b.last + CAST(k AS INTEGER) AS forecast_date, "
    "CAST(CASE WHEN b.last - 7 + CAST((k - 1) % 7 AS INTEGER) + 1 < b.first THEN 0 ELSE COALESCE(v.sale, 0) END AS DOUBLE) AS prediction "
    f"FROM series s CROSS JOIN b CROSS JOIN range(1, {HORIZON + 1}) t(k) "
    "LEFT JOIN valid v ON v.shop = s.shop AND v.item = s.item AND v.date = b.last - 7 + CAST((k - 1) % 7 AS INTEGER) + 1"
)
NAIVE_BASELINE_SCORES_SQL = (
    f"WITH mean_f AS ({NAIVE_MEAN_FORECAST_SQL}), seas_f AS ({SEASONAL_NAIVE_FORECAST_SQL}), "
    "hv AS (SELECT date, shop, item, CAST(SUM(sale) AS INTEGER) AS sale FROM (SELECT DISTINCT date, shop, item, sale FROM holdout_sales "
    "WHERE date IS NOT NULL AND shop IS NOT NULL AND item IS NOT NULL AND sale IS NOT NULL) GROUP BY date, shop, item), "
    "f AS (SELECT 'mean' AS method, * FROM mean_f UNION ALL SELECT 'seasonal' AS method, * FROM seas_f), "
    "p AS (SELECT f.method, f.shop, f.item, f.prediction, CASE WHEN f.forecast_date <= (SELECT max(date) FROM hv) "
    "THEN COALESCE(v.sale, 0) END AS actual FROM f LEFT JOIN hv v ON v.shop = f.shop AND v.item = f.item AND v.date = f.forecast_date), "
    "e AS (SELECT method, shop, item, avg(abs(prediction - actual)) AS mae, avg((prediction - actual) * (prediction - actual)) AS mse, "
    "count(actual) AS n FROM p GROUP BY ALL) "
    "SELECT method, avg(mae) AS mean_mae, avg(mse) AS mean_mse, count(*) AS n_series FROM e WHERE n > 0 GROUP BY method"
)
