"""Scoring forecasts against held-out actuals.

Everything works on long rows ``(shop, item, step, forecast_date,
prediction)``: an actual is the series' valid-fact value on the forecast date,
0 when the series has no fact that day, and null (unscored) when the date lies
after the last date of the actuals. Metrics are plain aggregates per series
and overall, combined map-side; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.schema import DATE, HORIZON, ITEM, KEYS, SALE, SHOP


def explode_forecast(accepted: DataFrame, last_train_date: str, horizon: int = HORIZON) -> DataFrame:
    """Array forecasts as long rows; element k is dated ``last_train_date + k``."""
    exploded = accepted.select(SHOP, ITEM, F.posexplode("prediction").alias("_pos", "prediction"))
    step = (F.col("_pos") + 1).cast("int")
    return exploded.select(
        SHOP, ITEM, step.alias("step"), F.date_add(F.lit(last_train_date).cast("date"), step).alias("forecast_date"), "prediction"
    )


def attach_actuals(forecast_rows: DataFrame, actual_facts: DataFrame) -> DataFrame:
    """Long forecast rows with ``actual``: fact value, 0 if none, null after the actuals end."""
    last = actual_facts.agg(F.max(DATE).alias("_last"))
    facts = actual_facts.select(SHOP, ITEM, F.col(DATE).alias("forecast_date"), F.col(SALE).alias("_sale"))
    joined = forecast_rows.crossJoin(F.broadcast(last)).join(facts, [SHOP, ITEM, "forecast_date"], "left")
    actual = F.when(F.col("forecast_date") <= F.col("_last"), F.coalesce(F.col("_sale"), F.lit(0)))
    return joined.select(*forecast_rows.columns, actual.alias("actual"))


def holdout_actuals(accepted: DataFrame, actual_facts: DataFrame, last_train_date: str, horizon: int = HORIZON) -> DataFrame:
    """For each accepted series and step whose date is within the actuals: the actual units."""
    spark = accepted.sparkSession
    steps = spark.range(1, horizon + 1).select(F.col("id").cast("int").alias("step"))
    dated = steps.select("step", F.date_add(F.lit(last_train_date).cast("date"), F.col("step")).alias("forecast_date"))
    grid = accepted.select(*KEYS).crossJoin(F.broadcast(dated))
    with_actual = attach_actuals(grid, actual_facts).where(F.col("actual").isNotNull())
    return with_actual.select(SHOP, ITEM, "step", F.col("forecast_date").alias("actual_date"), F.col("actual").cast("int").alias("actual"))


def forecast_actual_pairs(accepted: DataFrame, actual_facts: DataFrame, last_train_date: str, horizon: int = HORIZON) -> DataFrame:
    """Every accepted series and step with its prediction and actual (null if unscored)."""
    rows = attach_actuals(explode_forecast(accepted, last_train_date, horizon), actual_facts)
    return rows.select(SHOP, ITEM, "step", "prediction", F.col("actual").cast("int").alias("actual"))


def series_errors(pairs: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per series: scored steps, mean absolute and mean squared error (null if none scored)."""
    err = F.col("prediction") - F.col("actual")
    return pairs.groupBy(*extra_keys, *KEYS).agg(
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.count("actual").alias("n_scored"),
    )


def macro_errors(errors: DataFrame) -> DataFrame:
    """Unweighted means of per-series MAE and MSE over scored series."""
    scored = errors.where(F.col("n_scored") > 0)
    return scored.agg(F.avg("mae").alias("mean_mae"), F.avg("mse").alias("mean_mse"), F.count(F.lit(1)).alias("n_series"))


def score_forecast_rows(forecast_rows: DataFrame, actual_facts: DataFrame) -> DataFrame:
    """Per-series errors of long forecast rows against actual facts."""
    return series_errors(attach_actuals(forecast_rows, actual_facts))


def score_shifted_by_horizon(accepted: DataFrame, actual_facts: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Score step k against the (horizon + k)-th observed date of the actuals.

    This reproduces a scorecard that compares each forecast with the actual
    ``horizon`` observed dates after its own date. The calendar is the distinct
    dates of the actuals, numbered in order; it has one row per day, so the
    global numbering window is bounded by the calendar.
    """
    dates = actual_facts.select(DATE).distinct()
    numbered = dates.select(DATE, (F.row_number().over(Window.orderBy(DATE)) - horizon).alias("step"))
    targets = numbered.where((F.col("step") >= 1) & (F.col("step") <= horizon))
    exploded = accepted.select(SHOP, ITEM, F.posexplode("prediction").alias("_pos", "prediction"))
    rows = exploded.select(SHOP, ITEM, (F.col("_pos") + 1).cast("int").alias("step"), "prediction")
    dated = rows.join(F.broadcast(targets), "step", "left")
    facts = actual_facts.select(SHOP, ITEM, DATE, F.col(SALE).alias("_sale"))
    joined = dated.join(facts, [SHOP, ITEM, DATE], "left")
    actual = F.when(F.col(DATE).isNotNull(), F.coalesce(F.col("_sale"), F.lit(0)))
    return series_errors(joined.select(SHOP, ITEM, "step", "prediction", actual.alias("actual")))


def error_by_step(pairs: DataFrame) -> DataFrame:
    """Error statistics per forecast step across the scored series."""
    scored = pairs.where(F.col("actual").isNotNull())
    err = F.col("prediction") - F.col("actual")
    return scored.groupBy("step").agg(
        F.count(F.lit(1)).alias("n_series"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"), F.avg(err).alias("bias")
    )


def forecast_bias(pairs: DataFrame) -> DataFrame:
    """Signed mean error and totals per series over its scored steps."""
    scored = pairs.where(F.col("actual").isNotNull())
    return scored.groupBy(*KEYS).agg(
        F.avg(F.col("prediction") - F.col("actual")).alias("bias"),
        F.sum("prediction").alias("forecast_total"),
        F.sum(F.col("actual").cast("long")).alias("actual_total"),
    )


def worst_series(errors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` scored series with the largest MAE (ties by shop, item).

    ``orderBy().limit()`` plans a map-side top-k, so only ``k`` rows per task
    reach the final ranking.
    """
    order = [F.col("mae").desc(), F.col(SHOP).asc(), F.col(ITEM).asc()]
    top = errors.where(F.col("n_scored") > 0).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), SHOP, ITEM, "mae", "mse")


def weekly_forecast_vs_actual(weekly: DataFrame, actuals: DataFrame) -> DataFrame:
    """Weekly forecast sums beside the actual units of the same steps."""
    week = F.floor((F.col("step") - 1) / 7).cast("int")
    actual_weeks = actuals.groupBy(*KEYS, week.alias("week")).agg(F.sum(F.col("actual").cast("long")).alias("actual_sum"))
    joined = weekly.join(actual_weeks, [SHOP, ITEM, "week"], "left")
    return joined.select(
        SHOP, ITEM, "week", F.col("week_sum").alias("forecast_sum"), "actual_sum", (F.col("week_sum") - F.col("actual_sum")).alias("error")
    )


def forecast_coverage(train_facts: DataFrame, forecasts: DataFrame, accepted: DataFrame) -> DataFrame:
    """Training series without an accepted forecast, and forecasts without history."""
    trained = train_facts.select(*KEYS).distinct()
    submitted = forecasts.select(*KEYS).distinct()
    no_forecast = trained.join(accepted.select(*KEYS), list(KEYS), "left_anti").withColumn("status", F.lit("no_forecast"))
    no_history = submitted.join(trained, list(KEYS), "left_anti").withColumn("status", F.lit("no_history"))
    return no_forecast.unionByName(no_history)


def cold_start_series(train_facts: DataFrame, holdout_facts: DataFrame) -> DataFrame:
    """Series that sell in the holdout but have no training fact."""
    fresh = holdout_facts.groupBy(*KEYS).agg(F.min(DATE).alias("first_date"), F.sum(F.col(SALE).cast("long")).alias("units"))
    return fresh.join(train_facts.select(*KEYS).distinct(), list(KEYS), "left_anti")


# SQL statements of the scoring jobs (last training date 2023-09-27), for cross-checking.
def _scoring_cte() -> str:
    from shelfcast.sources.facts import VALID_HOLDOUT_SQL
    from shelfcast.sources.forecasts import ACCEPTED_FORECASTS_CTE

    return (
        f"WITH {ACCEPTED_FORECASTS_CTE}, hv AS ({VALID_HOLDOUT_SQL}), "
        f"steps AS (SELECT CAST(k AS INTEGER) AS step, DATE '2023-09-27' + CAST(k AS INTEGER) AS actual_date FROM range(1, {HORIZON + 1}) t(k)), "
        "actuals AS (SELECT a.shop, a.item, s.step, s.actual_date, CAST(COALESCE(v.sale, 0) AS INTEGER) AS actual "
        "FROM accepted a CROSS JOIN steps s LEFT JOIN hv v ON v.shop = a.shop AND v.item = a.item AND v.date = s.actual_date "
        "WHERE s.actual_date <= (SELECT max(date) FROM hv)), "
        "exploded AS (SELECT shop, item, CAST(generate_subscripts(prediction, 1) AS INTEGER) AS step, unnest(prediction) AS prediction FROM accepted), "
        "pairs AS (SELECT e.shop, e.item, e.step, e.prediction, h.actual FROM exploded e "
        "LEFT JOIN actuals h ON h.shop = e.shop AND h.item = e.item AND h.step = e.step), "
        "errors AS (SELECT shop, item, avg(abs(prediction - actual)) AS mae, avg((prediction - actual) * (prediction - actual)) AS mse, "
        "count(actual) AS n_scored FROM pairs GROUP BY shop, item)"
    )


SCORING_CTE = _scoring_cte()
HOLDOUT_ACTUALS_SQL = f"{SCORING_CTE} SELECT shop, item, step, actual_date, actual FROM actuals"
FORECAST_ACTUAL_PAIRS_SQL = f"{SCORING_CTE} SELECT shop, item, step, prediction, actual FROM pairs"
SERIES_ERRORS_SQL = f"{SCORING_CTE} SELECT shop, item, mae, mse, n_scored FROM errors"
MACRO_ERRORS_SQL = (
    f"{SCORING_CTE} SELECT avg(mae) AS mean_mae, avg(mse) AS mean_mse, count(*) AS n_series FROM errors WHERE n_scored > 0"
)
ERROR_BY_STEP_SQL = (
    f"{SCORING_CTE} SELECT step, count(*) AS n_series, avg(abs(prediction - actual)) AS mae, "
    "avg((prediction - actual) * (prediction - actual)) AS mse, avg(prediction - actual) AS bias "
    "FROM pairs WHERE actual IS NOT NULL GROUP BY step"
)
FORECAST_BIAS_SQL = (
    f"{SCORING_CTE} SELECT shop, item, avg(prediction - actual) AS bias, sum(prediction) AS forecast_total, "
    "CAST(sum(actual) AS BIGINT) AS actual_total FROM pairs WHERE actual IS NOT NULL GROUP BY shop, item"
)
WORST_SERIES_TOP_K_SQL = (
    f"{SCORING_CTE} SELECT CAST(row_number() OVER (ORDER BY mae DESC, shop, item) AS INTEGER) AS rank, shop, item, mae, mse "
    "FROM errors WHERE n_scored > 0 ORDER BY mae DESC, shop, item LIMIT 20"
)
WEEKLY_FORECAST_VS_ACTUAL_SQL = (
    f"{SCORING_CTE}, weeks AS (SELECT shop, item, w AS week, "
    "list_sum(list_transform(prediction[7 * w + 1:7 * w + 7], lambda x: CAST(round_even(x, 0) AS BIGINT))) AS forecast_sum "
    "FROM accepted CROSS JOIN range(0, 4) t(w)), "
    "aw AS (SELECT shop, item, CAST((step - 1) // 7 AS BIGINT) AS week, CAST(sum(actual) AS BIGINT) AS actual_sum FROM actuals GROUP BY ALL) "
    "SELECT w.shop, w.item, CAST(w.week AS INTEGER) AS week, CAST(w.forecast_sum AS BIGINT) AS forecast_sum, a.actual_sum, "
    "CAST(w.forecast_sum - a.actual_sum AS BIGINT) AS error FROM weeks w LEFT JOIN aw a ON a.shop = w.shop AND a.item = w.item AND a.week = w.week"
)
SCORE_SHIFTED_BY_HORIZON_SQL = (
    f"{SCORING_CTE}, cal AS (SELECT date, CAST(row_number() OVER (ORDER BY date) - {HORIZON} AS INTEGER) AS step "
    "FROM (SELECT DISTINCT date FROM hv)), "
    "ref AS (SELECT e.shop, e.item, e.prediction, CASE WHEN c.date IS NOT NULL THEN COALESCE(v.sale, 0) END AS actual "
    "FROM exploded e LEFT JOIN cal c ON c.step = e.step LEFT JOIN hv v ON v.shop = e.shop AND v.item = e.item AND v.date = c.date) "
    "SELECT shop, item, avg(abs(prediction - actual)) AS mae, avg((prediction - actual) * (prediction - actual)) AS mse, "
    "count(actual) AS n_scored FROM ref GROUP BY shop, item"
)
FORECAST_COVERAGE_SQL = (
    "WITH tv AS (SELECT DISTINCT shop, item FROM daily_sales WHERE date IS NOT NULL AND shop IS NOT NULL AND item IS NOT NULL AND sale IS NOT NULL), "
    + _scoring_cte().removeprefix("WITH ").split(", hv AS")[0]
    + " SELECT shop, item, 'no_forecast' AS status FROM tv ANTI JOIN accepted USING (shop, item) "
    "UNION ALL SELECT DISTINCT shop, item, 'no_history' AS status FROM forecasts ANTI JOIN tv USING (shop, item)"
)
COLD_START_SERIES_SQL = (
    "WITH tv AS (SELECT DISTINCT shop, item FROM daily_sales WHERE date IS NOT NULL AND shop IS NOT NULL AND item IS NOT NULL AND sale IS NOT NULL), "
    + "hv AS (" + _scoring_cte().split("hv AS (")[1].split("), steps AS")[0] + ") "
    "SELECT shop, item, min(date) AS first_date, CAST(sum(sale) AS BIGINT) AS units FROM hv "
    "WHERE (shop, item) NOT IN (SELECT (shop, item) FROM tv) GROUP BY shop, item"
)
