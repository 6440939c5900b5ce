"""Rolling-origin backtest: forecast from past cut-offs and score what followed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.evaluate import attach_actuals, series_errors
from shelfcast.operators.features import label_series
from shelfcast.operators.model import fit_predict_at_cutoffs, forecast_long
from shelfcast.operators.panel import calendar_days, series_facts
from shelfcast.schema import CELL, DATE, HORIZON, INTERVALS, ITEM, SALE, SHOP

_EPOCH = dt.date(1970, 1, 1)
_EMPTY = "shop BIGINT, item BIGINT, step INT, forecast_date DATE, prediction DOUBLE, cutoff DATE, actual INT"


def cutoffs_of(last: dt.date, origins: int, horizon: int) -> list[dt.date]:
    """Cut-off dates ``last - horizon * j`` for ``j = 1..origins``."""
    return [last - dt.timedelta(days=horizon * j) for j in range(1, origins + 1)]


def backtest_pairs(facts: DataFrame, origins: int = 4, horizon: int = HORIZON, intervals=INTERVALS) -> DataFrame:
    """Every step of the forecasts made at past cut-offs, with its actual.

    Each cut-off trains exactly as a forecast run on the facts dated up to it
    would: its own observed calendar, and all pairs of the shops and items
    that had sold by then; step k is dated ``cutoff + k`` and paired with the
    facts of that date (0 if none) while it is not after the last fact date L.

    Every feature looks only backwards, so a row's features are the same in
    the full panel and in any history that contains the row. A series is
    therefore put on the calendar and featured once, and its group fits all
    cut-offs. The calendar is read once from the data, so the cut-offs become literals.
    ``facts`` are valid facts or the distinct valid rows that add up to them
    (see :func:`~shelfcast.sources.facts.distinct_valid_rows`).
    Returns ``shop, item, step, forecast_date, prediction, cutoff, actual``.
    """
    days = calendar_days(facts)
    if not len(days):
        return facts.sparkSession.createDataFrame([], _EMPTY)
    cutoffs = cutoffs_of(_EPOCH + dt.timedelta(days=int(days[-1])), origins, horizon)
    history = facts.where(F.col(DATE) <= F.lit(max(cutoffs)))

    # A pair joins a cut-off's panel once its shop and its item have both sold.
    shops = history.groupBy(SHOP).agg(F.min(DATE).alias("_shop_first"))
    items = history.groupBy(ITEM).agg(F.min(DATE).alias("_item_first"))
    pairs = shops.crossJoin(items).select(SHOP, ITEM, F.greatest("_shop_first", "_item_first").alias("_first"))
    days = days[days <= (max(cutoffs) - _EPOCH).days]
    rows = series_facts(history, pairs, int(days.max(initial=0)))
    forecast = fit_predict_at_cutoffs(rows, cutoffs, label_series(intervals, horizon=horizon), horizon, days)
    followed = facts.where(F.col(DATE) > F.lit(min(cutoffs))).groupBy(*CELL).agg(F.sum(SALE).cast("int").alias(SALE))
    return attach_actuals(forecast_long(forecast.withColumn("last_date", F.col("cutoff")), "cutoff"), followed)


def backtest(facts: DataFrame, origins: int = 4, horizon: int = HORIZON, intervals=INTERVALS) -> DataFrame:
    """Per cut-off and series: MAE, MSE and scored steps of a forecast made at the cut-off (see :func:`backtest_pairs`)."""
    errors = series_errors(backtest_pairs(facts, origins, horizon, intervals), extra_keys=("cutoff",))
    return errors.select("cutoff", SHOP, ITEM, "mae", "mse", "n_scored")
