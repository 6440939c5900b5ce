"""Forecasting by several methods side by side: scoring them, and choosing one for each series.

The methods are ``mean`` and ``seasonal`` (the naive baselines), ``model`` (one
least-squares model per series) and ``detrended`` (the same model on the series
without its trend line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.baselines import naive_mean_forecast, seasonal_naive_forecast
from shelfcast.operators.evaluate import attach_actuals, series_errors
from shelfcast.operators.features import label_detrended_series, label_series
from shelfcast.operators.model import fit_predict_both, fit_predict_detrended, forecast_array, forecast_long
from shelfcast.operators.panel import calendar_days, series_facts, series_pairs
from shelfcast.plans.forecast import dated_forecast, write_forecast_array
from shelfcast.schema import DATE, HORIZON, ITEM, KEYS, SHOP
from shelfcast.sources.facts import distinct_valid_rows, read_facts, split_valid, valid_facts

# In this order, the first of equally good methods is chosen.
METHODS = ("mean", "seasonal", "model", "detrended")
TIE = 0.001


def forecast_detrended(spark: SparkSession, facts_path: str, out_path: str, quarantine_path: str | None = None) -> DataFrame:
    """Forecast every series from its sales without their straight-line trend, and add the line back.

    Writes the arrays ``shop, item, prediction`` to ``out_path`` and returns
    their long rows, like :func:`~shelfcast.plans.forecast.train_and_forecast`.
    """
    raw = read_facts(spark, facts_path)
    if quarantine_path:
        split_valid(raw)[1].write.mode("overwrite").parquet(quarantine_path)
    facts = distinct_valid_rows(raw)
    days = calendar_days(facts)
    rows = series_facts(facts, series_pairs(facts), int(days.max(initial=0)))
    write_forecast_array(fit_predict_detrended(rows, label=label_detrended_series(), days=days), out_path)
    return dated_forecast(spark.read.parquet(out_path), facts)


def forecast_methods(facts: DataFrame) -> DataFrame:
    """Long forecast rows of every method, with ``method``.

    Both forms of the model share one shuffle and one group per series; the
    baselines need neither.
    """
    days = calendar_days(facts)
    rows = series_facts(facts, series_pairs(facts), int(days.max(initial=0)))
    fitted = forecast_long(fit_predict_both(rows, label_series(), label_detrended_series(), days=days), "method")
    naive = {"mean": naive_mean_forecast(facts), "seasonal": seasonal_naive_forecast(facts)}
    for name, rows in naive.items():
        fitted = fitted.unionByName(rows.withColumn("method", F.lit(name)))
    return fitted


def score_methods(spark: SparkSession, train_path: str, holdout_path: str, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Forecast from the training table by every method and score each on the holdout.

    The forecasts are written first: all methods' rows to ``out_path/forecasts``
    and the model's arrays to ``out_path/prediction``. Returns the errors per
    method and series, and per method their unweighted means over the series
    with a scored step.
    """
    # Every method reads the facts, so they are worked out once.
    valid_facts(read_facts(spark, train_path)).write.mode("overwrite").parquet(f"{out_path}/facts")
    forecast_methods(spark.read.parquet(f"{out_path}/facts")).write.mode("overwrite").partitionBy("method").parquet(f"{out_path}/forecasts")
    rows = spark.read.parquet(f"{out_path}/forecasts")
    write_forecast_array(forecast_array(rows.where("method = 'model'")), f"{out_path}/prediction")
    scored = series_errors(attach_actuals(rows, valid_facts(read_facts(spark, holdout_path))), extra_keys=("method",))
    errors = scored.select("method", *KEYS, "mae", "mse", "n_scored")
    means = errors.where("n_scored > 0").groupBy("method").agg(F.avg("mae").alias("mean_mae"), F.avg("mse").alias("mean_mse"), F.count("*").alias("n_series"))
    return errors, means


def choose_methods(trial: DataFrame) -> DataFrame:
    """Each series' best method of a trial, from ``method, shop, item, mae``: errors within ``TIE`` of the least are equal."""
    order = F.array_position(F.array(*map(F.lit, METHODS)), F.col("method")).cast("int").alias("place")
    tried = trial.groupBy(*KEYS).agg(F.min("mae").alias("least"), F.collect_list(F.struct(order, "method", "mae")).alias("tried"))
    good = F.filter("tried", lambda t: t["mae"] <= F.col("least") + TIE)
    return tried.select(*KEYS, F.array_min(good).alias("best")).select(*KEYS, "best.method", F.col("best.mae").alias("trial_mae"))


def forecast_best_method(spark: SparkSession, facts_path: str, out_path: str, horizon: int = HORIZON) -> DataFrame:
    """Forecast every series by the method that did best on its own last ``horizon`` days.

    The trial runs every method on the facts up to ``horizon`` days before the
    last one and compares with what followed. A series that no method could try
    takes ``mean``. Writes the arrays ``shop, item, prediction`` to
    ``out_path/prediction`` and returns the long rows with ``method`` and
    ``trial_mae``.
    """
    valid_facts(read_facts(spark, facts_path)).write.mode("overwrite").parquet(f"{out_path}/facts")
    facts = spark.read.parquet(f"{out_path}/facts")
    last = facts.agg(F.max(DATE)).first()[0]
    start = F.date_sub(F.lit(last).cast("date"), horizon)
    trial = series_errors(attach_actuals(forecast_methods(facts.where(F.col(DATE) <= start)), facts.where(F.col(DATE) > start)), extra_keys=("method",))
    chosen = series_pairs(facts).join(choose_methods(trial), list(KEYS), "left").select(*KEYS, F.coalesce("method", F.lit(METHODS[0])).alias("method"), "trial_mae")
    rows = forecast_methods(facts).join(chosen, [*KEYS, "method"])
    rows.select(SHOP, ITEM, "step", "forecast_date", "prediction", "method", "trial_mae").write.mode("overwrite").parquet(f"{out_path}/chosen")
    found = spark.read.parquet(f"{out_path}/chosen")
    write_forecast_array(forecast_array(found), f"{out_path}/prediction")
    return found
