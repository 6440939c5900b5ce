"""The forecast job: daily facts in, one 28-day forecast per series out.

Plan: scan -> valid facts (map-side combined aggregate), and their calendar ->
one exchange of facts and series on ``(shop, item)`` -> one grouped map that puts
each series on the calendar, derives its 35 features and label and fits its
least-squares model -> forecast arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.features import label_series
from shelfcast.operators.model import fit_predict, forecast_long
from shelfcast.operators.panel import ALL, OBSERVED, calendar_days, series_facts, series_pairs
from shelfcast.schema import FILL_VALUE, HORIZON, INTERVALS
from shelfcast.sources.facts import distinct_valid_rows, read_facts, split_valid


def forecast_facts(
    facts: DataFrame,
    calendar_mode: str = OBSERVED,
    pairs: str = ALL,
    features: list[str] | None = None,
    intervals=INTERVALS,
    fill=FILL_VALUE,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast arrays (``shop, item, last_date, prediction``) from valid facts."""
    days = calendar_days(facts, calendar_mode)
    rows = series_facts(facts, series_pairs(facts, pairs), int(days.max(initial=0)))
    return fit_predict(rows, horizon=horizon, label=label_series(intervals, fill, horizon, features), days=days)


def prediction_path(facts_path: str) -> str:
    """Default output location: ``<table>_prediction`` beside the input table."""
    base = facts_path.rstrip("/")
    if base.endswith(".parquet"):
        base = base[: -len(".parquet")]
    return base + "_prediction"


def write_forecast_array(forecast: DataFrame, path: str) -> None:
    """Store forecasts in array form ``shop, item, prediction`` (overwriting)."""
    forecast.select("shop", "item", "prediction").write.mode("overwrite").parquet(path)


def train_and_forecast(
    spark: SparkSession,
    facts_path: str,
    out_path: str | None = None,
    quarantine_path: str | None = None,
    calendar_mode: str = OBSERVED,
    pairs: str = ALL,
    features: list[str] | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Run the whole forecast job and return its long-form rows.

    Reads the raw facts with the declared schema, quarantines incomplete rows
    (when ``quarantine_path`` is given), forecasts every series and writes the
    arrays ``shop, item, prediction`` to ``out_path`` (default
    ``<table>_prediction``), overwriting. The returned rows
    ``shop, item, step, forecast_date, prediction`` are read back from the
    stored arrays, dated from the facts' last date ``T``.
    """
    raw = read_facts(spark, facts_path)
    if quarantine_path:
        split_valid(raw)[1].write.mode("overwrite").parquet(quarantine_path)
    # Densifying sums each cell's distinct valid rows, which is its valid fact.
    facts = distinct_valid_rows(raw)
    forecast = forecast_facts(facts, calendar_mode, pairs, features, horizon=horizon)
    target = out_path or prediction_path(facts_path)
    write_forecast_array(forecast, target)
    return dated_forecast(spark.read.parquet(target), facts)


def dated_forecast(stored: DataFrame, facts: DataFrame) -> DataFrame:
    """Long rows of stored forecast arrays, step k dated T + k (T = last fact date)."""
    last = facts.agg(F.max("date").alias("last_date"))
    return forecast_long(stored.crossJoin(F.broadcast(last)))
