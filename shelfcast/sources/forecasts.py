"""Submitted forecast tables: read, validate, look up.

A forecast table holds ``shop, item, prediction ARRAY<DOUBLE>`` where element
k (1-based) is the forecast for the k-th day after the training data ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numbers import is_finite
from shelfcast.schema import FORECAST_SCHEMA, HORIZON, ITEM, KEYS, SHOP


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Scan a forecast table with the declared schema."""
    return spark.read.schema(FORECAST_SCHEMA).parquet(path)


def rejection_reason(horizon: int = HORIZON) -> F.Column:
    """Why a row is not a usable forecast, or null when it is well formed."""
    pred = F.col("prediction")
    all_finite = F.forall(pred, lambda x: F.coalesce(is_finite(x), F.lit(False)))
    return (
        F.when(F.col("_rows") > 1, F.lit("repeated_series"))
        .when(pred.isNull(), F.lit("null"))
        .when(F.size(pred) != horizon, F.lit("length"))
        .when(~all_finite, F.lit("not_finite"))
    )


def validate_forecasts(forecasts: DataFrame, horizon: int = HORIZON) -> tuple[DataFrame, DataFrame]:
    """Split forecasts into accepted rows and rejected rows with a ``reason``.

    A series is accepted only with exactly one row whose prediction is
    non-null, has ``horizon`` elements and holds only finite values. Every
    row of a series submitted twice or more is rejected. The row count per
    series is an aggregate joined back on the series key, so a series
    submitted many times is split by adaptive skew-join handling instead of
    landing whole in one window task.
    """
    counts = forecasts.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_rows"))
    tagged = forecasts.join(counts, list(KEYS), "left").withColumn("reason", rejection_reason(horizon))
    accepted = tagged.where(F.col("reason").isNull()).select(SHOP, ITEM, "prediction")
    rejected = tagged.where(F.col("reason").isNotNull()).select(SHOP, ITEM, "prediction", "reason")
    return accepted, rejected


def lookup(forecasts: DataFrame, shop: int | None = None, item: int | None = None) -> DataFrame:
    """Rows of one shop, one item, both or all; 0 is a real key.

    Equality filters on the scan reach Parquet as pushed filters.
    """
    out = forecasts
    if shop is not None:
        out = out.where(F.col(SHOP) == F.lit(int(shop)))
    if item is not None:
        out = out.where(F.col(ITEM) == F.lit(int(item)))
    return out


# SQL of the accepted forecasts (one well-formed row per series), for cross-checking.
ACCEPTED_FORECASTS_CTE = (
    "accepted AS (SELECT f.shop, f.item, f.prediction FROM forecasts f "
    "JOIN (SELECT shop, item, count(*) AS n FROM forecasts GROUP BY shop, item) c ON c.shop = f.shop AND c.item = f.item "
    f"WHERE c.n = 1 AND f.prediction IS NOT NULL AND len(f.prediction) = {HORIZON} "
    "AND list_bool_and(list_transform(f.prediction, lambda x: x IS NOT NULL AND isfinite(x))))"
)
VALIDATE_FORECASTS_SQL = f"WITH {ACCEPTED_FORECASTS_CTE} SELECT shop, item, prediction FROM accepted"
FORECAST_LOOKUP_SQL = "SELECT shop, item, prediction FROM forecasts WHERE shop = 10001"
