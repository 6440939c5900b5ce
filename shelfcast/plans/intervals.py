"""Forecasts with the range that each series' past errors suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.schema import KEYS

COVERAGE = 80


def past_errors(pairs: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Per series the errors that bound the middle ``coverage`` percent, and their number.

    ``pairs`` holds past forecasts beside their actuals. A series has one error
    per cut-off and step, so its sorted list is short. The bounds are errors
    that occurred, by rank, so that they hold the stated share at least.
    """
    error = F.col("actual") - F.col("prediction")
    listed = pairs.where("actual IS NOT NULL").groupBy(*KEYS).agg(F.sort_array(F.collect_list(error)).alias("errors"))
    # Ranks in whole thousandths, as fractions such as 0.9 are not exact.
    tail = round((100 - coverage) * 5)

    def ranked(thousandths: int) -> F.Column:
        rank = F.ceil(F.size("errors") * F.lit(thousandths) / F.lit(1000)).cast("int")
        return F.element_at("errors", F.greatest(rank, F.lit(1)))

    return listed.select(*KEYS, ranked(tail).alias("low"), ranked(1000 - tail).alias("high"), F.size("errors").cast("long").alias("n_errors"))


def with_intervals(forecast_rows: DataFrame, pairs: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Long forecast rows with ``lower``, ``upper`` and ``n_errors``; a series without past forecasts has no range."""
    joined = forecast_rows.join(past_errors(pairs, coverage), list(KEYS), "left")
    return joined.select(
        *forecast_rows.columns,
        (F.col("prediction") + F.col("low")).alias("lower"),
        (F.col("prediction") + F.col("high")).alias("upper"),
        F.coalesce("n_errors", F.lit(0).cast("long")).alias("n_errors"),
    )
