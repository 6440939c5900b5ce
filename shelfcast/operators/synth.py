"""Synthetic sales panels from per-series amplitude and phase.

A series with amplitude ``amp`` and phase ``phase`` sells, on date d,
``round_half_even(amp * |sin(t - phase) + cos(t^3)|)`` units, with t the days
from 2000-01-01 to d. Values depend only on the date and the parameters, so
generating two adjacent ranges equals generating their union, and a later
range continues an earlier one seamlessly.

Parameters are drawn from hashes of a seed and the series key: the same seed
gives the same panel on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_range
from shelfcast.functions.numbers import seeded_uniform
from shelfcast.schema import DATE, ITEM, SALE, SHOP

EPOCH = "2000-01-01"
AMP_MEAN = 10.0
PHASE_SPAN = 40.0


def calendar_spine(spark: SparkSession, start: str, days: int) -> DataFrame:
    """``days`` consecutive dates from ``start`` (column ``date``)."""
    return date_range(spark, start, max(int(days), 0))


def facts_spine(facts: DataFrame) -> DataFrame:
    """Every date from the first to the last fact date, both included."""
    bounds = facts.agg(F.min(DATE).alias("lo"), F.max(DATE).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias(DATE))


def draw_params(keys: DataFrame, seed: int) -> DataFrame:
    """Amplitude (exponential, mean 10) and phase (uniform on [0, 40)) per key row."""
    u_amp = seeded_uniform(seed, "amp", SHOP, ITEM)
    u_phase = seeded_uniform(seed, "phase", SHOP, ITEM)
    return keys.select(SHOP, ITEM, (-F.lit(AMP_MEAN) * F.log(u_amp)).alias("amp"), (F.lit(PHASE_SPAN) * u_phase).alias("phase"))


def expand_params(params: DataFrame, start: str, days: int, keep_zeros: bool = False) -> DataFrame:
    """Daily sales of every parameter row over ``days`` dates from ``start``.

    The calendar (``days`` rows, an argument) is broadcast to the parameter
    partitions; with ``keep_zeros`` False only positive days are kept, as a
    fact table stores them.
    """
    spine = F.broadcast(calendar_spine(params.sparkSession, start, days))
    t = F.datediff(F.col(DATE), F.lit(EPOCH).cast("date")).cast("long")
    cube = (t * t * t).cast("double")  # t^3 exact in 64-bit before the cosine
    value = F.col("amp") * F.abs(F.sin(t.cast("double") - F.col("phase")) + F.cos(cube))
    rows = params.crossJoin(spine).select(DATE, SHOP, ITEM, F.bround(value, 0).cast("int").alias(SALE))
    return rows if keep_zeros else rows.where(F.col(SALE) > 0)


# SQL statements of the generators over saved parameters, for cross-checking.
def _expand_sql(start: str, days: int, keep_zeros: bool) -> str:
    rows = (
        f"SELECT CAST(DATE '{start}' + CAST(k AS INTEGER) AS DATE) AS date, shop, item, "
        f"CAST(round_even(amp * abs(sin((DATE '{start}' + CAST(k AS INTEGER) - DATE '{EPOCH}') - phase) "
        f"+ cos(CAST(power(CAST(DATE '{start}' + CAST(k AS INTEGER) - DATE '{EPOCH}' AS HUGEINT), 3) AS DOUBLE))), 0) AS INTEGER) AS sale "
        f"FROM series_params CROSS JOIN range(0, {days}) t(k)"
    )
    return rows if keep_zeros else f"SELECT * FROM ({rows}) WHERE sale > 0"


SYNTHETIC_PANEL_SQL = _expand_sql("2023-09-28", 56, True)
SYNTHETIC_CONTINUATION_SQL = _expand_sql("2023-09-28", 56, False)
GENERATE_SALES_HISTORY_SQL = _expand_sql("2021-01-01", 1000, False)
SAVE_SERIES_PARAMS_SQL = "SELECT shop, item, amp, phase FROM series_params"


def key_grid(spark: SparkSession, shops: int, items: int) -> DataFrame:
    """Zero-based shop and item numbers, every combination (shops x items rows)."""
    shop_ids = spark.range(int(shops)).select(F.col("id").alias(SHOP))
    item_ids = spark.range(int(items)).select(F.col("id").alias(ITEM))
    return shop_ids.crossJoin(item_ids)
