"""A small daily panel from order lines, for exercising the forecast on shared tables.

Shops and items are folded to a few buckets (supplier mod 3, part mod 4) so the
dense grid stays small: densifying raw supplier x part keys would multiply
rows by the whole key space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.schema import CELL, DATE, ITEM, SALE, SHOP


def read_lineitem(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("l_shipdate", "l_suppkey", "l_partkey", "l_quantity")


def lineitem_panel(lineitem: DataFrame, shops: int = 3, items: int = 4) -> DataFrame:
    """Daily units per (ship date, supplier bucket, part bucket), truncated to INT."""
    rows = lineitem.select(
        F.col("l_shipdate").cast("date").alias(DATE),
        (F.col("l_suppkey") % shops).cast("long").alias(SHOP),
        (F.col("l_partkey") % items).cast("long").alias(ITEM),
        F.col("l_quantity").alias("_q"),
    ).where(F.col(DATE).isNotNull() & F.col(SHOP).isNotNull() & F.col(ITEM).isNotNull() & F.col("_q").isNotNull())
    return rows.groupBy(*CELL).agg(F.sum("_q").cast("int").alias(SALE))


# SQL statements of the order-line panel jobs, for cross-checking.
LINEITEM_DAILY_PANEL_SQL = (
    "SELECT CAST(l_shipdate AS DATE) AS date, CAST(l_suppkey % 3 AS BIGINT) AS shop, CAST(l_partkey % 4 AS BIGINT) AS item, "
    "CAST(trunc(sum(l_quantity)) AS INTEGER) AS sale FROM lineitem WHERE l_shipdate IS NOT NULL AND l_suppkey IS NOT NULL "
    "AND l_partkey IS NOT NULL AND l_quantity IS NOT NULL GROUP BY ALL"
)
LINEITEM_ROLLING_TARGET_SQL = (
    f"WITH valid AS ({LINEITEM_DAILY_PANEL_SQL}), grid AS (SELECT d.date, s.shop, i.item FROM (SELECT DISTINCT date FROM valid) d "
    "CROSS JOIN (SELECT DISTINCT shop FROM valid) s CROSS JOIN (SELECT DISTINCT item FROM valid) i), "
    "dense AS (SELECT g.date, g.shop, g.item, CAST(COALESCE(v.sale, 0) AS INTEGER) AS sale FROM grid g "
    "LEFT JOIN valid v ON v.date = g.date AND v.shop = g.shop AND v.item = g.item) "
    "SELECT date, shop, item, sale, CAST(sum(sale) OVER (PARTITION BY shop, item ORDER BY date "
    "RANGE BETWEEN INTERVAL 10 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS \"10_day_rolling_sum\", "
    "lead(sale, 28) OVER (PARTITION BY shop, item ORDER BY date) AS target FROM dense"
)
