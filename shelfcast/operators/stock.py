"""Stock-outs: gaps in a series that are too long to be chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.panel import DENSIFY_OBSERVED_PAIRS_SQL
from shelfcast.schema import DATE, KEYS, SALE

USUAL_ROWS = 28
CHANCE = 0.001


def lost_sales(panel: DataFrame, usual_rows: int = USUAL_ROWS, chance: float = CHANCE) -> DataFrame:
    """Gaps between two sales that chance does not explain, with the units lost in each.

    A gap is a run of panel rows without a positive sale, between two rows with
    one. At the mean sale of the ``usual_rows`` rows before it, that many units
    would have sold in its time; if they sell independently of each other, none
    sells with probability ``exp(-lost_units)``. Only gaps less likely than
    ``chance`` are returned: ``shop, item, first_date, last_date, days,
    usual_units, lost_units``. Later sales never change a gap that has ended.

    The row before a gap and the row after it are neighbours among the rows
    with a sale, so both windows run on one sort of the series and nothing is
    grouped.
    """
    series = Window.partitionBy(*KEYS).orderBy(DATE)
    rows = panel.select(
        *KEYS,
        DATE,
        SALE,
        F.row_number().over(series).alias("_row"),
        F.lead(DATE).over(series).alias("first_date"),
        F.lag(DATE).over(series).alias("_before"),
        F.avg(SALE).over(series.rowsBetween(1 - usual_rows, Window.currentRow)).alias("usual_units"),
    )
    selling = rows.where(F.col(SALE) > 0).select(
        *KEYS,
        "first_date",
        F.lead("_before").over(series).alias("last_date"),
        (F.lead("_row").over(series) - F.col("_row") - 1).cast("long").alias("days"),
        "usual_units",
    )
    lost = selling.withColumn("lost_units", F.col("usual_units") * F.col("days"))
    return lost.where((F.col("days") > 0) & (F.exp(-F.col("lost_units")) < chance))


# The same gaps as islands of rows that share the number of sales before them.
LOST_SALES_SQL = (
    f"WITH p AS ({DENSIFY_OBSERVED_PAIRS_SQL}), "
    "n AS (SELECT *, row_number() OVER w AS r, count(*) FILTER (WHERE sale > 0) OVER w AS sold FROM p "
    "WINDOW w AS (PARTITION BY shop, item ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), "
    "ends AS (SELECT shop, item, max(sold) AS sold FROM n GROUP BY shop, item), "
    "g AS (SELECT n.shop, n.item, min(date) AS first_date, max(date) AS last_date, count(*) AS days, min(r) AS r FROM n "
    "JOIN ends e ON e.shop = n.shop AND e.item = n.item WHERE sale <= 0 AND n.sold BETWEEN 1 AND e.sold - 1 GROUP BY n.shop, n.item, n.sold), "
    "u AS (SELECT g.shop, g.item, first_date, last_date, days, avg(n.sale) AS usual_units FROM g "
    f"JOIN n ON n.shop = g.shop AND n.item = g.item AND n.r BETWEEN g.r - {USUAL_ROWS} AND g.r - 1 GROUP BY ALL) "
    f"SELECT *, usual_units * days AS lost_units FROM u WHERE exp(-usual_units * days) < {CHANCE}"
)
