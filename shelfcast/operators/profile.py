"""Data-quality counts, duplicate cells, series profiles and cheap estimates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.schema import CELL, DATE, ITEM, KEYS, SALE, SHOP


def fact_quality(raw: DataFrame, table_name: str) -> DataFrame:
    """One row of problem counts for a raw fact table."""
    sale = F.col(SALE)
    basic = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(ITEM).isNull()).alias("null_item"),
        F.count_if(sale.isNull()).alias("null_sale"),
        F.count_if(sale == 0).alias("zero_rows"),
        F.count_if(sale < 0).alias("negative_rows"),
    )
    distinct_rows = raw.groupBy(*CELL, SALE).agg(F.count(F.lit(1)).alias("_n"))
    repeated_rows = distinct_rows.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_rows"))
    cells = distinct_rows.where(F.col(ITEM).isNotNull()).groupBy(*CELL).agg(F.count(F.lit(1)).alias("_k"))
    repeated_cells = cells.agg(F.count_if(F.col("_k") >= 2).alias("repeated_cells"))
    return basic.crossJoin(repeated_rows).crossJoin(repeated_cells).select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "null_item",
        "null_sale",
        F.col("repeated_rows").cast("long"),
        "repeated_cells",
        "zero_rows",
        "negative_rows",
    )


def fact_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Problem counts for several raw fact tables, one row each."""
    return reduce(lambda a, b: a.unionByName(b), [fact_quality(df, name) for name, df in tables.items()])


def duplicate_cells(raw: DataFrame) -> DataFrame:
    """Cells (non-null item) loaded two or more times, with their value spread."""
    cells = raw.where(F.col(ITEM).isNotNull()).groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(SALE).alias("n_values"),
        F.min(SALE).alias("min_sale"),
        F.max(SALE).alias("max_sale"),
    )
    return cells.where(F.col("n_rows") >= 2)


def series_profile(facts: DataFrame) -> DataFrame:
    """Per series of valid facts: first and last date, selling days, total and peak."""
    return facts.groupBy(*KEYS).agg(
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.count_if(F.col(SALE) > 0).alias("n_days"),
        F.sum(F.col(SALE).cast("long")).alias("total"),
        F.max(SALE).alias("peak"),
    )


def sale_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per shop: cell count and approximate 50th, 90th and 99th percentile of sale.

    ``percentile_approx`` keeps a mergeable sketch per shop (rank error at
    most n / accuracy), so a shop with a third of all rows is summarised
    map-side instead of sorted in one task.
    """
    q = F.percentile_approx(SALE, [0.5, 0.9, 0.99], accuracy)
    stats = facts.groupBy(SHOP).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return stats.select(SHOP, "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


# SQL statements of the profiling jobs, for cross-checking.
SERIES_PROFILE_SQL = (
    "WITH valid AS (SELECT date, shop, item, CAST(SUM(sale) AS INTEGER) AS sale FROM (SELECT DISTINCT date, shop, item, sale FROM daily_sales "
    "WHERE date IS NOT NULL AND shop IS NOT NULL AND item IS NOT NULL AND sale IS NOT NULL) GROUP BY date, shop, item) "
    "SELECT shop, item, min(date) AS first_date, max(date) AS last_date, count(*) FILTER (WHERE sale > 0) AS n_days, "
    "CAST(sum(sale) AS BIGINT) AS total, max(sale) AS peak FROM valid GROUP BY shop, item"
)
DUPLICATE_CELLS_SQL = (
    "SELECT date, shop, item, count(*) AS n_rows, count(DISTINCT sale) AS n_values, min(sale) AS min_sale, max(sale) AS max_sale "
    "FROM daily_sales WHERE item IS NOT NULL GROUP BY date, shop, item HAVING count(*) >= 2"
)


def _quality_sql(name: str) -> str:
    return (
        f"SELECT '{name}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE item IS NULL) AS null_item, "
        "count(*) FILTER (WHERE sale IS NULL) AS null_sale, "
        f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) AS repeated_rows, "
        f"(SELECT count(*) FROM (SELECT date, shop, item FROM (SELECT DISTINCT * FROM {name}) WHERE item IS NOT NULL "
        "GROUP BY ALL HAVING count(*) >= 2)) AS repeated_cells, "
        f"count(*) FILTER (WHERE sale = 0) AS zero_rows, count(*) FILTER (WHERE sale < 0) AS negative_rows FROM {name}"
    )


FACT_QUALITY_REPORT_SQL = f"{_quality_sql('daily_sales')} UNION ALL {_quality_sql('holdout_sales')}"
