"""Dense panels: the calendar x shops x items grid with missing cells as 0.

Window features and row-based lags need every series to have a row on every
calendar date, so sparse facts are *densified* first. The calendar is either
the observed dates (a date with no fact anywhere is skipped) or every date from
the first to the last fact. The pairs are either every shop x every item (each
shop assumed to carry the whole catalogue) or only the pairs that ever sold.

Partitioning: the grid is built from the series pairs, shuffled once by
``(shop, item)``, and crossed with the broadcast calendar. The calendar is one
row per day in the span of the data (at most 366 a year), so its size is
bounded no matter how many rows the facts hold.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.schema import CELL, DATE, ITEM, KEYS, SALE, SHOP

OBSERVED = "observed"
CONTIGUOUS = "contiguous"
ALL = "all"


def series_partitions(df: DataFrame) -> int:
    """Partition count for series-partitioned stages: the session's shuffle partitions.

    The series shuffles carry one row per series (or per fact) while the work
    after them grows with the calendar, so adaptive coalescing, which only sees
    the shuffled bytes, would pack the dense panel into a handful of tasks.
    An explicit count keeps every series stage as wide as configured.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def calendar(facts: DataFrame, mode: str = OBSERVED) -> DataFrame:
    """The panel's dates: the distinct fact dates, or every date in their span."""
    if mode == OBSERVED:
        return facts.select(DATE).distinct()
    if mode == CONTIGUOUS:
        bounds = facts.agg(F.min(DATE).alias("lo"), F.max(DATE).alias("hi"))
        return bounds.select(F.explode(F.sequence("lo", "hi")).alias(DATE))
    raise ValueError(f"unknown calendar mode {mode!r}")


def series_pairs(facts: DataFrame, pairs: str = ALL) -> DataFrame:
    """The panel's series: every distinct shop x distinct item, or the observed pairs."""
    if pairs == ALL:
        return facts.select(SHOP).distinct().crossJoin(facts.select(ITEM).distinct())
    if pairs == OBSERVED:
        return facts.select(*KEYS).distinct()
    raise ValueError(f"unknown pairs mode {pairs!r}")


def panel_grid(facts: DataFrame, calendar_mode: str = OBSERVED, pairs: str = ALL) -> DataFrame:
    """Every (date, shop, item) of calendar x pairs, whether or not it sold.

    The rows come out hash-partitioned by ``(shop, item)``: the pairs are
    shuffled once (one row per series) and each partition is crossed with the
    broadcast calendar, so the dense grid itself never crosses the network.
    """
    series = series_pairs(facts, pairs).repartition(series_partitions(facts), *KEYS)
    dates = F.broadcast(calendar(facts, calendar_mode))
    return series.crossJoin(dates).select(*CELL)


def densify(facts: DataFrame, calendar_mode: str = OBSERVED, pairs: str = ALL) -> DataFrame:
    """The dense panel: the grid with each cell's fact ``sale``, else 0.

    ``facts`` are valid facts; several rows of one cell (such as the distinct
    valid rows of a raw load) are summed into it. Row count is
    dates x shops x items (or dates x observed pairs); densifying a dense panel
    changes nothing and the total of ``sale`` is kept.

    Instead of joining the grid with the facts (which would shuffle the dense
    grid by cell and then again by series), the facts are shuffled by series
    and unioned with the series-partitioned grid of zeros; a per-cell sum then
    needs no exchange, and the result stays partitioned by ``(shop, item)``
    for the window features that follow.
    """
    zeros = panel_grid(facts, calendar_mode, pairs).select(*CELL, F.lit(0).alias(SALE))
    by_series = facts.select(*CELL, SALE).repartition(series_partitions(facts), *KEYS)
    cells = zeros.unionByName(by_series).groupBy(SHOP, ITEM, DATE).agg(F.sum(SALE).cast("int").alias(SALE))
    return cells.select(*CELL, SALE)


def calendar_days(facts: DataFrame, mode: str = OBSERVED) -> np.ndarray:
    """The panel's dates as ascending day numbers (days since 1970-01-01)."""
    return np.sort(np.array([r[0] for r in calendar(facts, mode).select(F.unix_date(DATE)).collect()], "int32"))


def series_facts(facts: DataFrame, series: DataFrame, day: int) -> DataFrame:
    """The facts dealt by series, and for each of ``series`` a sale of 0 on ``day``, so that none is missing.

    With the calendar, this holds all that the dense panel does. A grouped map
    can put the facts of a series in their places on the calendar itself, which
    spares building, sorting and handing over a row for every day without a sale.
    Columns of ``series`` beside its keys are null in the rows of the facts.
    """
    marks = series.select("*", F.date_from_unix_date(F.lit(day)).alias(DATE), F.lit(0).alias(SALE))
    rows = marks.unionByName(facts.select(*CELL, SALE), allowMissingColumns=True)
    return rows.repartition(series_partitions(facts), *KEYS)


def panel_gaps(facts: DataFrame, calendar_mode: str = OBSERVED, pairs: str = ALL) -> DataFrame:
    """Grid cells without a fact, each with ``sale = 0``; gaps + facts = dense panel.

    Like :func:`densify`, the series-partitioned grid is unioned with the facts
    shuffled by series and each cell checked in place, instead of shuffling
    the dense grid for an anti join.
    """
    grid = panel_grid(facts, calendar_mode, pairs).select(*CELL, F.lit(False).alias("_fact"))
    by_series = facts.select(*CELL, F.lit(True).alias("_fact")).repartition(series_partitions(facts), *KEYS)
    cells = grid.unionByName(by_series).groupBy(SHOP, ITEM, DATE).agg(F.max("_fact").alias("_fact"))
    return cells.where(~F.col("_fact")).select(*CELL, F.lit(0).alias(SALE))


def sparsify(panel: DataFrame) -> DataFrame:
    """Back to stored facts: the rows with a positive sale."""
    return panel.where(F.col(SALE) > 0)


def sort_panel(panel: DataFrame) -> DataFrame:
    """The panel in ascending date order (range-partitioned global sort).

    Ties are ordered by series, so that one busy date spreads over many tasks.
    """
    return panel.orderBy(DATE, SHOP, ITEM)


def distinct_domains(facts: DataFrame) -> DataFrame:
    """Size of the dense panel before building it: one row of counts and bounds."""
    stats = facts.agg(
        F.countDistinct(DATE).alias("n_dates"),
        F.countDistinct(SHOP).alias("n_shops"),
        F.countDistinct(ITEM).alias("n_items"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
    )
    return stats.select(
        "n_dates",
        "n_shops",
        "n_items",
        "first_date",
        "last_date",
        (F.col("n_dates") * F.col("n_shops") * F.col("n_items")).alias("grid_rows"),
        (F.datediff("last_date", "first_date") + 1).cast("long").alias("span_days"),
    )


def calendar_gaps(facts: DataFrame) -> DataFrame:
    """Dates between the first and last fact with no fact anywhere, with ISO weekday."""
    full = calendar(facts, CONTIGUOUS)
    seen = facts.select(DATE).distinct()
    gaps = full.join(F.broadcast(seen), DATE, "left_anti")
    # dayofweek is 1 = Sunday .. 7 = Saturday; ISO numbers Monday 1 .. Sunday 7.
    return gaps.select(DATE, ((F.dayofweek(DATE) + 5) % 7 + 1).cast("int").alias("weekday"))


def zero_runs(panel: DataFrame) -> DataFrame:
    """Per series: number and longest length of runs of consecutive zero rows.

    Gaps-and-islands on rows: within a series ordered by date, the difference
    between a row's position and its position among zero rows is constant over
    one run of zeros. One window sort per series, then two aggregations that
    combine map-side.
    """
    w = Window.partitionBy(*KEYS).orderBy(DATE)
    is_zero = F.col(SALE) == 0
    tagged = panel.select(
        *KEYS,
        is_zero.alias("_z"),
        (F.row_number().over(w) - F.sum(is_zero.cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0))).alias("_run"),
    )
    runs = tagged.groupBy(*KEYS, "_run", "_z").agg(F.count(F.lit(1)).alias("_len"))
    zero_len = F.when(F.col("_z"), F.col("_len"))
    return runs.groupBy(*KEYS).agg(
        F.count(zero_len).alias("n_runs"),
        F.coalesce(F.max(zero_len), F.lit(0)).cast("long").alias("longest"),
        F.coalesce(F.sum(zero_len), F.lit(0)).cast("long").alias("zero_rows"),
    )


def densify_series(facts: DataFrame, series: DataFrame, dates: DataFrame) -> DataFrame:
    """Dense rows for an explicit set of series over an explicit calendar.

    Used to rebuild only some series of a larger panel: ``series`` is a subset
    of the panel's pairs and ``dates`` its full calendar (bounded by the span
    of the data, broadcast).
    """
    n = series_partitions(facts)
    zeros = series.select(*KEYS).repartition(n, *KEYS).crossJoin(F.broadcast(dates.select(DATE))).select(*CELL, F.lit(0).alias(SALE))
    wanted = facts.join(series.select(*KEYS), list(KEYS), "left_semi").select(*CELL, SALE).repartition(n, *KEYS)
    cells = zeros.unionByName(wanted).groupBy(SHOP, ITEM, DATE).agg(F.sum(SALE).cast("int").alias(SALE))
    return cells.select(*CELL, SALE)


# SQL statements of the panel jobs over the training table, for cross-checking.
_VALID = (
    "valid AS (SELECT date, shop, item, CAST(SUM(sale) AS INTEGER) AS sale FROM ("
    "SELECT DISTINCT date, shop, item, sale FROM daily_sales "
    "WHERE date IS NOT NULL AND shop IS NOT NULL AND item IS NOT NULL AND sale IS NOT NULL"
    ") GROUP BY date, shop, item)"
)
_GRID = (
    "grid AS (SELECT d.date, s.shop, i.item FROM (SELECT DISTINCT date FROM valid) d "
    "CROSS JOIN (SELECT DISTINCT shop FROM valid) s CROSS JOIN (SELECT DISTINCT item FROM valid) i)"
)
_DENSE = (
    "dense AS (SELECT g.date, g.shop, g.item, CAST(COALESCE(v.sale, 0) AS INTEGER) AS sale "
    "FROM grid g LEFT JOIN valid v ON v.date = g.date AND v.shop = g.shop AND v.item = g.item)"
)
DENSE_PANEL_CTE = f"WITH {_VALID}, {_GRID}, {_DENSE}"

DENSIFY_SQL = f"{DENSE_PANEL_CTE} SELECT date, shop, item, sale FROM dense"
PANEL_GRID_SQL = f"WITH {_VALID}, {_GRID} SELECT date, shop, item FROM grid"
PANEL_GAPS_SQL = (
    f"WITH {_VALID}, {_GRID} SELECT g.date, g.shop, g.item, 0 AS sale FROM grid g "
    "ANTI JOIN valid v ON v.date = g.date AND v.shop = g.shop AND v.item = g.item"
)
SPARSIFY_SQL = f"{DENSE_PANEL_CTE} SELECT date, shop, item, sale FROM dense WHERE sale > 0"
DENSIFY_CONTIGUOUS_SQL = (
    f"WITH {_VALID}, cal AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM valid) "
    "SELECT c.date, s.shop, i.item, CAST(COALESCE(v.sale, 0) AS INTEGER) AS sale FROM cal c "
    "CROSS JOIN (SELECT DISTINCT shop FROM valid) s CROSS JOIN (SELECT DISTINCT item FROM valid) i "
    "LEFT JOIN valid v ON v.date = c.date AND v.shop = s.shop AND v.item = i.item"
)
DENSIFY_OBSERVED_PAIRS_SQL = (
    f"WITH {_VALID} SELECT d.date, p.shop, p.item, CAST(COALESCE(v.sale, 0) AS INTEGER) AS sale "
    "FROM (SELECT DISTINCT date FROM valid) d CROSS JOIN (SELECT DISTINCT shop, item FROM valid) p "
    "LEFT JOIN valid v ON v.date = d.date AND v.shop = p.shop AND v.item = p.item"
)
DISTINCT_DOMAINS_SQL = (
    f"WITH {_VALID}, s AS (SELECT count(DISTINCT date) AS n_dates, count(DISTINCT shop) AS n_shops, "
    "count(DISTINCT item) AS n_items, min(date) AS first_date, max(date) AS last_date FROM valid) "
    "SELECT n_dates, n_shops, n_items, first_date, last_date, n_dates * n_shops * n_items AS grid_rows, "
    "CAST(last_date - first_date + 1 AS BIGINT) AS span_days FROM s"
)
CALENDAR_GAPS_SQL = (
    f"WITH {_VALID}, cal AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM valid) "
    "SELECT date, CAST(isodow(date) AS INTEGER) AS weekday FROM cal WHERE date NOT IN (SELECT date FROM valid)"
)
CALENDAR_SPINE_SQL = (
    f"WITH {_VALID} SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM valid"
)
ZERO_RUNS_SQL = (
    f"WITH {_VALID}, dense AS (SELECT d.date, p.shop, p.item, COALESCE(v.sale, 0) AS sale "
    "FROM (SELECT DISTINCT date FROM valid) d CROSS JOIN (SELECT DISTINCT shop, item FROM valid) p "
    "LEFT JOIN valid v ON v.date = d.date AND v.shop = p.shop AND v.item = p.item), "
    "t AS (SELECT shop, item, sale = 0 AS z, row_number() OVER w - sum(CASE WHEN sale = 0 THEN 1 ELSE 0 END) OVER w AS run "
    "FROM dense WINDOW w AS (PARTITION BY shop, item ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), "
    "r AS (SELECT shop, item, z, run, count(*) AS len FROM t GROUP BY ALL) "
    "SELECT shop, item, CAST(count(*) FILTER (WHERE z) AS BIGINT) AS n_runs, "
    "CAST(COALESCE(max(len) FILTER (WHERE z), 0) AS BIGINT) AS longest, "
    "CAST(COALESCE(sum(len) FILTER (WHERE z), 0) AS BIGINT) AS zero_rows FROM r GROUP BY shop, item"
)
