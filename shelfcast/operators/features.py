"""Window features of a dense panel: cumulative, lag and rolling statistics.

Every feature depends on one series alone, in date order. Running statistics
and lags on their own are window functions, ``PARTITION BY shop, item ORDER BY
date``. The whole table is derived series by series in a grouped map
(:func:`series_features`), because a window sums every row's frame anew, value
by value, which made the frames cost more than the model fit:

* ``cum_*``            rows from the series' first date up to the row's date
* ``{d}_day_lag``      the sale ``d`` rows earlier (rows, not days)
* ``{d}_day_rolling_*`` rows dated from ``d`` calendar days before up to the
                       row's date, both ends included (``d + 1`` days at most)

Statistics are sum, mean, min, max, sample std and variance, population
skewness and population excess kurtosis. Undefined values (a lag with no
earlier row, spread of one value, shape of one value or of equal values) are
null until :func:`fill_undefined` replaces them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.schema import CELL, DATE, FILL_VALUE, GEOMETRIC_INTERVALS, HORIZON, INTERVALS, ITEM, KEYS, SALE, SHOP

STATS = ("sum", "mean", "min", "max", "std", "var", "skew", "kurt")

# Spark SQL aggregate behind each statistic name.
_AGG = {
    "sum": "sum",
    "mean": "avg",
    "min": "min",
    "max": "max",
    "std": "stddev_samp",
    "var": "var_samp",
    "skew": "skewness",
    "kurt": "kurtosis",
}

_INTEGRAL_STATS = ("sum", "min", "max")

# Detrended values that differ by no more than this are taken as equal.
NOISE = 1e-9


def series_window() -> Window:
    """The one window every feature uses: a series in date order."""
    return Window.partitionBy(*KEYS).orderBy(DATE)


def _range_frame(agg: str, value: str, days: int) -> Column:
    # The DataFrame API only takes numeric range offsets; an interval frame on
    # the DATE column keeps the same ORDER BY as the other features (one sort)
    # and counts calendar days exactly, independent of clock changes.
    return F.expr(
        f"{agg}(`{value}`) OVER (PARTITION BY {SHOP}, {ITEM} ORDER BY {DATE} "
        f"RANGE BETWEEN INTERVAL {int(days)} DAYS PRECEDING AND CURRENT ROW)"
    )


def feature_names(intervals=INTERVALS) -> list[str]:
    """Feature columns in the order the feature vector packs them."""
    names = [f"cum_{s}" for s in STATS]
    names += [f"{d}_day_lag" for d in intervals]
    for d in intervals:
        names += [f"{d}_day_rolling_{s}" for s in STATS]
    return names


def cumulative_columns(value: str = SALE) -> list[Column]:
    frame = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = []
    for s in STATS:
        agg = getattr(F, _AGG[s]) if s != "mean" else F.avg
        cols.append(agg(value).over(frame).alias(f"cum_{s}"))
    return cols


def lag_columns(intervals=INTERVALS, value: str = SALE) -> list[Column]:
    w = series_window()
    return [F.lag(value, d).over(w).alias(f"{d}_day_lag") for d in intervals]


def rolling_columns(intervals=INTERVALS, value: str = SALE) -> list[Column]:
    return [_range_frame(_AGG[s], value, d).alias(f"{d}_day_rolling_{s}") for d in intervals for s in STATS]


def cumulative_stats(panel: DataFrame) -> DataFrame:
    """Panel rows with the eight running statistics of ``sale`` (not filled)."""
    return panel.select(*CELL, SALE, *cumulative_columns())


def lag_features(panel: DataFrame, intervals=INTERVALS) -> DataFrame:
    """Panel rows with the sale ``d`` rows earlier for each ``d`` (not filled)."""
    return panel.select(*CELL, SALE, *lag_columns(intervals))


def rolling_stats(panel: DataFrame, intervals=INTERVALS) -> DataFrame:
    """Panel rows with rolling statistics over ``d``-day look-backs (not filled)."""
    names = [f"{d}_day_rolling_{s}" for d in intervals for s in STATS]
    return raw_features(panel, intervals).select(*CELL, SALE, *names)


def series_features(intervals=INTERVALS):
    """Build the function that derives all features of one series; self-contained so executors can unpickle it.

    It takes the series' days in ascending order and their values, and returns
    one row per feature in the order of :func:`feature_names`, NaN where
    undefined. Running moments follow from the running means by cumulative sums,
    moments of a frame from its distances to its own mean; neither subtracts
    large sums from each other.
    """
    intervals = tuple(intervals)
    n_stats = len(STATS)
    # Series mostly share one calendar, so the places of its frames are kept for the next series.
    kept = {"day": np.empty(0), "frames": []}

    def frames(day: np.ndarray) -> list[tuple]:
        """Per look-back: rows in each frame, their places (one column per row of the series), and 1 where a place counts."""
        if not np.array_equal(day, kept["day"]):
            end, own, found = np.searchsorted(day, day, "right"), np.arange(len(day)), []
            for days in intervals:
                start = np.searchsorted(day, day - days)
                count = end - start
                at = start + np.arange(count.max())[:, None]
                inside = at < end
                # Shorter frames are padded with the row's own value.
                found.append((count, np.where(inside, at, own), inside.astype("float64")))
            kept.update(day=day, frames=found)
        return kept["frames"]

    def derive(day: np.ndarray, value: np.ndarray) -> np.ndarray:
        n = len(value)
        found = np.full((n_stats + (1 + n_stats) * len(intervals), n), np.nan)

        def describe(place, count, total, low, high, second, third, fourth):
            variance = np.where(count > 1, second / np.maximum(count - 1, 1), np.nan)
            spread = np.where((high > low) & (second > 0), second, np.nan)
            skew, kurt = np.sqrt(count) * third / (spread * np.sqrt(spread)), count * fourth / (spread * spread) - 3
            found[place : place + n_stats] = total, total / count, low, high, np.sqrt(variance), variance, skew, kurt

        count, total = np.arange(1.0, n + 1), np.cumsum(value)
        apart = value - np.concatenate(([0.0], total[:-1] / count[:-1]))
        step = apart / count
        second = np.cumsum(apart * (apart - step))
        third = np.cumsum(apart * (apart * apart - step * step) - 3 * step * second)
        fourth = np.cumsum(apart * (apart * apart * apart - step * step * step) - 4 * step * third - 6 * step * step * second)
        describe(0, count, total, np.minimum.accumulate(value), np.maximum.accumulate(value), second, third, fourth)

        for i, (days, (count, at, inside)) in enumerate(zip(intervals, frames(day), strict=True)):
            found[n_stats + i, days:] = value[: max(0, n - days)]
            frame = value.take(at)
            low, high = frame.min(axis=0), frame.max(axis=0)
            total = np.einsum("ij,ij->j", frame, inside)
            apart = (frame - total / count) * inside * (high > low)
            square = apart * apart
            moments = square.sum(axis=0), np.einsum("ij,ij->j", square, apart), np.einsum("ij,ij->j", square, square)
            describe(n_stats + len(intervals) + n_stats * i, count, total, low, high, *moments)
        return found

    return derive


def label_series(intervals=INTERVALS, fill=FILL_VALUE, horizon: int = HORIZON, names: list[str] | None = None):
    """Build the function that gives a series' model input: its filled features (or those in ``names``) and the target.

    For one series this is what :func:`labelled_features` gives for a panel.
    """
    derive = series_features(intervals)
    chosen = None if names is None else [feature_names(intervals).index(n) for n in names]
    # Whole-number features take a whole fill value, as in the feature table.
    fills = np.array([int(fill) if _integral(n) else float(fill) for n in feature_names(intervals)])[:, None]

    def label(day: np.ndarray, sale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = derive(day, sale)
        found = np.where(np.isnan(found), fills, found)
        target = np.concatenate((sale[horizon:], np.full(min(horizon, len(sale)), np.nan)))
        return (found if chosen is None else found[chosen]).T, target

    return label


def label_detrended_series(intervals=INTERVALS, fill=FILL_VALUE, horizon: int = HORIZON):
    """Build the function that gives the model input of a series without its trend line, and the line.

    For one series this is what :func:`with_detrended_features` adds to a panel.
    """
    derive = series_features(intervals)
    names = feature_names(intervals)
    shapes = [(names.index(n), *(names.index(f"{n.rsplit('_', 1)[0]}_{s}") for s in ("min", "max"))) for n in names if n.endswith(("_skew", "_kurt"))]
    shape, low, high = (list(places) for places in zip(*shapes, strict=True))
    noise = NOISE

    def label(day: np.ndarray, sale: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = day - day.mean()
        spread = (x * x).sum()
        trend = sale.mean() + (x * (sale - sale.mean())).sum() / (spread or 1.0) * x
        rest = sale - trend
        found = derive(day, rest)
        found[shape] = np.where(found[high] - found[low] > noise, found[shape], np.nan)
        found = np.where(np.isnan(found), float(fill), found)
        target = np.concatenate((rest[horizon:], np.full(min(horizon, len(rest)), np.nan)))
        return found.T, target, trend

    return label


def raw_features(panel: DataFrame, intervals=INTERVALS, horizon: int | None = None) -> DataFrame:
    """Panel rows with every feature, undefined values left null; with a ``horizon`` also the ``target``."""
    derive, names = series_features(intervals), feature_names(intervals)
    sale_type = panel.schema[SALE].dataType.simpleString()
    types = ["bigint" if n.endswith("_sum") else sale_type if _integral(n) else "double" for n in names]
    whole = [_integral(n) for n in names]

    def series(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        sale = rows["sale"].to_numpy().astype("float64")
        found = derive(rows["date"].cast(pa.int32()).to_numpy(), sale)
        kinds = [pa.int64() if t == "bigint" else rows["sale"].type if w else pa.float64() for t, w in zip(types, whole, strict=True)]
        if horizon is not None:
            found = np.vstack((found, np.concatenate((sale[horizon:], np.full(min(horizon, len(sale)), np.nan)))))
            kinds.append(rows["sale"].type)
        missing = np.isnan(found)
        found[missing] = 0
        columns = [pa.array(c.astype(t.to_pandas_dtype(), copy=False), t, mask=m) for c, t, m in zip(found, kinds, missing, strict=True)]
        return pa.table([*rows.columns, *columns], [*rows.column_names, *names, *(["target"] if horizon is not None else [])])

    rows = panel.select(*CELL, SALE)
    columns = [(f.name, f.dataType.simpleString()) for f in rows.schema] + list(zip(names, types, strict=True))
    if horizon is not None:
        columns.append(("target", sale_type))
    return rows.groupBy(*KEYS).applyInArrow(series, ", ".join(f"`{n}` {t}" for n, t in columns))


def fill_undefined(df: DataFrame, columns: list[str], fill=FILL_VALUE) -> DataFrame:
    """Replace null and NaN in ``columns`` by ``fill``, keeping each column's type."""
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c not in columns:
            out.append(F.col(f"`{c}`"))
        elif types[c] in ("double", "float"):
            col = F.col(f"`{c}`")
            out.append(F.when(col.isNull() | F.isnan(col), F.lit(float(fill))).otherwise(col).alias(c))
        else:
            out.append(F.coalesce(F.col(f"`{c}`"), F.lit(fill).cast(types[c])).alias(c))
    return df.select(*out)


def feature_table(panel: DataFrame, intervals=INTERVALS, fill=FILL_VALUE) -> DataFrame:
    """Panel rows with every feature, undefined values replaced by ``fill``."""
    return fill_undefined(raw_features(panel, intervals), feature_names(intervals), fill)


def horizon_target(panel: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Panel rows labelled with the sale ``horizon`` rows later in the series."""
    return panel.select(*CELL, SALE, target_column(horizon))


def target_column(horizon: int = HORIZON, value: str = SALE) -> Column:
    """The label: the series' value ``horizon`` rows later, null on its last rows."""
    return F.lead(value, horizon).over(series_window()).alias("target")


def labelled_features(panel: DataFrame, intervals=INTERVALS, fill=FILL_VALUE, horizon: int = HORIZON) -> DataFrame:
    """The model input: filled features plus ``target``, in one pass over each series."""
    return fill_undefined(raw_features(panel, intervals, horizon), feature_names(intervals), fill)


def with_detrended_features(panel: DataFrame, intervals=INTERVALS, fill=FILL_VALUE, horizon: int = HORIZON) -> DataFrame:
    """Add each series' ``trend`` line and the model input of what is left without it.

    The features and the target are those of :func:`labelled_features` over the
    detrended values; their names start with ``detrended_``. Subtracting a line
    leaves rounding noise where values are equal, so a frame whose values lie
    within ``NOISE`` of each other has no shape. All windows share the series'
    partitions and order.
    """
    lines = detrend_columns(panel)
    value = "detrended"
    names = feature_names(intervals)
    columns = [*cumulative_columns(value), *lag_columns(intervals, value), *rolling_columns(intervals, value)]
    raw = lines.select("*", *[c.alias(detrended_name(n)) for c, n in zip(columns, names, strict=True)], target_column(horizon, value).alias(detrended_name("target")))

    def shaped(name: str) -> Column:
        frame = name.rsplit("_", 1)[0]
        low, high = (F.col(detrended_name(f"{frame}_{s}")) for s in ("min", "max"))
        return F.when(high - low > NOISE, F.col(detrended_name(name)))

    shapes = {detrended_name(n): shaped(n) for n in names if n.endswith(("_skew", "_kurt"))}
    return fill_undefined(raw.withColumns(shapes), [detrended_name(n) for n in names], fill).drop(value)


def detrended_name(feature: str) -> str:
    """Column of a feature of the detrended values."""
    return f"detrended_{feature}"


def feature_vector(table: DataFrame, intervals=INTERVALS) -> DataFrame:
    """Pack the filled features of each row into one ``ARRAY<DOUBLE>``."""
    names = feature_names(intervals)
    return table.select(*CELL, F.array(*[F.col(f"`{n}`").cast("double") for n in names]).alias("features"))


def feature_name_table(table: DataFrame) -> DataFrame:
    """The features that a feature table holds, with their 1-based position in the vector."""
    names = [c for c in table.columns if c not in (*CELL, SALE, "target")]
    rows = [(i + 1, n) for i, n in enumerate(names)]
    return table.sparkSession.createDataFrame(rows, "position INT, name STRING")


def train_score_split(labelled: DataFrame) -> DataFrame:
    """Role of each labelled row: 'train' when the target is known, else 'score'."""
    return labelled.select(*CELL, F.when(F.col("target").isNotNull(), "train").otherwise("score").alias("role"))


def geometric_interval_features(panel: DataFrame, intervals=GEOMETRIC_INTERVALS, fill=FILL_VALUE) -> DataFrame:
    """Lag and rolling features over many look-backs, one row per (panel row, look-back).

    A frame of ``d`` days back is as expensive as ``d`` rows when every row's
    frame is summed anew. The moments of a long frame are instead merged from
    two adjacent frames of half its length, so each doubling of the look-back
    costs one step per row (see :func:`_look_backs`). ``intervals`` are powers
    of two. Undefined values are filled as in the feature table.
    """
    schema = (
        f"{DATE} DATE, {SHOP} BIGINT, {ITEM} BIGINT, look_back INT, {SALE} INT, lag INT, "
        + ", ".join(f"rolling_{s} {'BIGINT' if s == 'sum' else 'INT' if s in _INTEGRAL_STATS else 'DOUBLE'}" for s in STATS)
    )
    return panel.select(*CELL, SALE).groupBy(*KEYS).applyInArrow(_look_backs(tuple(intervals), fill), schema)


def _look_backs(intervals: tuple[int, ...], fill: float):
    """Build the per-series function; self-contained so executors can unpickle it."""
    largest = 2**62

    def merged(a: tuple, b: tuple) -> tuple:
        """Count, sum, second to fourth central moment, least and greatest value of two frames together."""
        (n, s, a2, a3, a4, low, high), (m, t, b2, b3, b4, other_low, other_high) = a, b
        both = np.maximum(n + m, 1)
        # An empty frame has no mean; its distance then has no weight.
        apart = np.where((n > 0) & (m > 0), t / np.maximum(m, 1) - s / np.maximum(n, 1), 0.0)
        second = a2 + b2 + apart**2 * n * m / both
        third = a3 + b3 + apart**3 * n * m * (n - m) / both**2 + 3 * apart * (n * b2 - m * a2) / both
        fourth = (
            a4
            + b4
            + apart**4 * n * m * (n * n - n * m + m * m) / both**3
            + 6 * apart**2 * (n * n * b2 + m * m * a2) / both**2
            + 4 * apart * (n * b3 - m * a3) / both
        )
        return n + m, s + t, second, third, fourth, np.minimum(low, other_low), np.maximum(high, other_high)

    def earlier(frame: tuple, days: int) -> tuple:
        """The frames that ended some days before; empty where the series had not begun."""
        empty = (0, 0, 0.0, 0.0, 0.0, largest, -largest)
        return tuple(np.concatenate((np.full(min(days, len(c)), e, c.dtype), c[: max(0, len(c) - days)])) for c, e in zip(frame, empty))

    def series(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        sale = rows["sale"].to_numpy().astype(np.int64)
        day = rows["date"].cast(pa.int32()).to_numpy()
        at = day - day[0]
        # One place per calendar day; days without a row stay empty.
        frame = tuple(np.full(at[-1] + 1, e) for e in (0, 0, 0.0, 0.0, 0.0, largest, -largest))
        for column, value in ((0, 1), (1, sale), (5, sale), (6, sale)):
            frame[column][at] = value
        single, length, parts = frame, 1, []
        for look_back in sorted(intervals):
            while length < look_back:
                frame, length = merged(frame, earlier(frame, length)), 2 * length
            n, total, second, third, fourth, low, high = (c[at] for c in merged(frame, earlier(single, look_back)))
            varied = high > low
            spread = np.where(varied, second, 1.0)
            variance = np.where(n > 1, second / np.maximum(n - 1, 1), fill)
            lag = np.full(len(sale), int(fill))
            lag[look_back:] = sale[: max(0, len(sale) - look_back)]
            found = {
                "look_back": np.full(len(sale), look_back),
                "sale": sale,
                "lag": lag,
                "rolling_sum": total,
                "rolling_mean": total / n,
                "rolling_min": low,
                "rolling_max": high,
                "rolling_std": np.where(n > 1, np.sqrt(variance), fill),
                "rolling_var": variance,
                "rolling_skew": np.where(varied, np.sqrt(n) * third / spread**1.5, fill),
                "rolling_kurt": np.where(varied, n * fourth / spread**2 - 3, fill),
            }
            types = {k: pa.float64() if v.dtype == np.float64 else pa.int64() if k == "rolling_sum" else pa.int32() for k, v in found.items()}
            parts.append(pa.table([*(rows[c] for c in ("date", "shop", "item")), *(pa.array(v, types[k]) for k, v in found.items())], ["date", "shop", "item", *found]))
        return pa.concat_tables(parts)

    return series


def fill_with_training_mean(panel: DataFrame, intervals=INTERVALS) -> DataFrame:
    """Features as DOUBLE, each undefined value replaced by its column's mean over all rows.

    The means come first: every series gives only the total and the number of
    its defined values of each feature, and one mean per feature is read from
    their sums. The wide rows are then derived once, already filled.
    """
    derive, names = series_features(intervals), feature_names(intervals)

    def features_of(rows: pa.Table) -> np.ndarray:
        return derive(rows["date"].cast(pa.int32()).to_numpy(), rows["sale"].to_numpy().astype("float64"))

    def totals(rows: pa.Table) -> pa.Table:
        found = features_of(rows.sort_by("date"))
        return pa.table({"feature": names, "total": np.nansum(found, axis=1), "n": (~np.isnan(found)).sum(axis=1)})

    rows = panel.select(*CELL, SALE)
    series = rows.groupBy(*KEYS)
    sums = series.applyInArrow(totals, "feature STRING, total DOUBLE, n BIGINT").groupBy("feature").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    means = {r["feature"]: r["total"] / r["n"] for r in sums.where("n > 0").collect()}
    fills = np.array([means.get(n, 0.0) for n in names])[:, None]

    def filled(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        found = features_of(rows)
        return pa.table([*rows.columns, *np.where(np.isnan(found), fills, found)], [*rows.column_names, *names])

    columns = [(f.name, f.dataType.simpleString()) for f in rows.schema] + [(n, "double") for n in names]
    return series.applyInArrow(filled, ", ".join(f"`{n}` {t}" for n, t in columns))


def detrend(panel: DataFrame) -> DataFrame:
    """Panel rows with each series' least-squares line over day numbers and the sales without it."""
    return detrend_columns(panel).select(*CELL, SALE, "trend", "detrended")


def detrend_columns(panel: DataFrame) -> DataFrame:
    """Add ``trend`` and ``detrended`` to a panel, keeping its other columns.

    Slope and intercept come from window aggregates over the whole series
    (``regr_slope``/``regr_intercept`` are plain covariance ratios), so the
    line is fitted and subtracted in one pass per series. A series with one
    distinct date has slope 0 and its mean as trend.
    """
    whole = Window.partitionBy(*KEYS)
    with_day = panel.select("*", F.unix_date(DATE).cast("double").alias("_x"), F.col(SALE).cast("double").alias("_y"))
    slope = F.coalesce(F.covar_pop("_y", "_x").over(whole) / F.nullif(F.var_pop("_x").over(whole), F.lit(0.0)), F.lit(0.0))
    fitted = with_day.select("*", slope.alias("_b"), F.avg("_x").over(whole).alias("_mx"), F.avg("_y").over(whole).alias("_my"))
    trend = F.col("_my") + F.col("_b") * (F.col("_x") - F.col("_mx"))
    return fitted.select(*panel.columns, trend.alias("trend"), (F.col(SALE) - trend).alias("detrended"))


# SQL statements of the feature jobs, for cross-checking with an engine whose
# skewness and kurtosis are sample-adjusted: population shape statistics are
# written from exact power sums instead.
def _sql_stats(frame: str, prefix: str) -> list[str]:
    w = f"OVER (PARTITION BY shop, item ORDER BY date {frame})"
    n, s1, s2, s3, s4 = (
        f"count(*) {w}",
        f"sum(CAST(sale AS HUGEINT)) {w}",
        f"sum(CAST(sale AS HUGEINT) * sale) {w}",
        f"sum(CAST(sale AS HUGEINT) * sale * sale) {w}",
        f"sum(CAST(sale AS HUGEINT) * sale * sale * sale) {w}",
    )
    spread = f"(({n}) * ({s2}) - ({s1}) * ({s1}))"
    third = f"(({n}) * ({n}) * ({s3}) - 3 * ({n}) * ({s1}) * ({s2}) + 2 * ({s1}) * ({s1}) * ({s1}))"
    fourth = (
        f"(({n}) * ({n}) * ({n}) * ({s4}) - 4 * ({n}) * ({n}) * ({s1}) * ({s3}) "
        f"+ 6 * ({n}) * ({s1}) * ({s1}) * ({s2}) - 3 * ({s1}) * ({s1}) * ({s1}) * ({s1}))"
    )
    return [
        f"CAST(sum(sale) {w} AS BIGINT) AS \"{prefix}sum\"",
        f"avg(sale) {w} AS \"{prefix}mean\"",
        f"min(sale) {w} AS \"{prefix}min\"",
        f"max(sale) {w} AS \"{prefix}max\"",
        f"stddev_samp(sale) {w} AS \"{prefix}std\"",
        f"var_samp(sale) {w} AS \"{prefix}var\"",
        f"CASE WHEN {spread} <> 0 THEN CAST({third} AS DOUBLE) / pow(CAST({spread} AS DOUBLE), 1.5) END AS \"{prefix}skew\"",
        f"CASE WHEN {spread} <> 0 THEN CAST({fourth} AS DOUBLE) / pow(CAST({spread} AS DOUBLE), 2) - 3 END AS \"{prefix}kurt\"",
    ]


def _sql_cumulative() -> list[str]:
    return _sql_stats("ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW", "cum_")


def _sql_lags(intervals=INTERVALS) -> list[str]:
    return [f"lag(sale, {d}) OVER (PARTITION BY shop, item ORDER BY date) AS \"{d}_day_lag\"" for d in intervals]


def _sql_rolling(intervals=INTERVALS) -> list[str]:
    cols = []
    for d in intervals:
        cols += _sql_stats(f"RANGE BETWEEN INTERVAL {d} DAYS PRECEDING AND CURRENT ROW", f"{d}_day_rolling_")
    return cols


def _sql_filled(name: str, integral: bool) -> str:
    if integral:
        return f"COALESCE(\"{name}\", 1) AS \"{name}\""
    return f"CASE WHEN \"{name}\" IS NULL OR isnan(\"{name}\") THEN 1.0 ELSE \"{name}\" END AS \"{name}\""


def _integral(name: str) -> bool:
    return name.endswith("_lag") or name.split("_")[-1] in _INTEGRAL_STATS


def _dense_cte() -> str:
    from shelfcast.operators.panel import DENSE_PANEL_CTE

    return DENSE_PANEL_CTE


CUMULATIVE_STATS_SQL = f"{_dense_cte()} SELECT date, shop, item, sale, {', '.join(_sql_cumulative())} FROM dense"
LAG_FEATURES_SQL = f"{_dense_cte()} SELECT date, shop, item, sale, {', '.join(_sql_lags())} FROM dense"
ROLLING_STATS_SQL = f"{_dense_cte()} SELECT date, shop, item, sale, {', '.join(_sql_rolling())} FROM dense"
HORIZON_TARGET_SQL = (
    f"{_dense_cte()} SELECT date, shop, item, sale, lead(sale, {HORIZON}) OVER (PARTITION BY shop, item ORDER BY date) AS target FROM dense"
)
TRAIN_SCORE_SPLIT_SQL = (
    f"{_dense_cte()} SELECT date, shop, item, CASE WHEN lead(sale, {HORIZON}) OVER (PARTITION BY shop, item ORDER BY date) "
    "IS NOT NULL THEN 'train' ELSE 'score' END AS role FROM dense"
)
FEATURE_TABLE_SQL = (
    f"{_dense_cte()}, raw AS (SELECT date, shop, item, sale, {', '.join(_sql_cumulative() + _sql_lags() + _sql_rolling())} FROM dense) "
    f"SELECT date, shop, item, sale, {', '.join(_sql_filled(n, _integral(n)) for n in feature_names())} FROM raw"
)
DETREND_SERIES_SQL = (
    f"{_dense_cte()}, s AS (SELECT shop, item, COALESCE(CASE WHEN var_pop(epoch_ms(date) / 86400000.0) = 0 THEN 0 "
    "ELSE regr_slope(sale, epoch_ms(date) / 86400000.0) END, 0) AS b, avg(epoch_ms(date) / 86400000.0) AS mx, avg(sale) AS my "
    "FROM dense GROUP BY shop, item) "
    "SELECT d.date, d.shop, d.item, d.sale, s.my + s.b * (epoch_ms(d.date) / 86400000.0 - s.mx) AS trend, "
    "d.sale - (s.my + s.b * (epoch_ms(d.date) / 86400000.0 - s.mx)) AS detrended FROM dense d JOIN s USING (shop, item)"
)
FEATURE_VECTOR_SQL = (
    f"WITH ft AS ({FEATURE_TABLE_SQL}) SELECT date, shop, item, "
    f"[{', '.join(f'CAST(\"{n}\" AS DOUBLE)' for n in feature_names())}] AS features FROM ft"
)
FEATURE_NAMES_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{n}')" for i, n in enumerate(feature_names())
) + ") AS t(position, name)"


def _geometric_sql() -> str:
    parts = []
    for d in GEOMETRIC_INTERVALS:
        stats = _sql_stats(f"RANGE BETWEEN INTERVAL {d} DAYS PRECEDING AND CURRENT ROW", "rolling_")
        raw = (
            f"SELECT date, shop, item, CAST({d} AS INTEGER) AS look_back, sale, "
            f"lag(sale, {d}) OVER (PARTITION BY shop, item ORDER BY date) AS lag, {', '.join(stats)} FROM dense"
        )
        filled = ", ".join(_sql_filled(c, c == "lag" or c.split("_")[-1] in _INTEGRAL_STATS) for c in ["lag"] + [f"rolling_{s}" for s in STATS])
        parts.append(f"SELECT date, shop, item, look_back, sale, {filled} FROM ({raw})")
    return f"{_dense_cte()} " + " UNION ALL ".join(parts)


GEOMETRIC_INTERVAL_FEATURES_SQL = _geometric_sql()
FILL_WITH_TRAINING_MEAN_SQL = (
    f"{_dense_cte()}, raw AS (SELECT date, shop, item, sale, {', '.join(_sql_cumulative() + _sql_lags() + _sql_rolling())} FROM dense), "
    f"m AS (SELECT {', '.join(f'COALESCE(avg(CAST(\"{n}\" AS DOUBLE)), 0) AS \"m_{n}\"' for n in feature_names())} FROM raw) "
    f"SELECT date, shop, item, sale, {', '.join(f'COALESCE(CAST(\"{n}\" AS DOUBLE), \"m_{n}\") AS \"{n}\"' for n in feature_names())} "
    "FROM raw CROSS JOIN m"
)
