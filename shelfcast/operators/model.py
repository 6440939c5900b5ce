"""One least-squares model per series, fitted where the series lives.

A dense panel is hash-partitioned by ``(shop, item)``, which is exactly what a
grouped map needs, so the fit adds no shuffle. Each group is one series: at
most one row per calendar date, so a group's size is bounded by the calendar,
not by the size of the data.

The fits take either a labelled feature table or, with ``label``, a plain
panel. ``label`` is a function from :mod:`~shelfcast.operators.features` that
derives a series' features and target from its sales inside the group. The
forecasts are the same, but only the sales cross into Python instead of 36
wide columns. With ``days``, the calendar as ascending day numbers, the panel
may be sparse (see :func:`~shelfcast.operators.panel.series_facts`): the group
puts its facts on the calendar, summing those of one day, with 0 elsewhere.

The fit (per series, on rows whose target is known):

1. centre each feature and the target on the training rows, divide each
   feature by its standard deviation there (1 for a constant feature);
2. take the minimum-norm least-squares solution, counting singular values
   below ``1e-10`` of the largest as zero (the features are linearly
   dependent by construction, e.g. a two-day sum is min + max);
3. apply it to the series' last ``horizon`` rows, whose targets are unknown.

A series that never changes, such as a pair that never sold, leaves nothing to
explain: its coefficients are 0 and its forecast is its value. Forecasts from
sparse panels state this without deriving features.

Forecasts are direct: the k-th of the last ``horizon`` rows predicts the date
``T + k``, where ``T`` is the last calendar date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.schema import DATE, HORIZON, INTERVALS, ITEM, KEYS, SALE, SHOP
from shelfcast.operators.features import NOISE, detrended_name, feature_names

RCOND = 1e-10
# Detrended values carry rounding noise, so more singular values count as zero.
DETRENDED_RCOND = 1e-7

# Result columns of the fits: Spark type and Arrow type.
_RESULT_TYPES = {
    "method": ("STRING", pa.string()),
    "last_day": ("INT", pa.int32()),
    "cutoff_day": ("INT", pa.int32()),
    "n_train": ("BIGINT", pa.int64()),
    "rank": ("INT", pa.int32()),
    "intercept": ("DOUBLE", pa.float64()),
    "coefficients": ("ARRAY<DOUBLE>", pa.list_(pa.float64())),
    "prediction": ("ARRAY<DOUBLE>", pa.list_(pa.float64())),
}


def _series_fitter(horizon: int, rcond: float = RCOND, noise: float = 0.0):
    """Build the fit of one series; self-contained so executors can unpickle it.

    Features that spread by no more than ``noise`` count as constant. A series
    without training rows gives None.
    """

    def fit(x: np.ndarray, target: np.ndarray) -> dict | None:
        if len(x) <= horizon:
            return None
        train = ~np.isnan(target)
        # One feature per row, as the features are derived, so that each lies in one piece of memory.
        known, y = x.T[:, train], target[train]
        mu = known.mean(axis=1)
        constant = known.max(axis=1) == known.min(axis=1)
        known -= mu[:, None]
        scale = np.sqrt(np.einsum("ij,ij->i", known, known) / len(y))
        constant |= scale <= noise
        known[constant] = 0.0
        scale[constant] = 1.0
        known /= scale[:, None]
        y_mean = float(y.mean())
        beta, _, rank, _ = np.linalg.lstsq(known.T, y - y_mean, rcond=rcond)
        coefficients = np.where(constant, 0.0, beta / scale)
        scored = np.where(constant, 0.0, x[-horizon:] - mu)
        return {
            "n_train": len(y),
            "rank": int(rank),
            "intercept": y_mean - float(np.dot(coefficients, mu)),
            "coefficients": coefficients,
            "prediction": (scored / scale) @ beta + y_mean,
        }

    return fit


def _fit_groups(rows: DataFrame, keys: list[str], fit: Callable, results: list[str], label: Callable | None, columns: Callable | None = None, days: np.ndarray | None = None, unchanging: Callable | None = None) -> DataFrame:
    """Run ``fit(rows, day, *model_input)`` on every group of ``keys``; it returns the group's result rows as dicts.

    The model input is what ``label`` derives from the group's sales, or else
    what ``columns`` reads from its feature columns. With ``days``, a group whose
    sale is the same on all of them goes to ``unchanging(rows, day, sale)``, if given.
    """
    types = {name: _RESULT_TYPES[name][1] for name in results}

    def group(table: pa.Table) -> pa.Table:
        if days is None:
            table = table.sort_by("_day")
            day = table["_day"].to_numpy()
            found = fit(table, day, *(label(day, table["sale"].to_numpy().astype("float64")) if label else columns(table)))
        else:
            day = days
            sale = np.bincount(np.searchsorted(day, table["_day"].to_numpy()), table["sale"].to_numpy(), len(day))
            if unchanging and (sale == sale[0]).all():
                found = unchanging(table, day, sale[0])
            else:
                found = fit(table, day, *label(day, sale))
        key = table.select(keys).take(pa.array([0] * len(found), pa.int64()))
        return pa.table([*key.columns, *(pa.array([f[n] for f in found], t) for n, t in types.items())], [*keys, *results])

    schema = [f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys] + [f"{n} {_RESULT_TYPES[n][0]}" for n in results]
    return rows.groupBy(*keys).applyInArrow(group, ", ".join(schema))


def _sales(panel: DataFrame, *more: str) -> DataFrame:
    return panel.select(*more, *KEYS, F.unix_date(DATE).alias("_day"), SALE)


def _model_input(labelled: DataFrame, names: list[str], *more: str) -> DataFrame:
    # Only the columns the fit reads cross into Python.
    return labelled.select(*more, *KEYS, F.unix_date(DATE).alias("_day"), *[F.col(f"`{n}`").cast("double").alias(n) for n in names])


def _columns(names: list[str], *more: str):
    """Build the function that reads a series' features and further columns from its rows."""

    def read(table: pa.Table) -> tuple[np.ndarray, ...]:
        return np.column_stack([table[n].to_numpy() for n in names]), *(table[n].to_numpy() for n in more)

    return read


def _fit(labelled: DataFrame, features: list[str] | None, horizon: int, extra_keys: tuple[str, ...], label: Callable | None, results: list[str], days: np.ndarray | None = None, unchanging: Callable | None = None) -> DataFrame:
    names = list(features or feature_names(INTERVALS))
    solve = _series_fitter(horizon)

    def fit(table: pa.Table, day: np.ndarray, x: np.ndarray, target: np.ndarray) -> list[dict]:
        found = solve(x, target)
        return [found | {"last_day": day[-1]}] if found else []

    rows = _sales(labelled, *extra_keys) if label else _model_input(labelled, [*names, "target"], *extra_keys)
    return _fit_groups(rows, [*extra_keys, *KEYS], fit, results, label, _columns(names, "target"), days, unchanging)


def fit_predict(
    labelled: DataFrame,
    features: list[str] | None = None,
    horizon: int = HORIZON,
    extra_keys: tuple[str, ...] = (),
    label: Callable | None = None,
    days: np.ndarray | None = None,
) -> DataFrame:
    """Forecast array per series: ``shop, item, last_date, prediction`` (``horizon`` doubles).

    Series with ``horizon`` rows or fewer have no training row and get no
    forecast. ``extra_keys`` split series further; they lead the output columns.
    With ``label`` (see :func:`~shelfcast.operators.features.label_series`) the
    table is a plain panel, and ``label`` chooses the features; with ``days`` too,
    it may be sparse.
    """

    def unchanging(table: pa.Table, day: np.ndarray, sale: float) -> list[dict]:
        return [{"last_day": day[-1], "prediction": np.full(horizon, sale)}] if len(day) > horizon else []

    fitted = _fit(labelled, features, horizon, extra_keys, label, ["last_day", "prediction"], days, unchanging)
    return fitted.select(*extra_keys, *KEYS, F.date_from_unix_date("last_day").alias("last_date"), "prediction")


def _detrended_fitter(horizon: int):
    """Build the function that fits a detrended series and adds its line, carried on past the last date, to the forecast."""
    solve = _series_fitter(horizon, DETRENDED_RCOND, NOISE)

    def fit(day: np.ndarray, x: np.ndarray, target: np.ndarray, trend: np.ndarray) -> list[dict]:
        found = solve(x, target)
        if not found:
            return []
        slope = (trend[-1] - trend[0]) / (day[-1] - day[0])
        line = trend[-1] + slope * np.arange(1, horizon + 1)
        return [{"last_day": day[-1], "prediction": found["prediction"] + line}]

    return fit


def fit_predict_detrended(labelled: DataFrame, intervals=INTERVALS, horizon: int = HORIZON, label: Callable | None = None, days: np.ndarray | None = None) -> DataFrame:
    """Forecast arrays like :func:`fit_predict`, from what a series is without its trend line.

    ``labelled`` comes from :func:`~shelfcast.operators.features.with_detrended_features`,
    or is a plain panel with :func:`~shelfcast.operators.features.label_detrended_series`
    as ``label``. The fit tolerates the rounding noise of real-valued series.
    """
    names = [detrended_name(n) for n in feature_names(intervals)]
    more = (detrended_name("target"), "trend")
    solve = _detrended_fitter(horizon)
    rows = _sales(labelled) if label else _model_input(labelled, [*names, *more])
    fitted = _fit_groups(rows, list(KEYS), lambda table, *series: solve(*series), ["last_day", "prediction"], label, _columns(names, *more), days)
    return fitted.select(*KEYS, F.date_from_unix_date("last_day").alias("last_date"), "prediction")


def fit_predict_both(panel: DataFrame, label: Callable, label_detrended: Callable, horizon: int = HORIZON, days: np.ndarray | None = None) -> DataFrame:
    """Forecast arrays of the model and of its detrended form, one row per ``method`` and series, from one group per series."""
    solve, solve_detrended = _series_fitter(horizon), _detrended_fitter(horizon)

    def label_both(day: np.ndarray, sale: np.ndarray) -> tuple:
        return label(day, sale), label_detrended(day, sale)

    def fit(table: pa.Table, day: np.ndarray, plain: tuple, detrended: tuple) -> list[dict]:
        found = solve(*plain)
        if not found:
            return []
        return [
            {"method": "model", "last_day": day[-1], "prediction": found["prediction"]},
            *({"method": "detrended"} | f for f in solve_detrended(day, *detrended)),
        ]

    fitted = _fit_groups(_sales(panel), list(KEYS), fit, ["method", "last_day", "prediction"], label_both, days=days)
    return fitted.select("method", *KEYS, F.date_from_unix_date("last_day").alias("last_date"), "prediction")


def fit_predict_at_cutoffs(panel: DataFrame, cutoffs: list[dt.date], label: Callable, horizon: int = HORIZON, days: np.ndarray | None = None) -> DataFrame:
    """Forecast arrays as :func:`fit_predict` would give them from the rows up to each cut-off.

    ``panel`` has ``_first``, the date from which a series belongs to the panel;
    ``label`` derives the full panel's features and target. A series' rows stay in one
    group. Its training rows at one cut-off are those of the cut-off before and
    some more, so the triangular factor of a QR decomposition takes in just the
    new rows. With a column of ones in front, the factor's remaining part is that
    of the centred features, from which the standardised fit follows.
    Returns ``cutoff, shop, item, prediction``.
    """
    ends = sorted((c - dt.date(1970, 1, 1)).days for c in cutoffs)
    rcond = RCOND

    def trained(table: pa.Table, day: np.ndarray) -> list[tuple[int, int]]:
        """The cut-offs that forecast a series, each with the number of its rows seen by then."""
        first = np.nanmax(table["_first"].to_numpy())
        seen = np.searchsorted(day, ends, "right").tolist()
        return [(cutoff, n) for cutoff, n in zip(ends, seen, strict=True) if cutoff >= first and n > horizon]

    def unchanging(table: pa.Table, day: np.ndarray, sale: float) -> list[dict]:
        return [{"cutoff_day": cutoff, "prediction": np.full(horizon, sale)} for cutoff, _ in trained(table, day)]

    def fit(table: pa.Table, day: np.ndarray, x: np.ndarray, y: np.ndarray) -> list[dict]:
        found, width = [], x.shape[1]
        # One column of the model per row: ones, the features about their middle, and the target.
        model = np.vstack((np.ones(len(x)), x.T, y))
        model[1:-1] -= model[1:-1, : max(1, len(x) - horizon)].mean(axis=1)[:, None]
        factor, done, constant = np.empty((width + 2, 0)), 0, np.full(width, True)
        for cutoff, seen in trained(table, day):
            n = seen - horizon
            constant &= (model[1:-1, done:n] == model[1:-1, :1]).all(axis=1)
            factor, done = np.linalg.qr(np.hstack((factor, model[:, done:n])).T, mode="r").T, n
            mean, rest = factor[1:, 0] / factor[0, 0], factor[1:, 1 : width + 1]
            scale = np.sqrt((factor[1:-1, 1:] ** 2).sum(axis=1) / n)
            scale[constant] = 1.0
            scaled = np.where(constant[:, None], 0.0, rest[:-1] / scale[:, None])
            beta = np.linalg.lstsq(scaled.T, rest[-1], rcond=rcond)[0]
            scored = np.where(constant[:, None], 0.0, (model[1:-1, n:seen] - mean[:-1, None]) / scale[:, None])
            found.append({"cutoff_day": cutoff, "prediction": beta @ scored + mean[-1]})
        return found

    rows = _sales(panel.withColumn("_first", F.unix_date("_first")), "_first")
    fitted = _fit_groups(rows, list(KEYS), fit, ["cutoff_day", "prediction"], label, days=days, unchanging=unchanging)
    return fitted.select(F.date_from_unix_date("cutoff_day").alias("cutoff"), *KEYS, "prediction")


def fit_coefficients(labelled: DataFrame, features: list[str] | None = None, horizon: int = HORIZON, label: Callable | None = None) -> DataFrame:
    """Per series: training rows, numerical rank, intercept and feature coefficients.

    Coefficients are in the units of the original features (the
    standardisation folded back in); constant features get 0. ``label`` is that
    of :func:`fit_predict`.
    """
    return _fit(labelled, features, horizon, (), label, ["n_train", "rank", "intercept", "coefficients"])


def forecast_long(forecast_array: DataFrame, *extra: str) -> DataFrame:
    """Array forecasts as rows ``shop, item, step, forecast_date, prediction`` (+ ``extra``)."""
    exploded = forecast_array.select(SHOP, ITEM, "last_date", *extra, F.posexplode("prediction").alias("_pos", "prediction"))
    step = (F.col("_pos") + 1).cast("int")
    return exploded.select(
        SHOP, ITEM, step.alias("step"), F.date_add("last_date", step).alias("forecast_date"), "prediction", *extra
    )


def forecast_array(forecast_rows: DataFrame) -> DataFrame:
    """Long forecast rows back to one array per series, ordered by step."""
    ordered = F.array_sort(F.collect_list(F.struct("step", "prediction")))
    return forecast_rows.groupBy(SHOP, ITEM).agg(F.transform(ordered, lambda e: e["prediction"]).alias("prediction"))


# SQL of the one-feature forecast (filled running mean as the only regressor):
# ordinary least squares per series on its training rows, the mean target when
# the regressor is constant there; step k predicts from the k-th of the last 28 rows.
def _one_feature_sql() -> str:
    from shelfcast.operators.panel import DENSE_PANEL_CTE

    return (
        f"{DENSE_PANEL_CTE}, f AS (SELECT shop, item, date, avg(sale) OVER (PARTITION BY shop, item ORDER BY date "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS x, "
        f"lead(sale, {HORIZON}) OVER (PARTITION BY shop, item ORDER BY date) AS y FROM dense), "
        "fit AS (SELECT shop, item, CASE WHEN var_pop(x) FILTER (WHERE y IS NOT NULL) = 0 THEN 0 ELSE regr_slope(y, x) END AS b, "
        "avg(x) FILTER (WHERE y IS NOT NULL) AS mx, avg(y) AS my, count(*) AS n FROM f GROUP BY shop, item), "
        "sc AS (SELECT shop, item, x, row_number() OVER (PARTITION BY shop, item ORDER BY date) AS step FROM f WHERE y IS NULL) "
        "SELECT sc.shop, sc.item, CAST(sc.step AS INTEGER) AS step, (SELECT max(date) FROM dense) + CAST(sc.step AS INTEGER) AS forecast_date, "
        f"fit.my + fit.b * (sc.x - fit.mx) AS prediction FROM sc JOIN fit ON fit.shop = sc.shop AND fit.item = sc.item WHERE fit.n > {HORIZON}"
    )


FORECAST_ONE_FEATURE_SQL = _one_feature_sql()
