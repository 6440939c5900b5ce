"""Jobs over a folder of named tables.

Each function takes a session and a folder holding the tables by name
(``daily_sales.parquet``, ``holdout_sales.parquet``, ``series_params.parquet``,
``forecasts.parquet``, ``sale_events.parquet``, ``restated_sales.parquet``,
``lineitem.parquet``) and
returns the job's result as a DataFrame. Jobs that store tables write them
under the session's work folder (``spark.checkpoint.dir``) and return what
they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import baselines, evaluate, features, model, panel, profile, report, stock, synth
from shelfcast.plans import backtest as backtest_plan
from shelfcast.plans import catalog, intervals
from shelfcast.plans import evaluate as evaluate_plan
from shelfcast.plans import forecast as forecast_plan
from shelfcast.plans import generate as generate_plan
from shelfcast.plans import merge as merge_plan
from shelfcast.plans import methods as methods_plan
from shelfcast.plans import report as report_plan
from shelfcast.plans import restate
from shelfcast.schema import HORIZON, INTERVALS
from shelfcast.functions.rownum import ensure_checkpoint_dir
from shelfcast.session import fresh_path
from shelfcast.sources import events as events_src
from shelfcast.sources import facts as facts_src
from shelfcast.sources import forecasts as forecasts_src
from shelfcast.sources import lineitem as lineitem_src
from shelfcast.sources import params as params_src
from shelfcast.streaming import receipts

LAST_TRAIN_DATE = "2023-09-27"
HOLDOUT_START = "2023-09-28"
HOLDOUT_DAYS = 56
HISTORY_START = "2021-01-01"
HISTORY_DAYS = 1000
PARAM_SEED = 20210101
LOOKUP_SHOP = 10001


def table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _train(spark: SparkSession, d: str) -> DataFrame:
    return facts_src.valid_facts(facts_src.read_facts(spark, table(d, "daily_sales")))


def _holdout(spark: SparkSession, d: str) -> DataFrame:
    return facts_src.valid_facts(facts_src.read_facts(spark, table(d, "holdout_sales")))


def _panel(spark: SparkSession, d: str) -> DataFrame:
    return panel.densify(_train(spark, d))


def _forecasts(spark: SparkSession, d: str) -> DataFrame:
    return forecasts_src.read_forecasts(spark, table(d, "forecasts"))


def _accepted(spark: SparkSession, d: str) -> DataFrame:
    return forecasts_src.validate_forecasts(_forecasts(spark, d))[0]


def _pairs(spark: SparkSession, d: str) -> DataFrame:
    return evaluate.forecast_actual_pairs(_accepted(spark, d), _holdout(spark, d), LAST_TRAIN_DATE)


def _events(spark: SparkSession, d: str) -> DataFrame:
    return events_src.read_events(spark, table(d, "sale_events"))


def _params(spark: SparkSession, d: str) -> DataFrame:
    return params_src.read_params(spark, table(d, "series_params"))


def _lineitem_panel(spark: SparkSession, d: str) -> DataFrame:
    return lineitem_src.lineitem_panel(lineitem_src.read_lineitem(spark, table(d, "lineitem")))


# Fact ingest and panel building


def ingest_daily_sales(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_path(spark, "ingest_daily_sales")
    return facts_src.ingest_facts(spark, table(d, "daily_sales"), out + "/facts", out + "/quarantine")


def densify(spark: SparkSession, d: str) -> DataFrame:
    return _panel(spark, d)


def densify_contiguous(spark: SparkSession, d: str) -> DataFrame:
    return panel.densify(_train(spark, d), panel.CONTIGUOUS)


def densify_observed_pairs(spark: SparkSession, d: str) -> DataFrame:
    return panel.densify(_train(spark, d), pairs=panel.OBSERVED)


def panel_grid(spark: SparkSession, d: str) -> DataFrame:
    return panel.panel_grid(_train(spark, d))


def panel_gaps(spark: SparkSession, d: str) -> DataFrame:
    return panel.panel_gaps(_train(spark, d))


def distinct_domains(spark: SparkSession, d: str) -> DataFrame:
    return panel.distinct_domains(_train(spark, d))


def sparsify(spark: SparkSession, d: str) -> DataFrame:
    return panel.sparsify(_panel(spark, d))


def sort_panel(spark: SparkSession, d: str) -> DataFrame:
    return panel.sort_panel(_panel(spark, d))


def calendar_gaps(spark: SparkSession, d: str) -> DataFrame:
    return panel.calendar_gaps(_train(spark, d))


def calendar_spine(spark: SparkSession, d: str) -> DataFrame:
    return synth.facts_spine(_train(spark, d))


def zero_runs(spark: SparkSession, d: str) -> DataFrame:
    return panel.zero_runs(panel.densify(_train(spark, d), pairs=panel.OBSERVED))


def estimate_lost_sales(spark: SparkSession, d: str) -> DataFrame:
    return stock.lost_sales(panel.densify(_train(spark, d), pairs=panel.OBSERVED))


# Features and labels


def cumulative_stats(spark: SparkSession, d: str) -> DataFrame:
    return features.cumulative_stats(_panel(spark, d))


def lag_features(spark: SparkSession, d: str) -> DataFrame:
    return features.lag_features(_panel(spark, d))


def rolling_stats(spark: SparkSession, d: str) -> DataFrame:
    return features.rolling_stats(_panel(spark, d))


def horizon_target(spark: SparkSession, d: str) -> DataFrame:
    return features.horizon_target(_panel(spark, d))


def feature_table(spark: SparkSession, d: str) -> DataFrame:
    return features.feature_table(_panel(spark, d))


def feature_names(spark: SparkSession, d: str) -> DataFrame:
    return features.feature_name_table(features.feature_table(_panel(spark, d)))


def feature_vector(spark: SparkSession, d: str) -> DataFrame:
    return features.feature_vector(features.feature_table(_panel(spark, d)))


def train_score_split(spark: SparkSession, d: str) -> DataFrame:
    return features.train_score_split(features.horizon_target(_panel(spark, d)))


def geometric_interval_features(spark: SparkSession, d: str) -> DataFrame:
    return features.geometric_interval_features(_panel(spark, d))


def fill_with_training_mean(spark: SparkSession, d: str) -> DataFrame:
    return features.fill_with_training_mean(_panel(spark, d))


def detrend_series(spark: SparkSession, d: str) -> DataFrame:
    return features.detrend(_panel(spark, d))


# Forecasting


def train_and_forecast(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_path(spark, "train_and_forecast")
    return forecast_plan.train_and_forecast(spark, table(d, "daily_sales"), out + "/daily_sales_prediction", out + "/quarantine")


def forecast_array(spark: SparkSession, d: str) -> DataFrame:
    return forecast_plan.forecast_facts(_train(spark, d)).select("shop", "item", "prediction")


def forecast_one_feature(spark: SparkSession, d: str) -> DataFrame:
    return model.forecast_long(forecast_plan.forecast_facts(_train(spark, d), features=["cum_mean"]))


def fit_coefficients(spark: SparkSession, d: str) -> DataFrame:
    return model.fit_coefficients(_panel(spark, d), label=features.label_series())


def forecast_observed_pairs(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_path(spark, "forecast_observed_pairs")
    return forecast_plan.train_and_forecast(spark, table(d, "daily_sales"), out + "/daily_sales_prediction", pairs=panel.OBSERVED)


def lineitem_daily_panel(spark: SparkSession, d: str) -> DataFrame:
    return _lineitem_panel(spark, d)


def lineitem_rolling_target(spark: SparkSession, d: str) -> DataFrame:
    dense = panel.densify(_lineitem_panel(spark, d))
    return dense.select(
        "date", "shop", "item", "sale", features.rolling_columns((10,))[0], features.target_column(HORIZON)
    ).select("date", "shop", "item", "sale", "10_day_rolling_sum", "target")


def lineitem_forecast(spark: SparkSession, d: str) -> DataFrame:
    return model.forecast_long(forecast_plan.forecast_facts(_lineitem_panel(spark, d)))


def forecast_detrended(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_path(spark, "forecast_detrended")
    return methods_plan.forecast_detrended(spark, table(d, "daily_sales"), out + "/daily_sales_prediction", out + "/quarantine")


def forecast_best_method(spark: SparkSession, d: str) -> DataFrame:
    return methods_plan.forecast_best_method(spark, table(d, "daily_sales"), fresh_path(spark, "forecast_best_method"))


def forecast_intervals(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_path(spark, "forecast_intervals")
    rows = forecast_plan.train_and_forecast(spark, table(d, "daily_sales"), out + "/daily_sales_prediction")
    facts = facts_src.distinct_valid_rows(facts_src.read_facts(spark, table(d, "daily_sales")))
    intervals.with_intervals(rows, backtest_plan.backtest_pairs(facts)).write.mode("overwrite").parquet(out + "/ranges")
    return spark.read.parquet(out + "/ranges")


def forecast_catalog_table(spark: SparkSession, d: str) -> DataFrame:
    return catalog.forecast_catalog_table(spark, table(d, "daily_sales"), folder=fresh_path(spark, "forecast_catalog_table"))


def naive_mean_forecast(spark: SparkSession, d: str) -> DataFrame:
    return baselines.naive_mean_forecast(_train(spark, d))


def seasonal_naive_forecast(spark: SparkSession, d: str) -> DataFrame:
    return baselines.seasonal_naive_forecast(_train(spark, d))


def backtest_rolling_origin(spark: SparkSession, d: str) -> DataFrame:
    return backtest_plan.backtest(_train(spark, d))


# Scoring and reports


def validate_forecasts(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_path(spark, "validate_forecasts")
    accepted, rejected = forecasts_src.validate_forecasts(_forecasts(spark, d))
    rejected.write.mode("overwrite").parquet(out + "/quarantine")
    return accepted


def holdout_actuals(spark: SparkSession, d: str) -> DataFrame:
    return evaluate.holdout_actuals(_accepted(spark, d), _holdout(spark, d), LAST_TRAIN_DATE)


def forecast_actual_pairs(spark: SparkSession, d: str) -> DataFrame:
    return _pairs(spark, d)


def series_errors(spark: SparkSession, d: str) -> DataFrame:
    return evaluate.series_errors(_pairs(spark, d))


def score_holdout(spark: SparkSession, d: str) -> DataFrame:
    return evaluate_plan.score_holdout(spark, table(d, "forecasts"), table(d, "holdout_sales"), LAST_TRAIN_DATE).errors


def score_holdout_shifted_by_horizon(spark: SparkSession, d: str) -> DataFrame:
    return evaluate.score_shifted_by_horizon(_accepted(spark, d), _holdout(spark, d))


def macro_errors(spark: SparkSession, d: str) -> DataFrame:
    return evaluate.macro_errors(evaluate.series_errors(_pairs(spark, d)))


def scorecard_report(spark: SparkSession, d: str) -> DataFrame:
    return evaluate_plan.score_holdout(spark, table(d, "forecasts"), table(d, "holdout_sales"), LAST_TRAIN_DATE).scorecard


def error_by_step(spark: SparkSession, d: str) -> DataFrame:
    return evaluate.error_by_step(_pairs(spark, d))


def forecast_bias(spark: SparkSession, d: str) -> DataFrame:
    return evaluate.forecast_bias(_pairs(spark, d))


def worst_series_top_k(spark: SparkSession, d: str) -> DataFrame:
    return evaluate.worst_series(evaluate.series_errors(_pairs(spark, d)), 20)


def weekly_forecast_vs_actual(spark: SparkSession, d: str) -> DataFrame:
    accepted = _accepted(spark, d)
    actuals = evaluate.holdout_actuals(accepted, _holdout(spark, d), LAST_TRAIN_DATE)
    return evaluate.weekly_forecast_vs_actual(report.weekly_rollup(accepted), actuals)


def forecast_coverage(spark: SparkSession, d: str) -> DataFrame:
    forecasts = _forecasts(spark, d)
    accepted, _ = forecasts_src.validate_forecasts(forecasts)
    return evaluate.forecast_coverage(_train(spark, d), forecasts, accepted)


def cold_start_series(spark: SparkSession, d: str) -> DataFrame:
    return evaluate.cold_start_series(_train(spark, d), _holdout(spark, d))


def naive_baseline_scores(spark: SparkSession, d: str) -> DataFrame:
    holdout = _holdout(spark, d)
    methods = {
        "mean": baselines.naive_mean_forecast(_train(spark, d)),
        "seasonal": baselines.seasonal_naive_forecast(_train(spark, d)),
    }
    scored = None
    for name, rows in methods.items():
        overall = evaluate.macro_errors(evaluate.score_forecast_rows(rows, holdout)).select(F.lit(name).alias("method"), "*")
        scored = overall if scored is None else scored.unionByName(overall)
    return scored


def score_trained_forecasts(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_path(spark, "score_trained_forecasts")
    errors, means = methods_plan.score_methods(spark, table(d, "daily_sales"), table(d, "holdout_sales"), out)
    means.write.mode("overwrite").parquet(out + "/means")
    return errors


def forecast_lookup(spark: SparkSession, d: str) -> DataFrame:
    return forecasts_src.lookup(_forecasts(spark, d), shop=LOOKUP_SHOP)


def weekly_rollup(spark: SparkSession, d: str) -> DataFrame:
    return report.weekly_rollup(_accepted(spark, d))


def forecast_report(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_path(spark, "forecast_report")
    return report_plan.forecast_report(spark, table(d, "forecasts"), text_path=out + "/report")


def shop_week_forecast_rollup(spark: SparkSession, d: str) -> DataFrame:
    return report.shop_week_rollup(report.weekly_rollup(_accepted(spark, d)))


def top_items_by_forecast(spark: SparkSession, d: str) -> DataFrame:
    return report.top_items(_accepted(spark, d), 5)


# Synthetic panels


def draw_series_params(spark: SparkSession, d: str) -> DataFrame:
    return synth.draw_params(panel.series_pairs(_train(spark, d)), PARAM_SEED)


def synthetic_panel(spark: SparkSession, d: str) -> DataFrame:
    return synth.expand_params(_params(spark, d), HOLDOUT_START, HOLDOUT_DAYS, keep_zeros=True)


def synthetic_continuation(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_path(spark, "synthetic_continuation")
    generate_plan.generate_sales_history(spark, _params(spark, d), out + "/history", HISTORY_START, HISTORY_DAYS)
    return generate_plan.continue_sales_history(spark, out + "/history", out + "/continuation", HOLDOUT_START, HOLDOUT_DAYS)


def save_series_params(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_path(spark, "save_series_params")
    params_src.save_params(_params(spark, d), out)
    return params_src.read_params(spark, out)


def generate_sales_history(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_path(spark, "generate_sales_history")
    return generate_plan.generate_sales_history(spark, _params(spark, d), out + "/sales", HISTORY_START, HISTORY_DAYS)


# Profiles and quality


def series_profile(spark: SparkSession, d: str) -> DataFrame:
    return profile.series_profile(_train(spark, d))


def fact_quality_report(spark: SparkSession, d: str) -> DataFrame:
    tables = {name: facts_src.read_facts(spark, table(d, name)) for name in ("daily_sales", "holdout_sales")}
    return profile.fact_quality_report(tables)


def duplicate_cells(spark: SparkSession, d: str) -> DataFrame:
    return profile.duplicate_cells(facts_src.read_facts(spark, table(d, "daily_sales")))


def approx_sale_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return profile.sale_quantiles(_train(spark, d))


def write_partitioned_facts(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_path(spark, "write_partitioned_facts")
    facts_src.write_facts_by_shop(_train(spark, d), out)
    return facts_src.read_facts_by_shop(spark, out)


# The receipt feed


def events_to_daily_facts(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_path(spark, "events_to_daily_facts")
    facts_src.write_facts(events_src.events_to_daily_facts(_events(spark, d)), out)
    return facts_src.read_facts(spark, out)


def dedupe_sale_events(spark: SparkSession, d: str) -> DataFrame:
    return events_src.dedupe_events(_events(spark, d))


def quarantine_late_events(spark: SparkSession, d: str) -> DataFrame:
    return events_src.quarantine_reasons(_events(spark, d))


def event_local_day_totals(spark: SparkSession, d: str) -> DataFrame:
    return events_src.local_day_totals(_events(spark, d))


def estimate_open_days(spark: SparkSession, d: str) -> DataFrame:
    return events_src.estimate_open_days(_events(spark, d))


def approx_top_items(spark: SparkSession, d: str) -> DataFrame:
    return events_src.top_selling_items(_events(spark, d))


def approx_distinct_series(spark: SparkSession, d: str) -> DataFrame:
    return events_src.approx_series_per_day(_events(spark, d))


def upsert_daily_facts(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_path(spark, "upsert_daily_facts")
    return merge_plan.upsert_daily_facts(spark, [table(d, "daily_sales"), table(d, "holdout_sales")], table(d, "sale_events"), out)


def extend_history(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_path(spark, "extend_history")
    return merge_plan.extend_history(spark, table(d, "daily_sales"), table(d, "holdout_sales"), out)


def forecast_after_merge(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_path(spark, "forecast_after_merge")
    history = [table(d, "daily_sales"), table(d, "holdout_sales")]
    return merge_plan.forecast_after_merge(spark, history, table(d, "sale_events"), out + "/facts", out + "/facts_prediction")


def refresh_changed_series(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_path(spark, "refresh_changed_series")
    history = merge_plan.history_facts(spark, table(d, "daily_sales"), table(d, "holdout_sales"))
    merge_plan.write_facts_by_month(history, out + "/facts")
    # The upsert below rewrites months of this table in place; pin the old rows.
    ensure_checkpoint_dir(history)
    before = merge_plan.read_facts_by_month(spark, out + "/facts").checkpoint()
    forecast_plan.forecast_facts(before).write.mode("overwrite").parquet(out + "/previous")
    merge_plan.upsert_into(spark, out + "/facts", merge_plan.feed_facts(spark, table(d, "sale_events")))
    after = merge_plan.read_facts_by_month(spark, out + "/facts")
    refreshed = merge_plan.refresh_changed_series(before, after, spark.read.parquet(out + "/previous"))
    return model.forecast_long(refreshed, "refreshed")


def refresh_restated_features(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_path(spark, "refresh_restated_features")
    merge_plan.write_facts_by_month(merge_plan.history_facts(spark, table(d, "daily_sales"), table(d, "holdout_sales")), out + "/facts")
    history = merge_plan.read_facts_by_month(spark, out + "/facts")
    restate.write_features_by_month(features.feature_table(panel.densify(history)), out + "/features")
    return restate.apply_corrections(spark, table(d, "restated_sales"), out + "/facts", out + "/features", out + "/changes", out + "/quarantine")


# Streams over the receipt feed (run to the end of the available input)


def stream_daily_facts(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_path(spark, "stream_daily_facts")
    receipts.run_daily_facts(spark, receipts.exact_glob(table(d, "sale_events")), out + "/facts", out + "/late", out + "/checkpoint")
    return receipts.current_facts(spark.read.parquet(out + "/facts"))


def stream_quarantine_late_events(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_path(spark, "stream_quarantine_late_events")
    receipts.run_late_quarantine(spark, receipts.exact_glob(table(d, "sale_events")), out + "/late", out + "/checkpoint")
    return receipts.quarantined_lines(spark, out + "/late")


def stream_late_event_counts(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_path(spark, "stream_late_event_counts")
    receipts.run_late_counts(spark, receipts.exact_glob(table(d, "sale_events")), out + "/counts", out + "/checkpoint")
    return receipts.latest_counts(spark.read.parquet(out + "/counts"))


def stream_rolling_week_totals(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_path(spark, "stream_rolling_week_totals")
    receipts.run_rolling_week(spark, receipts.exact_glob(table(d, "sale_events")), out + "/totals", out + "/checkpoint")
    return receipts.current_totals(spark.read.parquet(out + "/totals"))
