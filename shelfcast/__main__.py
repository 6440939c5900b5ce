"""Command line: ``python -m shelfcast <command> ...`` or ``spark-submit shelfcast/__main__.py <command> ...``.

Commands:

* ``predict TABLE``: forecast 28 days of every series of a fact table; writes
  ``TABLE_prediction``.
* ``score PREDICTIONS ACTUALS [--last-train-date D] [--shifted]``: print the
  scorecard of a forecast table against held-out facts.
* ``report TABLE [--shop N] [--item N] [--file PATH]``: print (and optionally
  save) the weekly report of ``TABLE_prediction``; 0 is a valid shop or item.
* ``generate START DAYS --shops N --items N [--params PATH] [--seed S] TABLE``:
  write synthetic daily facts; without ``--params`` new amplitudes and phases
  are drawn, with it the saved ones continue earlier series.
"""

from __future__ import annotations

import argparse
import sys

from shelfcast.operators import evaluate, report, synth
from shelfcast.plans import evaluate as evaluate_plan
from shelfcast.plans import forecast as forecast_plan
from shelfcast.plans import generate as generate_plan
from shelfcast.plans import report as report_plan
from shelfcast.session import build_session
from shelfcast.sources.facts import read_facts, valid_facts
from shelfcast.sources.forecasts import read_forecasts, validate_forecasts
from shelfcast.sources.params import read_params


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description="Daily demand forecasting on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("predict", help="forecast every series of a fact table")
    p.add_argument("table")
    p.add_argument("--out", help="output path (default TABLE_prediction)")
    s = sub.add_parser("score", help="score forecasts against held-out facts")
    s.add_argument("predictions")
    s.add_argument("actuals")
    s.add_argument("--last-train-date", default=evaluate_plan.LAST_TRAIN_DATE)
    s.add_argument("--shifted", action="store_true", help="compare step k with the actual 28 observed dates later")
    r = sub.add_parser("report", help="weekly report of stored forecasts")
    r.add_argument("table")
    r.add_argument("--shop", type=int)
    r.add_argument("--item", type=int)
    r.add_argument("--file")
    g = sub.add_parser("generate", help="write synthetic daily facts")
    g.add_argument("start")
    g.add_argument("days", type=int)
    g.add_argument("--shops", type=int, required=True)
    g.add_argument("--items", type=int, required=True)
    g.add_argument("--params", help="saved parameter table to continue")
    g.add_argument("--seed", type=int, default=0)
    g.add_argument("table")
    return parser


def _print_lines(df, column: str, *order: str) -> None:
    # Reports are meant for a terminal; rows stream to the driver in order,
    # one partition at a time, instead of being collected at once.
    for row in df.orderBy(*order).select(column).toLocalIterator():
        print(row[0], end="" if row[0].endswith("\n") else "\n")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session("shelfcast-" + args.command)
    if args.command == "predict":
        rows = forecast_plan.train_and_forecast(spark, args.table, args.out)
        print(f"{rows.select('shop', 'item').distinct().count()} series forecast")
    elif args.command == "score":
        if args.shifted:
            accepted, _ = validate_forecasts(read_forecasts(spark, args.predictions))
            errors = evaluate.score_shifted_by_horizon(accepted, valid_facts(read_facts(spark, args.actuals)))
            lines = report.scorecard_lines(errors)
        else:
            lines = evaluate_plan.score_holdout(spark, args.predictions, args.actuals, args.last_train_date).scorecard
        _print_lines(lines, "text", "line_no")
    elif args.command == "report":
        path = forecast_plan.prediction_path(args.table)
        blocks = report_plan.forecast_report(spark, path, args.shop, args.item, args.file)
        _print_lines(blocks, "text", "shop", "item")
    elif args.command == "generate":
        if args.params:
            params = read_params(spark, args.params)
        else:
            params = synth.draw_params(synth.key_grid(spark, args.shops, args.items), args.seed)
        written = generate_plan.generate_sales_history(spark, params, args.table, args.start, args.days)
        print(f"{written.count()} fact rows written; parameters in {generate_plan.params_path_for(args.table)}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
