"""shelfcast: forecasting many daily sales series at once on Spark.

The library is a set of lazy ``DataFrame -> DataFrame`` operators over a
*panel* of daily facts in long form, one row per ``(date, shop, item)``:

* ``sources``    read, validate and write fact, event, forecast and parameter tables
* ``operators``  densify panels, derive window features, fit per-series models,
                 score forecasts, render reports, generate synthetic panels
* ``functions``  small column expressions shared by the operators
* ``plans``      whole jobs (forecast, evaluate, report, generate, backtest, merge)
* ``streaming``  Structured Streaming jobs over the receipt feed
"""

from shelfcast.schema import FACT_SCHEMA, EVENT_SCHEMA, FORECAST_SCHEMA, PARAMS_SCHEMA

__all__ = ["FACT_SCHEMA", "EVENT_SCHEMA", "FORECAST_SCHEMA", "PARAMS_SCHEMA"]
