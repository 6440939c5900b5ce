"""The forecast between named catalog tables, open to SQL by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans.forecast import forecast_facts
from shelfcast.sources.facts import read_facts, valid_facts


def _save(rows: DataFrame, table: str, folder: str | None) -> None:
    writer = rows.write.mode("overwrite").format("parquet")
    (writer.option("path", f"{folder}/{table.split('.')[-1]}") if folder else writer).saveAsTable(table)


def forecast_catalog_table(spark: SparkSession, facts_path: str, table: str = "daily_sales", folder: str | None = None) -> DataFrame:
    """Save the valid facts as catalog table ``table``, forecast it, and save the forecasts as ``<table>_prediction``.

    A name without a database means the current one, also where a temporary
    view has the same name. Both tables replace earlier ones. Their files lie
    under ``folder``, by default in the warehouse. Returns the forecast table:
    one row per series with its predictions in step order.
    """
    name = table if "." in table else f"{spark.catalog.currentDatabase()}.{table}"
    _save(valid_facts(read_facts(spark, facts_path)), name, folder)
    forecast = forecast_facts(spark.table(name)).select("shop", "item", "prediction")
    _save(forecast, f"{name}_prediction", folder)
    return spark.table(f"{name}_prediction")
