"""Series parameter tables: the state a generator keeps between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.schema import PARAMS_SCHEMA

_COLUMNS = [f.name for f in PARAMS_SCHEMA.fields]


def read_params(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PARAMS_SCHEMA).parquet(path)


def save_params(params: DataFrame, path: str) -> None:
    """Overwrite a parameter table; doubles round-trip through Parquet bit for bit."""
    params.select(*_COLUMNS).write.mode("overwrite").parquet(path)
