"""The generator job: expand saved series parameters into a fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.synth import expand_params
from shelfcast.sources.facts import read_facts, write_facts
from shelfcast.sources.params import read_params, save_params

DEFAULT_START = "2021-01-01"
DEFAULT_DAYS = 1000


def params_path_for(facts_path: str) -> str:
    """Where a generated table keeps its parameters: ``<table>_params`` beside it."""
    return facts_path.rstrip("/") + "_params"


def generate_sales_history(
    spark: SparkSession,
    params: DataFrame,
    out_path: str,
    start: str = DEFAULT_START,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Write the positive daily sales of ``params`` over the date range, and the params.

    The parameters are saved beside the facts so that a later run can continue
    the same series from where this one stopped.
    """
    save_params(params, params_path_for(out_path))
    saved = read_params(spark, params_path_for(out_path))
    write_facts(expand_params(saved, start, days), out_path)
    return read_facts(spark, out_path)


def continue_sales_history(spark: SparkSession, previous_path: str, out_path: str, start: str, days: int) -> DataFrame:
    """Generate the days after an earlier run from the parameters it saved."""
    params = read_params(spark, params_path_for(previous_path))
    return generate_sales_history(spark, params, out_path, start, days)
