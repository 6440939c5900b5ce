"""Reading the corpus tables and storing intermediate ones."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import fresh_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One named table of a folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame under the shared work folder and read it back.

    The table cuts the lineage: later stages read files that every executor
    sees, so losing an executor costs only the tasks that it was running.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
