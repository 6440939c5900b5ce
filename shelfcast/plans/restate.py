"""Corrections to closed days: correct the stored history and the features that depend on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.rownum import ensure_checkpoint_dir
from shelfcast.operators.features import feature_table
from shelfcast.operators.panel import calendar, densify_series, series_partitions
from shelfcast.plans.merge import MONTH, merge_facts, read_facts_by_month, upsert_into
from shelfcast.schema import CELL, DATE, ITEM, KEYS, SALE, SHOP
from shelfcast.sources.facts import read_facts, split_valid


def split_corrections(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a load of corrections into one new value per cell and rejected rows.

    Rejected are rows with a null, named in ``reason``, and all rows of a cell
    that is given several values (``contradicting``), as none can be trusted.
    """
    valid, incomplete = split_valid(raw)
    cells = valid.groupBy(*CELL).agg(F.min(SALE).alias(SALE), F.max(SALE).alias("_most"))
    agreed = F.col(SALE) == F.col("_most")
    contradicting = valid.join(cells.where(~agreed).select(*CELL), list(CELL), "left_semi").withColumn("reason", F.lit("contradicting"))
    return cells.where(agreed).select(*CELL, SALE), incomplete.unionByName(contradicting)


def changed_from(before: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per series of the dense panel that the corrections change, the first date that changes.

    ``before`` holds one fact per cell. A series changes where a cell gets
    another value than the panel had (0 where there was no fact). A date
    without any fact before adds a row to every series, and a new shop or item
    adds whole series.
    """
    old = before.select(*CELL, F.col(SALE).alias("_old"))
    cells = corrections.join(old, list(CELL), "left").where(F.col(SALE) != F.coalesce("_old", F.lit(0))).select(*KEYS, DATE)

    def domain(column: str) -> DataFrame:
        both = before.select(column, F.lit(False).alias("_new")).unionByName(corrections.select(column, F.lit(True).alias("_new")))
        return both.groupBy(column).agg(F.min("_new").alias(f"_new_{column}"))

    dates = domain(DATE).agg(F.min(F.when(F.col("_new_date"), F.col(DATE))).alias("_added"), F.min(DATE).alias("_first"))
    pairs = domain(SHOP).crossJoin(domain(ITEM)).crossJoin(F.broadcast(dates))
    since = F.when(F.col("_new_shop") | F.col("_new_item"), F.col("_first")).otherwise(F.col("_added"))
    whole = pairs.select(*KEYS, since.alias(DATE)).where(F.col(DATE).isNotNull())
    return cells.unionByName(whole).groupBy(*KEYS).agg(F.min(DATE).alias("changed_from"))


def restated_features(before: DataFrame, corrections: DataFrame) -> DataFrame:
    """Feature rows that differ once the corrections are merged into the history.

    A feature looks only backwards, so a series' rows before its first changed
    date stay as they are; only series with a change are densified. Put into the
    old feature table, the rows give the full table of the corrected history.
    """
    ensure_checkpoint_dir(before)
    changed = changed_from(before, corrections).checkpoint()
    after = merge_facts(before, corrections)
    rows = feature_table(densify_series(after, changed, calendar(after)))
    return rows.join(changed, list(KEYS)).where(F.col(DATE) >= F.col("changed_from")).select(*rows.columns)


def write_features_by_month(features: DataFrame, path: str) -> None:
    """Store a feature table in the layout that corrections update: a folder per month."""
    rows = features.withColumn(MONTH, F.trunc(DATE, "month"))
    # Hashing needs no sample of the rows, which would derive all features twice.
    rows.repartition(series_partitions(features), MONTH, SHOP).write.mode("overwrite").partitionBy(MONTH).parquet(path)


def apply_corrections(spark: SparkSession, corrections_path: str, facts_path: str, features_path: str, changes_path: str, quarantine_path: str) -> DataFrame:
    """Correct a stored history and its stored feature table; returns the feature rows that changed.

    Both tables are partitioned by month and only touched months are rewritten.
    The history is written last: a run that stops on the way finds the old
    history again and repeats the same changes.
    """
    corrections, rejected = split_corrections(read_facts(spark, corrections_path))
    rejected.write.mode("overwrite").parquet(quarantine_path)
    restated_features(read_facts_by_month(spark, facts_path), corrections).write.mode("overwrite").parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    upsert_into(spark, features_path, changes)
    upsert_into(spark, facts_path, corrections)
    return changes
