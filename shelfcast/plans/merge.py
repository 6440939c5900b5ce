"""Merging new daily facts into the sales history, and forecasting from the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.model import fit_predict, forecast_long
from shelfcast.operators.features import label_series
from shelfcast.operators.panel import calendar, densify_series, series_pairs
from shelfcast.plans.forecast import forecast_facts, write_forecast_array
from shelfcast.functions.rownum import ensure_checkpoint_dir
from shelfcast.schema import CELL, DATE, ITEM, KEYS, SALE, SHOP
from shelfcast.sources.events import events_to_daily_facts, read_events
from shelfcast.sources.facts import read_facts, union_facts, valid_facts, write_facts


def merge_facts(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert: every source cell, plus target cells the source does not touch.

    A source cell replaces the target's value, no target cell is deleted, and
    merging the same source twice gives the same table. The source's columns
    are kept, so tables derived from facts cell by cell merge alike.
    """
    kept = target.join(source.select(*CELL), list(CELL), "left_anti")
    return source.unionByName(kept.select(*source.columns))


def history_facts(spark: SparkSession, *paths: str) -> DataFrame:
    """Valid facts of several raw fact tables taken together."""
    return valid_facts(union_facts(*[read_facts(spark, p) for p in paths]))


def extend_history(spark: SparkSession, train_path: str, holdout_path: str, out_path: str) -> DataFrame:
    """Write the training and holdout facts together as the next training table.

    The table is recomputed from both raw tables and overwritten, so a re-run
    writes the same rows instead of appending duplicates.
    """
    write_facts(history_facts(spark, train_path, holdout_path), out_path)
    return read_facts(spark, out_path)


MONTH = "month"


def _with_month(facts: DataFrame) -> DataFrame:
    return facts.withColumn(MONTH, F.trunc(DATE, "month"))


def write_facts_by_month(facts: DataFrame, path: str) -> None:
    """Store a fact table partitioned by month (overwriting): the layout upserts rewrite.

    A month per folder keeps partitions large enough to write efficiently
    while an upsert of a few recent days rewrites only their month(s). Range
    partitioning on (month, date, shop, item) spreads a large month, and a
    large day, over several date-ordered files instead of sending it to one task.
    """
    (
        _with_month(facts)
        .repartitionByRange(MONTH, *CELL)
        .sortWithinPartitions(*CELL)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(MONTH)
        .parquet(path)
    )


def read_facts_by_month(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CELL, SALE)


def upsert_into(spark: SparkSession, table_path: str, source: DataFrame) -> None:
    """Upsert daily facts, or rows derived from them, into a month-partitioned table, in place.

    Only the month partitions the source touches are rewritten: their stored
    rows not replaced by a source cell, plus every source row. The months
    touched are few (one row per month, broadcast) and prune the stored scan.
    The merged rows are pinned with a reliable checkpoint before writing, so
    the write does not depend on the files it replaces, and dynamic partition
    overwrite leaves every other month untouched. Running it again with the
    same source rewrites the same rows.
    """
    ensure_checkpoint_dir(source)
    stored = spark.read.parquet(table_path)
    incoming = _with_month(source)
    touched = incoming.select(MONTH).distinct()
    affected = stored.join(F.broadcast(touched), MONTH, "left_semi")
    merged = _with_month(merge_facts(affected, source)).checkpoint()
    (
        merged.repartitionByRange(MONTH, *CELL)
        .sortWithinPartitions(*CELL)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .parquet(table_path)
    )


def feed_facts(spark: SparkSession, events_path: str) -> DataFrame:
    """Daily facts of a receipt feed, kept for an upsert.

    An upsert reads its source three times: for the months it touches, for the
    cells it replaces and for its rows. The daily totals are few beside the
    receipt lines, so they are pinned instead of being added up each time.
    """
    source = events_to_daily_facts(read_events(spark, events_path))
    ensure_checkpoint_dir(source)
    return source.checkpoint()


def upsert_daily_facts(spark: SparkSession, history_paths: list[str], events_path: str, table_path: str) -> DataFrame:
    """Store the history as a month-partitioned table, upsert the feed's daily totals into it.

    The history (valid facts of the given raw tables) is written to
    ``table_path``, then the receipt feed's daily facts are merged into that
    stored table in place (:func:`upsert_into`); the table is returned as
    read back.
    """
    write_facts_by_month(history_facts(spark, *history_paths), table_path)
    upsert_into(spark, table_path, feed_facts(spark, events_path))
    return read_facts_by_month(spark, table_path)


def forecast_after_merge(
    spark: SparkSession, history_paths: list[str], events_path: str, facts_out: str, forecast_out: str
) -> DataFrame:
    """Upsert the feed into the history, then forecast every series of the merged facts."""
    merged = upsert_daily_facts(spark, history_paths, events_path, facts_out)
    forecast = forecast_facts(merged)
    write_forecast_array(forecast, forecast_out)
    stored = spark.read.parquet(forecast_out)
    last = merged.agg(F.max(DATE).alias("last_date"))
    return forecast_long(stored.crossJoin(F.broadcast(last)))


def changed_series(before: DataFrame, after: DataFrame) -> DataFrame:
    """Series of ``after`` whose forecast input differs from ``before``.

    A series changes when one of its cells is added, removed or restated. If
    the calendar, the shops or the items change, every dense series gains or
    loses rows, so then every series of ``after`` counts as changed.
    """
    diff = before.select(*CELL, F.col(SALE).alias("_old")).join(after.select(*CELL, F.col(SALE).alias("_new")), list(CELL), "full_outer")
    cell_changes = diff.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(*KEYS).distinct()

    flags = []
    for col in (DATE, SHOP, ITEM):
        a = before.select(F.col(col).alias("_k")).distinct().withColumn("_a", F.lit(True))
        b = after.select(F.col(col).alias("_k")).distinct().withColumn("_b", F.lit(True))
        flags.append(a.join(b, "_k", "full_outer").where(F.col("_a").isNull() | F.col("_b").isNull()).select(F.lit(True).alias("_changed")).limit(1))
    any_domain = flags[0].unionByName(flags[1]).unionByName(flags[2]).limit(1)
    everything = series_pairs(after).crossJoin(F.broadcast(any_domain)).select(*KEYS)
    return cell_changes.unionByName(everything).distinct()


def refresh_changed_series(before: DataFrame, after: DataFrame, previous_forecast: DataFrame) -> DataFrame:
    """Forecast arrays for ``after``: recomputed for changed series, reused otherwise.

    ``previous_forecast`` holds the arrays (with ``last_date``) computed from
    ``before``. Changed series are densified over the full calendar of
    ``after`` and refitted; the others keep their stored arrays. The result
    equals a full recompute over ``after``.
    """
    ensure_checkpoint_dir(after)
    # One row per changed series; pinned so both uses below read the same set.
    changed = changed_series(before, after).checkpoint()
    panel = densify_series(after, changed, calendar(after))
    refreshed = fit_predict(panel, label=label_series()).withColumn("refreshed", F.lit(True))
    kept = previous_forecast.join(changed, list(KEYS), "left_anti").select(SHOP, ITEM, "last_date", "prediction", F.lit(False).alias("refreshed"))
    return refreshed.unionByName(kept)
