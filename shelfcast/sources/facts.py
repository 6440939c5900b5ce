"""Daily fact tables: read with a declared schema, validate, write.

A fact table holds ``date DATE, shop BIGINT, item BIGINT, sale INT``; a missing
``(date, shop, item)`` cell means no sale. Raw loads are dirty: null columns,
re-sent rows and restated cells. The *valid facts* of a table are one row per
cell that has a complete row, with ``sale`` the sum over its distinct complete
rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.schema import CELL, DATE, FACT_SCHEMA, ITEM, SALE, SHOP

_FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """Scan a fact table with the declared schema (no inference)."""
    return spark.read.schema(FACT_SCHEMA).parquet(path)


def null_reason() -> F.Column:
    """Name of the first null fact column of a row, null for a complete row."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in _FACT_COLUMNS])


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw fact rows into complete rows and rejected rows.

    The rejected rows keep their columns and gain ``reason``, the name of the
    first null column.
    """
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in _FACT_COLUMNS])
    valid = raw.where(complete).select(*_FACT_COLUMNS)
    rejected = raw.where(~complete).select(*_FACT_COLUMNS, null_reason().alias("reason"))
    return valid, rejected


def distinct_valid_rows(raw: DataFrame) -> DataFrame:
    """Complete rows with exact repeats removed (a hash aggregate, combined map-side).

    Summing these rows per cell gives the valid facts; consumers that sum per
    cell anyway (densifying) take them directly and skip one aggregation.
    """
    valid, _ = split_valid(raw)
    return valid.dropDuplicates()


def valid_facts(raw: DataFrame) -> DataFrame:
    """One row per cell with a complete row; ``sale`` sums its distinct rows.

    Exact re-sent rows count once, restated values of a cell add up, and zeros,
    negatives and outliers are kept. Rows of one cell can only differ in
    ``sale``, so its distinct rows are its set of sale values. Collecting that
    set is a single aggregation that combines map-side, so re-sent copies of a
    hot cell collapse before the one shuffle (``sum(DISTINCT ...)`` would plan
    two shuffles).
    """
    valid, _ = split_valid(raw)
    distinct_sum = F.aggregate(F.collect_set(SALE), F.lit(0).cast("long"), lambda acc, x: acc + x)
    return valid.groupBy(SHOP, ITEM, DATE).agg(distinct_sum.cast("int").alias(SALE)).select(*CELL, SALE)


def union_facts(*raws: DataFrame) -> DataFrame:
    """Several raw fact tables taken as one load (for the valid-fact rules)."""
    return reduce(lambda a, b: a.unionByName(b), [r.select(*_FACT_COLUMNS) for r in raws])


def ingest_facts(spark: SparkSession, path: str, out_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Read a raw fact table and return its valid facts.

    With ``out_path`` the valid facts are written there as Parquet (overwriting);
    with ``quarantine_path`` the rejected rows and their reason are written too.
    """
    raw = read_facts(spark, path)
    _, rejected = split_valid(raw)
    facts = valid_facts(raw)
    if quarantine_path:
        rejected.write.mode("overwrite").parquet(quarantine_path)
    if out_path:
        write_facts(facts, out_path)
        return read_facts(spark, out_path)
    return facts


def write_facts(facts: DataFrame, path: str) -> None:
    """Overwrite a fact table at ``path``."""
    facts.select(*_FACT_COLUMNS).write.mode("overwrite").parquet(path)


def write_facts_by_shop(facts: DataFrame, path: str) -> None:
    """Overwrite a fact table partitioned by shop, each partition clustered by date.

    Shops change rarely, so a folder per shop lets readers of one shop prune
    every other file; sorting within a partition by date keeps Parquet min/max
    statistics tight for date filters. Range partitioning on (shop, date) splits
    a large shop into several date-ordered files instead of one huge task.
    """
    (
        facts.select(*_FACT_COLUMNS)
        .repartitionByRange(SHOP, DATE, ITEM)
        .sortWithinPartitions(SHOP, DATE, ITEM)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(SHOP)
        .parquet(path)
    )


def read_facts_by_shop(spark: SparkSession, path: str, shop: int | None = None) -> DataFrame:
    """Read a shop-partitioned fact table; a given shop prunes other folders."""
    df = spark.read.schema(FACT_SCHEMA).parquet(path)
    if shop is not None:
        df = df.where(F.col(SHOP) == F.lit(shop))
    return df.select(*_FACT_COLUMNS)


def valid_facts_sql(table_name: str) -> str:
    """SQL for the valid facts of a raw fact table (for cross-checking)."""
    return (
        "SELECT date, shop, item, CAST(SUM(sale) AS INTEGER) AS sale FROM ("
        f"SELECT DISTINCT date, shop, item, sale FROM {table_name} "
        "WHERE date IS NOT NULL AND shop IS NOT NULL AND item IS NOT NULL AND sale IS NOT NULL"
        ") GROUP BY date, shop, item"
    )


# Valid facts of the training and holdout tables.
INGEST_DAILY_SALES_SQL = valid_facts_sql("daily_sales")
VALID_HOLDOUT_SQL = valid_facts_sql("holdout_sales")
EXTEND_HISTORY_SQL = (
    "SELECT date, shop, item, CAST(SUM(sale) AS INTEGER) AS sale FROM ("
    "SELECT DISTINCT date, shop, item, sale FROM (SELECT * FROM daily_sales UNION ALL SELECT * FROM holdout_sales) "
    "WHERE date IS NOT NULL AND shop IS NOT NULL AND item IS NOT NULL AND sale IS NOT NULL"
    ") GROUP BY date, shop, item"
)
