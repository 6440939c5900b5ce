"""Streams survive a stop and restart; generators obey their range laws."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shelfcast.operators import synth
from shelfcast.schema import EVENT_SCHEMA, PARAMS_SCHEMA

UTC = dt.timezone.utc


def _t(day, hour, minute=0):
    return dt.datetime(2023, 11, day, hour, minute, tzinfo=UTC)


def made_up_feed():
    # Made-up till lines for the test: a redelivered copy, a line that arrives
    # three days late, an unscanned item and a return.
    lines = [
        (1, 10001, 5, 2, _t(20, 14), _t(20, 14, 1), "America/New_York", "T1"),
        (2, 10001, 5, 1, _t(20, 15), _t(20, 15, 1), "America/New_York", "T1"),
        (3, 1000, 7, 3, _t(20, 23, 30), _t(20, 23, 31), "Europe/London", "WEB"),
        (4, 10001, 6, 4, _t(21, 3), _t(21, 3, 5), "America/New_York", "t 1"),
        (2, 10001, 5, 1, _t(20, 15), _t(20, 15, 1), "America/New_York", "T1"),
        (5, 10001, None, 1, _t(21, 14), _t(21, 14, 1), "America/New_York", None),
        (6, 10001, 5, -1, _t(22, 14), _t(22, 14, 2), "America/New_York", "T1"),
        (7, 10001, 6, 9, _t(20, 16), _t(24, 16), "America/New_York", "T1"),
        (8, 1000, 7, 1, _t(25, 10), _t(25, 10, 1), "Europe/London", "WEB"),
        (9, 1000, 7, 1, _t(28, 10), _t(28, 10, 1), "Europe/London", "WEB"),
        (10, 1000, 7, 2, dt.datetime(2023, 12, 3, 10, tzinfo=UTC), dt.datetime(2023, 12, 3, 11, tzinfo=UTC), "Europe/London", "WEB"),
    ]
    return lines


def write_chunks(spark, rows, folder, size):
    ordered = sorted(rows, key=lambda r: r[5])
    for n, start in enumerate(range(0, len(ordered), size)):
        chunk = spark.createDataFrame(ordered[start : start + size], EVENT_SCHEMA)
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part-{n:03d}"))


def test_partitioned_writers_overwrite_whole_tables(spark):
    from shelfcast.plans.merge import read_facts_by_month, write_facts_by_month
    from shelfcast.schema import FACT_SCHEMA
    from shelfcast.sources.facts import read_facts_by_shop, write_facts_by_shop

    before = [(dt.date(2023, month, 1), shop, 5, 1) for month in (1, 2) for shop in (1, 2)]
    mode = "spark.sql.sources.partitionOverwriteMode"
    spark.conf.set(mode, "dynamic")
    try:
        for write, read in ((write_facts_by_shop, read_facts_by_shop), (write_facts_by_month, read_facts_by_month)):
            path = os.path.join(tempfile.mkdtemp(prefix="facts-"), "table")
            write(spark.createDataFrame(before, FACT_SCHEMA), path)
            write(spark.createDataFrame(before[:1], FACT_SCHEMA), path)
            assert [tuple(r) for r in read(spark, path).collect()] == before[:1]
    finally:
        spark.conf.unset(mode)


def test_panel_is_sorted_by_date(spark):
    from shelfcast.operators.panel import sort_panel
    from shelfcast.schema import FACT_SCHEMA

    rows = [(dt.date(2023, 1, 1 + i * 7 % 20), i % 3, i, 0) for i in range(60)]
    assert [tuple(r) for r in sort_panel(spark.createDataFrame(rows, FACT_SCHEMA)).collect()] == sorted(rows)


def test_generated_ranges_join_seamlessly(spark):
    params = spark.createDataFrame([(1, 2, 12.5, 3.0), (1, 3, 0.1, 30.0), (2, 2, 7.0, 11.0)], PARAMS_SCHEMA)
    whole = synth.expand_params(params, "2021-01-01", 30)
    head = synth.expand_params(params, "2021-01-01", 10)
    tail = synth.expand_params(params, "2021-01-11", 20)
    assert sorted(whole.collect()) == sorted(head.unionByName(tail).collect())
    assert whole.where("shop = 1 AND item = 3").count() == 0
    dense = synth.expand_params(params, "2021-01-01", 30, keep_zeros=True)
    assert dense.count() == 90


def test_seeded_draws_are_reproducible(spark):
    keys = spark.range(0, 2000).select((F.col("id") % 40).alias("shop"), F.col("id").alias("item"))
    a = synth.draw_params(keys, 11)
    b = synth.draw_params(keys.repartition(7).orderBy(F.rand(1)), 11)
    c = synth.draw_params(keys, 12)
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(a.collect()) != sorted(c.collect())
    stats = a.agg(F.avg("amp"), F.avg("phase"), F.min("amp"), F.max("phase")).first()
    assert 9 < stats[0] < 11 and 19 < stats[1] < 21 and stats[2] > 0 and stats[3] < 40
