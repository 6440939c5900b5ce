"""Corrections to closed days, against features derived anew from the whole corrected history."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfcast.operators.features import feature_table
from shelfcast.operators.panel import densify
from shelfcast.plans.merge import merge_facts, read_facts_by_month, write_facts_by_month
from shelfcast.plans.restate import apply_corrections, write_features_by_month
from shelfcast.schema import CELL, FACT_SCHEMA, SALE
from shelfcast.session import fresh_path


def day(n):
    return dt.date(2021, 1, 25) + dt.timedelta(days=n)


# Made-up facts: two shops and two items; nobody sells on day 5.
HISTORY = [(day(n), shop, item, 1 + (n * shop * item) % 7) for n in range(12) if n != 5 for shop in (1, 2) for item in (1, 2) if (n + shop) % 3]

# Made-up corrections, and the series they change with the first changed day.
CASES = {
    "none": ([], {}),
    "confirmed": ([HISTORY[3], (day(1), 2, 1, 0)], {}),
    "other value, twice": ([(day(8), 1, 2, 50), (day(8), 1, 2, 50), (day(10), 1, 2, 0)], {(1, 2): day(8)}),
    "rejected": ([(day(8), 1, 2, 50), (day(8), 1, 2, 51), (day(8), None, 2, 5), (day(8), 1, 1, None)], {}),
    "new date, even without sales": ([(day(5), 1, 1, 0)], {(s, i): day(5) for s in (1, 2) for i in (1, 2)}),
    "new shop": ([(day(7), 3, 1, 4)], {(3, 1): day(0), (3, 2): day(0)}),
    "new item before all dates": ([(day(-2), 1, 3, 4)], {(s, i): day(-2) for s in (1, 2) for i in (1, 2, 3)}),
}


@pytest.mark.parametrize("case", CASES)
def test_corrected_tables_equal_a_full_recompute(spark, case):
    corrections, expected = CASES[case]
    out = fresh_path(spark, "restated")
    write_facts_by_month(spark.createDataFrame(HISTORY, FACT_SCHEMA), out + "/facts")
    write_features_by_month(feature_table(densify(read_facts_by_month(spark, out + "/facts"))), out + "/features")
    spark.createDataFrame(corrections, FACT_SCHEMA).write.parquet(out + "/corrections")
    changes = apply_corrections(spark, out + "/corrections", out + "/facts", out + "/features", out + "/changes", out + "/rejected").toPandas()
    assert changes.groupby(["shop", "item"])["date"].min().to_dict() == expected

    agreed = {} if case == "rejected" else {r[:3]: r for r in corrections}
    whole = merge_facts(spark.createDataFrame(HISTORY, FACT_SCHEMA), spark.createDataFrame(list(agreed.values()), FACT_SCHEMA))
    facts = read_facts_by_month(spark, out + "/facts")
    assert sorted(facts.collect()) == sorted(whole.select(*CELL, SALE).collect())
    full = feature_table(densify(whole)).toPandas().sort_values(list(CELL)).reset_index(drop=True)
    stored = spark.read.parquet(out + "/features").select(*full.columns).toPandas().sort_values(list(CELL)).reset_index(drop=True)
    assert stored.equals(full)
    assert spark.read.parquet(out + "/rejected").count() == (4 if case == "rejected" else 0)

    again = apply_corrections(spark, out + "/corrections", out + "/facts", out + "/features", out + "/again", out + "/rejected")
    assert again.count() == 0
