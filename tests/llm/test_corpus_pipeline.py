"""The whole pipeline on a small corpus and on odd rows."""

from __future__ import annotations

import os

import corpus_pipeline
from shelfcast.llm.tables import stored


def test_pipeline(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert 0.5 * docs.count() < found.count() < docs.count() and found.where("NOT lossless").count() == 0
    # Made-up rows: nulls in every column, an empty text, repeated rows.
    odd = spark.createDataFrame([(None,) * 5, (1, "", "en", "s", 0), *[(2, "the cat sat on the mat", None, None, 1)] * 2], docs.schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        odd = stored(stage(spark, odd, folder), "odd")
        assert odd.columns == docs.columns
    assert [r["doc_id"] for r in odd.collect()] == [2]
