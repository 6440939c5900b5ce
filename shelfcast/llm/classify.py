"""Score documents for quality and toxicity with linear models learned from labels."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.linear import LinearModel, fit, indicators

TRAINING_ROWS = 3000
QUALITY_GRAMS = (3,)
TOXICITY_GRAMS = (5, 7)

# Words that mark the two finer categories inside documents labelled toxic.
CATEGORY_WORDS = {
    "insult": ("idiot", "moron", "stupid", "loser", "clown", "fool", "dumb"),
    "contempt": ("scum", "trash", "worthless", "pathetic", "disgusting", "garbage", "vermin"),
}
TOXICITY_CHAIN = (*CATEGORY_WORDS, "toxic")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` texts with a 0/1 label, drawn at random with a fixed seed.

    The sample of labels is bounded, so it is sent to every task and the texts
    are read in place. Null labels, ids and texts are left out.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label")).distinct()
    fraction = min(1.0, rows / max(1, known.count()))
    return docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(known.sample(fraction=fraction, seed=1)), "doc_id")


def _features(sample: DataFrame, sizes: tuple[int, ...], lower: bool) -> tuple[list[np.ndarray], pd.DataFrame]:
    """N-gram indicators, label and word categories of the sampled rows, in a fixed order."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column("text")]
            grams = pa.array([indicators(t, sizes, lower).tobytes() for t in texts], pa.binary())
            marks = [pa.array([bool(re.search(rf"(?i)\b({'|'.join(words)})\b", t)) for t in texts], pa.bool_()) for words in CATEGORY_WORDS.values()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.string()), batch.column("label").cast(pa.int32()), grams, *marks], ["doc_id", "label", "grams", *CATEGORY_WORDS])

    marks = "".join(f", {c} boolean" for c in CATEGORY_WORDS)
    rows = sample.mapInArrow(extract, f"doc_id string, label int, grams binary{marks}").toPandas()
    rows = rows.sort_values(["doc_id", "label", "grams"]).sample(frac=1, random_state=1)
    return [np.frombuffer(g, np.int32) for g in rows["grams"]], rows


def train_quality(docs: DataFrame, labels: DataFrame) -> LinearModel:
    """Learn ``labels.quality`` from at most about 3,000 labelled texts."""
    grams, rows = _features(labelled_sample(docs, labels, "quality"), QUALITY_GRAMS, lower=False)
    return fit(grams, np.zeros((len(rows), 0)), rows["label"].to_numpy())[0]


def train_toxicity(docs: DataFrame, labels: DataFrame) -> list[LinearModel]:
    """Learn the chain of toxicity categories from at most about 3,000 labelled texts.

    Each model sees the probabilities of the categories before it. While
    training these come from models that did not see the row, as they will when
    the chain runs on new texts.
    """
    grams, rows = _features(labelled_sample(docs, labels, "toxic"), TOXICITY_GRAMS, lower=True)
    extra, chain = np.zeros((len(rows), 0)), []
    for category in TOXICITY_CHAIN:
        target = rows["label"].to_numpy()
        if category in CATEGORY_WORDS:
            target = target * rows[category].to_numpy(int)
        model, held_out = fit(grams, extra, target)
        chain.append(model)
        extra = np.column_stack((extra, held_out))
    return chain


def _chain_scores(docs: DataFrame, chain: list[LinearModel], names: tuple[str, ...], sizes: tuple[int, ...], lower: bool) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros((batch.num_rows, len(chain)))
            for row, text in enumerate(batch.column("text")):
                grams = indicators(text.as_py(), sizes, lower)
                for k, model in enumerate(chain):
                    scores[row, k] = model.probability(grams, scores[row, :k])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, scores.T)], ["doc_id", *names])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}" + "".join(f", {n} double" for n in names))


def score_quality(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Probability that a whole text is of good quality: ``doc_id`` and ``score`` per input row.

    Null and empty texts are scored alike; other columns are ignored.
    """
    return _chain_scores(docs, [model], ("score",), QUALITY_GRAMS, lower=False)


def score_toxicity(docs: DataFrame, chain: list[LinearModel], threshold: float = 0.5) -> DataFrame:
    """Probabilities of the toxicity categories of a whole text and the decision ``is_toxic``, per input row.

    Null and empty texts are scored alike; other columns are ignored.
    """
    scored = _chain_scores(docs, chain, TOXICITY_CHAIN, TOXICITY_GRAMS, lower=True)
    return scored.withColumn("is_toxic", F.col(TOXICITY_CHAIN[-1]) >= threshold)
