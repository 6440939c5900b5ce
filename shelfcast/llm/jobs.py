"""Corpus jobs over a folder of named tables.

Each function takes a session and a folder holding ``documents``, ``labels``,
``pages`` and ``benchmark`` as Parquet tables, and returns its result for every
row. Vocabulary files are looked up in the folder ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    alignment,
    classify,
    decontaminate,
    exact_dedup,
    language,
    near_dedup,
    packing,
    page_text,
    personal_data,
    segmentation,
    token_count,
)
from shelfcast.llm.tables import read_table, tokenizer_file

BYTE_PIECES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
WORD_PIECES = "word_bpe_49k.json"
TOKEN_LIMIT = 2048


def _share(parts: int, part: int) -> F.Column:
    """Whether a document belongs to one of several equal shares, told by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(True))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal documents and the one that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def language_model(spark: SparkSession, tables_dir: str) -> language.LanguageModel:
    """A language model learned from three quarters of the labelled documents."""
    return language.train_language_model(read_table(spark, tables_dir, "documents").where(~_share(4, 2)), tokenizer_file(PIECES))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out from training."""
    found = language.identify_language(read_table(spark, tables_dir, "documents"), language_model(spark, tables_dir))
    return found.select("doc_id", _share(4, 2).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    model = classify.train_quality(docs.where(~_share(5, 0)), read_table(spark, tables_dir, "labels"))
    scored = classify.score_quality(docs, model)
    return scored.select("doc_id", _share(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity categories of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return classify.score_toxicity(docs, classify.train_toxicity(docs, read_table(spark, tables_dir, "labels")))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, as counts, a digest and spans."""
    return personal_data.personal_data_digest(personal_data.find_personal_data(read_table(spark, tables_dir, "documents")))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document and whether it exceeds a model's context."""
    counted = token_count.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file(WORD_PIECES), words_apart=True)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that are linked by similarity."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontaminate.find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a reproducible sampled segmentation."""
    return segmentation.sample_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file(PIECES))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_PIECES))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    return alignment.align_tokenizers(read_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_PIECES), tokenizer_file(PIECES))
