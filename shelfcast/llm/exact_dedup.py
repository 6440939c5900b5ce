"""Exact deduplication of documents by content-defined chunk recipes.

Each text is cut into chunks where its own content says so, every distinct
chunk gets one short identifier, and a document becomes the ordered list of its
chunks' identifiers: its recipe. Documents are equal when their recipes are.
Only digests and identifiers are shuffled, never texts, so a long document
costs the network a few dozen bytes per chunk.

All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.tables import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# A chunk ends at the first clause end after 256 characters, or at 4,096.
CHUNK = r"(?s).{256,4096}?[.,;:!?] |.{1,4096}"


def normalised(text: F.Column) -> F.Column:
    """The text that is compared: runs of white space become one space, null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def chunk_digests(docs: DataFrame) -> DataFrame:
    """Per row: ``row`` (a key of this table), ``doc_id``, ``text_sha256`` and the chunks' ``digests`` in order."""
    return (
        docs.select("doc_id", normalised(F.col("text")).alias("text"))
        .select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)).alias("chunks"))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "text_sha256",
            F.transform("chunks", lambda c: F.unhex(F.sha2(c, 256))).alias("digests"),
        )
    )


def recipes(digests: DataFrame) -> DataFrame:
    """Turn each row's digests into its recipe, the list of chunk identifiers in order.

    A chunk identifier stands for one SHA-256 digest, so two chunks share it
    only when they are the same text. An empty text has an empty recipe.
    """
    chunk_ids = stored(
        digests.select(F.explode("digests").alias("digest")).distinct().select("digest", F.monotonically_increasing_id().alias("chunk_id")),
        "chunk-ids",
    )
    return (
        digests.select("row", "doc_id", "text_sha256", F.posexplode_outer("digests").alias("pos", "digest"))
        .join(chunk_ids, "digest", "left")
        .groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.first("text_sha256").alias("text_sha256"),
            F.sort_array(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "chunk_id")))).alias("placed"),
        )
        .select("row", "doc_id", "text_sha256", F.col("placed.chunk_id").alias("recipe"))
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose normalised texts are equal and choose the one that stays.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``keep_id`` (smallest ``doc_id`` of the equal
    texts), ``group_size``, ``kept`` and ``text_sha256`` (of the normalised
    text). Null texts count as empty, and empty texts are equal. Of rows that
    repeat a ``doc_id`` within a group one is kept; a null ``doc_id`` is kept
    only when its group has no other. An empty table gives an empty result.
    """
    listed = stored(recipes(stored(chunk_digests(docs), "digests")), "recipes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    groups = listed.groupBy("recipe").agg(first.alias("first"), F.count("*").alias("group_size"))
    return listed.join(groups, "recipe").select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row of each group of equal texts, with all their columns.

    Whole documents are shuffled once: rows that repeat both the id and the text
    meet the same kept row, and are reduced to one where the join has put them.
    """

    def named(doc_id: F.Column) -> F.Column:
        return F.coalesce(doc_id.cast("string"), F.lit("")).alias("name")

    kept = exact_duplicates(docs).where("kept").select(named(F.col("doc_id")), F.col("text_sha256").alias("sha256")).distinct()
    texts = docs.select(F.struct("*").alias("doc"), named(F.col("doc_id")), F.sha2(normalised(F.col("text")), 256).alias("sha256"))
    return texts.join(kept, ["name", "sha256"], "left_semi").groupBy("name", "sha256").agg(F.first("doc").alias("doc")).select("doc.*")
