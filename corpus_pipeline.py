"""Prepare a document table for language-model training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with the columns of ``docs``; the last returns their piece ids.  ``folder``
holds the tables that stages consult (labels, benchmark).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqstats.llm import decontaminate, jaccard_join, language_id, pieces, quality
from seqstats.llm.batches import saved
from seqstats.llm.queries import in_fold, tokenizer_file
from seqstats.plans.tables import table


def _packed(docs: DataFrame) -> DataFrame:
    """(row, text): all other columns in one, so that no operator's column can clash with them."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text")


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*["text" if c == "text" else F.col(f"row.`{c}`") for c in columns])


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier accepts; it learns from the labels table."""
    labels = table(spark, folder, "labels").filter(~in_fold("doc_id", 4, 2)).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    weights = quality.train(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    rated = quality.rate(_packed(docs), weights)
    return _unpacked(rated.filter(F.col("score") >= quality.GOOD), docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents written in one of the languages that the table has labels of."""
    labelled = docs.select(F.col("doc_id").alias("id"), "text", "lang")
    model = language_id.train(labelled)
    found = language_id.identify(_packed(docs), model).filter(F.col("lang_pred") != language_id.UNDETERMINED)
    kept = found.join(F.broadcast(language_id.least_shares(labelled, model)), "lang_pred").filter("known_share >= least")
    return _unpacked(kept, docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row, of the document with the smallest id, of each group of near duplicates; ids may repeat or be missing."""
    keyed = _packed(docs).withColumn("key", F.struct("row.doc_id", F.xxhash64("text").alias("text_key")))
    found = jaccard_join.near_duplicates(keyed, "key")
    others = found.filter("id <> component").select(F.col("id").alias("key")).distinct()
    return _unpacked(keyed.join(others, "key", "left_anti").dropDuplicates(["key"]), docs.columns)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which too much lies in benchmark passages."""
    found = decontaminate.contamination(docs, table(spark, folder, "benchmark"))
    dropped = found.filter(decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words")))
    keys = dropped.select(F.struct("doc_id", "text_key").alias("key")).distinct()
    keyed = _packed(docs).withColumn("key", F.struct("row.doc_id", F.xxhash64("text").alias("text_key")))
    return _unpacked(keyed.join(keys, "key", "left_anti"), docs.columns)


def piece_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every remaining document: (doc_id, pieces)."""
    return pieces.encode(docs.select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model")).select("doc_id", "pieces")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", no_benchmark_text),
    ("pieces", piece_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again by the next stage."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
