"""Queries over a folder of text tables; each takes (spark, folder) and covers its whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqstats.llm import (
    decontaminate, jaccard_join, language_id, language_model, lexical, main_text, pieces, quality, resample, secrets, sharding, token_files, top_k,
)
from seqstats.llm.batches import saved
from seqstats.plans.tables import table
from seqstats.sources.paths import new_scratch


def tokenizer_file(name: str) -> bytes:
    """Contents of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document is held out from learning: the checksum of its id falls into this fold."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and in which items."""
    found = decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same word 5-grams, named by their smallest id."""
    found = jaccard_join.near_duplicates(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", in_fold("doc_id", 3, 1))
    model = language_id.train(docs.filter("not held_out").select(F.col("doc_id").alias("id"), "text", "lang"))
    found = language_id.identify(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "known_share")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels of three quarters of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", in_fold("doc_id", 4, 2))
    labels = table(spark, folder, "labels").filter(~in_fold("doc_id", 4, 2)).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    weights = quality.train(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    found = quality.rate(docs.select("doc_id", "held_out", "text"), weights)
    return found.select("doc_id", "held_out", "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, with a check that they decode to its text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = pieces.encode(docs, tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "round_trip")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding among all others."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = top_k.search(vectors.filter("id % 100 = 0"), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 24 shuffled shards, with what each would do if there were one more."""
    shards = 24
    written = sharding.write_shards(table(spark, folder, "documents"), new_scratch(spark, "shards"), shards)
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return written.select(
        F.col("row.doc_id").alias("doc_id"), sharding.text_size("row.text").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", sharding.shard_of("row.doc_id", shards + 1).alias("grown_shard"),
    )


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 chance of every document under a language model learned from six sevenths of them, and under token counts alone."""
    held_out = in_fold("doc_id", 7, 2)
    docs = table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), (~held_out).alias("learned"), "text")
    learned = docs.filter("learned")
    counts = saved(language_model.token_counts(learned), "token-counts")
    model = language_model.train(learned, counts)
    found = language_model.score(docs, counts, model, counted="learned").drop("learned")
    return found.withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in token-id files of the whole table, read back from the files."""
    docs = table(spark, folder, "documents")
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    return token_files.index(token_files.write(docs, new_scratch(spark, "token-ids"), tokenizer, end_id=0))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to look like the benchmark texts, with the weights and ranks behind the choice."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = resample.resample(docs, table(spark, folder, "benchmark"), percent=10, seed=2024)
    return found.select("row.doc_id", "n_features", "weight", "score", "rank", "n_words")


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by their words."""
    found = lexical.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=50)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with how many of their values look live and how many are copied examples.

    A document's source is its repository; the part before the first slash names the owner.
    """
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    found = secrets.scan(docs, F.col("source"), F.substring_index("source", "/", 1)).select("columns.doc_id", "finds")
    counts = [F.size(F.filter("finds", lambda f: f["kind"] == k)).cast("long").alias(f"n_{name}") for k, name in enumerate(secrets.KINDS[:3])]
    base = F.filter("finds", lambda f: f["kind"] != secrets.KINDS.index("loose"))
    live = F.size(F.filter("finds", lambda f: f["live"])).cast("long")
    return found.select(
        "doc_id", *counts, F.sha2(secrets.listed(base), 256).alias("base_sha256"), secrets.listed(F.col("finds")).alias("spans"),
        live.alias("n_live"), (F.size("finds") - live).alias("n_examples"),
    )
