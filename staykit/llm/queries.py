"""The corpus operators applied to a folder of tables, each to its whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.llm import (
    bpe, chat, decontaminate, filter_audit, html, lines, neighbours, quality, sharding, simhash)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards keyed by ``doc_id``, and with a 17th added."""
    return sharding.shard_documents(_table(spark, folder, "documents"), shards=16)


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and digest of each document without lines that five documents share."""
    kept = lines.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats plain-text turns and digests what reads back from the transcripts."""
    read = chat.read_conversations(
        chat.format_conversations(turns.withColumn("content", chat.text_parts(F.col("text")))))
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), _sha256(said).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), _sha256(F.col("loss_text")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine of every fiftieth vector, among all others."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, radius=2)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the edits between them."""
    return decontaminate.find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    return bpe.encode_texts(_table(spark, folder, "documents"), rank_file(), with_ids=False)


def rank_file(folder: str | None = None) -> bytes:
    """The multilingual rank file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.fit_quality(docs, _table(spark, folder, "labels").where(~held_out))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= quality.GOOD).cast("int").alias("predicted"))


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html.extract_main_text(_table(spark, folder, "pages"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from the documents of each language, in every order."""
    return filter_audit.audit_filter_orders(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
