"""A corpus pipeline: quality filter, repeated lines, near duplicates, benchmark leaks, token ids.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` has the columns of the
``documents`` table and ``sf_dir`` is the folder of tables, and works on every row it gets.  All but the
last return documents again.  Rows with null or empty texts pass through each stage like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staykit.llm import bpe, decontaminate, lines, quality, simhash
from staykit.llm.queries import rank_file
from staykit.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out the documents that the quality model rejects."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, model).where(F.col("score") >= quality.GOOD).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines that at least five documents share out of all but one of them."""
    kept = lines.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, which tells rows apart by id and text, also where ids are null or repeated."""
    return docs.withColumn("row_key", F.concat_ws(".", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text"))))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, also among repeated rows and rows without ``doc_id``."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"), shingle_words=3, radius=2)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row_key")).distinct()
    nth = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return keyed.join(copies, "row_key", "left_anti").withColumn("nth_copy", nth).where("nth_copy = 1").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out the documents that hold a benchmark item, but not others with the same ``doc_id``."""
    keyed = _keyed(docs)
    leaks = decontaminate.find_benchmark_items(keyed.select(F.col("row_key").alias("doc_id"), "text"),
                                               spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaking = leaks.select(F.col("doc_id").alias("row_key")).distinct()
    return keyed.join(leaking, "row_key", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    return bpe.encode_texts(docs, rank_file())


STAGES = [
    ("quality", keep_good_quality),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
