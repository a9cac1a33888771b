"""The operators as jobs over the tables of one folder: functions of (spark, folder)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpistar.llm import archives, filter_audit, line_dedup, near_documents, nearest, packing, page_text, quality, tokens, url_rules, vectors
from kpistar.session import output_dir


def vocabulary(spark: SparkSession, name: str) -> tokens.VocabularyFile:
    """The vocabulary file of that name in the folder that TOKENIZER_DIR names."""
    return tokens.VocabularyFile(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    judged = quality.judge(spark.read.parquet(f"{folder}/documents.parquet"))
    return judged.select("doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines",
                         "quality.n_repeat_words", "quality.base_failed", "quality.kept", "lang", "source")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_documents.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=3, similarity_percent=85)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document with digests of its ids and of what they decode to."""
    file = vocabulary(spark, "byte_bpe_multi_50k.tiktoken")
    coded = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", tokens.encode(file, F.col("text")).alias("ids"))
    coded = coded.withColumn("decoded", tokens.decode(file, F.col("ids")))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary(spark, "byte_bpe_50k.json"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, read them back and digest what was read."""
    index = archives.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), output_dir(spark, "archives", uuid.uuid4().hex))
    return archives.digest_records(archives.read_records(index))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors linked by a cosine of 0.93 or more within their label, and their groups."""
    return vectors.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), similarity=0.93)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = page_text.extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


#: Which sites' pages may be used, by host and path prefix.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by the rules given and by those mined
    from the quality labels of pages, which share their ids with the documents."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    labelled = pages.join(labels, F.col("page_id") == F.col("doc_id")).where("quality is not null").select(
        "url", F.when(F.col("quality") == 0, "block").otherwise("allow").alias("verdict"))
    judged = url_rules.judge_urls(pages, spark.createDataFrame(URL_RULES, "rule string, verdict string"), labelled)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier line matches."""
    cleaned = line_dedup.remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "text", "n_removed")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in every order, per source."""
    counters = filter_audit.count_failures(spark, f"{folder}/documents.parquet", spark.read.parquet(f"{folder}/labels.parquet"),
                                           output_dir(spark, "filter_audit", uuid.uuid4().hex))
    return filter_audit.compare_orders(counters)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest.nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
