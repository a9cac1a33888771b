"""Prepares a corpus for training: documents in, packed token sequences out.

Each stage reads what the one before it kept, as a table written in the shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpistar.llm import jobs, line_dedup, near_documents, packing, quality
from kpistar.session import output_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: A line of five words or more.
_FULL_LINE = r"(?<![^\x09-\x0D ])(?:[^\x09-\x0D ]++[\x09\x0B-\x0D ]++){4}[^\x09-\x0D ]"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.judge(docs).where("quality.kept").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that match an earlier one.

    A document is a copy and goes if it loses most of its text and no line of five
    words is left.  Texts made of short lines, or written without spaces, stay if
    most of them is new.
    """
    cleaned = line_dedup.remove_repeated_lines(docs.withColumn("n_chars", F.char_length("text").cast("long")))
    left = F.char_length(F.regexp_replace("text", r"[\x09-\x0D ]+", ""))
    cleaned = cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(_FULL_LINE) | (2 * left >= F.col("n_chars")))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = near_documents.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack(docs, jobs.vocabulary(spark, "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    folder = output_dir(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
