"""Prepares the ``documents`` table for language-model training.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage
before it kept, and returns a DataFrame, which is written as Parquet and read
again for the next one. ``sf_dir`` holds the other tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.llm import jaccard, lines, mixing, pieces, quality
from backroom.session import job_dir


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are neither poor nor toxic."""
    return quality.drop_rejected(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them hold."""
    left = lines.drop_repeated_lines(docs, lines.LineIndex.build(docs, min_docs=10))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is alike."""
    return jaccard.keep_one_of_each(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, those of scarce languages several times."""
    return mixing.mix_documents(docs, mixing.known_domains(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and SentencePiece ids."""
    return pieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", reject_poor),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix to target weights", mix_languages),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Takes the ``documents`` in ``sf_dir`` through all stages."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), job_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
