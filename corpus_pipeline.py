"""From raw documents to training sequences: quality rules, near duplicates, repeated passages, packing.

``run(spark, tables_dir)`` applies the stages to the table ``documents``.  Each stage works on all that
the one before kept; all but the last return documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.context import materialize, work_dir
from skein.llm.near_dedup import drop_near_duplicates
from skein.llm.packing import pack_documents
from skein.llm.quality_rules import drop_poor_documents
from skein.llm.substring_dedup import drop_repeated_passages


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, learnt from the table ``labels``."""
    return drop_poor_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 20 words that stand earlier in the corpus."""
    return drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs, path = spark.read.parquet(f"{tables_dir}/documents.parquet"), work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables_dir), f"{path}/{number}")
    return docs
