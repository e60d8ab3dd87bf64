"""The training-data operators applied to a folder of tables, one job per operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.context import work_dir
from skein.llm.byte_tokens import encode_documents
from skein.llm.fingerprints import compare_edits, fit_lexicon
from skein.llm.licences import recognise_licences
from skein.llm.near_dedup import near_duplicates
from skein.llm.packing import pack_documents
from skein.llm.quality_rules import fit_quality_model, rate_quality
from skein.llm.substring_dedup import remove_repeated_passages
from skein.llm.suffix_dedup import remove_repeated_strings
from skein.llm.text_model import score_documents
from skein.llm.token_files import read_tokens, write_tokens
from skein.llm.toxicity import fit_toxicity_model, score_toxicity


def _tokenizer(name: str) -> str:
    """A file of the folder of public tokenizers, which ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that stay after every passage of 20 words is kept only where it first appears."""
    return remove_repeated_passages(_documents(spark, tables_dir), texts=False).drop("kept_text")


def string_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes that stay once every 200-byte string that occurs more than once is gone."""
    return remove_repeated_strings(_documents(spark, tables_dir), keep=False).drop("kept")


def token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids lie in token files written in document order, checked by reading them back."""
    path = work_dir(spark, "tokens")
    write_tokens(_documents(spark, tables_dir), _tokenizer("word_bpe_49k.json"), path, end_id=2)
    return read_tokens(spark, path, ids=False).drop("ids")


def byte_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level ids of every document and proof that they decode to its bytes."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    return encode_documents(_documents(spark, tables_dir), ranks, ids=False).drop("ids")


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens: the place of every piece of every document."""
    return pack_documents(_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json"))


def corpus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is under a language model of the others."""
    return score_documents(_documents(spark, tables_dir))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules, learnt from ``labels``, for every document."""
    docs, labels = _documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    return rate_quality(docs, fit_quality_model(docs, labels))


def term_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document, next to those of a half-replaced copy and of the next document."""
    docs = _documents(spark, tables_dir)
    return compare_edits(docs, fit_lexicon(docs))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or contains."""
    return recognise_licences(_documents(spark, tables_dir))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_duplicates(_documents(spark, tables_dir))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probably every document is toxic; a fifth of the ids is held out from the labels that are learnt."""
    docs, labels = _documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
