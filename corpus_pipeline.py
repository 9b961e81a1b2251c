"""From raw documents to token ids: each stage works on what the one before it kept.

A stage takes (spark, docs, tables_dir) and returns the documents that stay, with their
columns; the last returns their token ids. Between stages the documents are written as
Parquet, so a lost executor costs only the work of the stage that is running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesynth.llm.byte_pairs import encode_texts
from tablesynth.llm.jaccard_join import link_similar
from tablesynth.llm.perplexity import judge_quality
from tablesynth.llm.phrase_index import find_benchmark_text
from tablesynth.llm.secrets import mask_secrets
from tablesynth.sources.storage import written


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text, or like text labelled bad or toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    judged = judge_quality(docs, labels.where("quality = 1 and toxic = 0"), unwanted=labels.where("quality = 0 or toxic = 1"))
    return docs.join(judged.where("kept").select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep, of each component of near copies, the document with the least id."""
    first = link_similar(docs).where(F.col("component_id") == F.col("doc_id")).select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_benchmark_text(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a mask in place of every secret in the texts, and count the characters anew."""
    n_chars = F.coalesce(F.char_length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)
    return mask_secrets(docs).withColumn("n_chars", n_chars)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scan", hide_secrets),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
