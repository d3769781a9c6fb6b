"""Prepare a corpus for training: from raw documents to token ids.

Each stage takes (spark, docs, tables_dir) and returns the documents that the
next stage works on, with the columns of the given ones; the last returns
their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskline.llm import byte_pairs, exact_copies, language, mixing, near_copies
from riskline.session import materialise, table_path


def identify(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language.drop_unidentified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of the documents with the same text."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of the documents that share most of their five-word runs."""
    return near_copies.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Read sources up to twice, by weight. Every document stays: a source takes its own size at least."""
    return mixing.draw_mixture(docs, least=1.0)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the mixed documents, by the multilingual vocabulary."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_pairs.encode_texts(docs.select("doc_id", "lang", "source", "text"), rank_file).drop("text")


STAGES = [
    ("language", identify),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; every stage's result is written before the next reads it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
