"""Corpus pipeline: raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  All but
the last keep the columns of ``documents``, so stages can be left out or tried
alone.  `run` stores each stage's result before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examrank.llm import bpe, language_id, mixing, quality, simhash
from examrank.session import stored


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that look like those labelled 0."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality.add_quality(docs, model).where("score >= 0.7").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters; a short text that fits several languages stays."""
    found = language_id.add_language(docs, language_id.fit_languages(docs))
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one(docs, size=3, max_bits=2)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats documents of small sources, none more than twice; every document stays."""
    return mixing.mix_sources(docs, max_repeats=2.0).select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the token ids of each text."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.encode(docs, bpe.Encoder(ranks)).drop("text")


STAGES = [
    ("quality classifier", good_quality),
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each),
    ("mixing sources to target weights", mixed),
    ("byte-level BPE encoding and decoding", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
