"""Runnable jobs over a folder of corpus tables (one ``<name>.parquet`` each)."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examrank.llm import bpe, language_id, mixing, ngram_lm, packing, pivot_search, quality, simhash, url_trust

# Allowed and blocked parts of the web: verdict, host, start of the path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents drawn to tempered source weights, no source more than twice."""
    return mixing.mix_sources(read(spark, tables_dir, "documents"), max_repeats=2.0)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL, by rule or by its host's trust."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", "html")
    return url_trust.judge_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def split(n: int, part: int):
    """True for documents whose id falls into ``part`` of ``n``; they are held out from learning."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n)) == part


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read(spark, tables_dir, "labels").where(~split(4, 2)))
    return quality.add_quality(docs, model).select(
        "doc_id", split(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_languages(docs.where(~split(3, 1)))
    return language_id.add_language(docs, model).select("doc_id", split(3, 1).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs, size=3, max_bits=2).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    found = pivot_search.top_k(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids, and of the text decoded from them."""
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = bpe.encode(read(spark, tables_dir, "documents").select("doc_id", "text"), bpe.Encoder(ranks))
    decoder = spark.sparkContext.broadcast(bpe.Decoder(ranks))

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(ids: pa.Array) -> pa.Array:
        values, ends = np.asarray(ids.values).astype("<u4"), np.asarray(ids.offsets)
        lists = [values[a:b] for a, b in zip(ends[:-1], ends[1:])]
        return pa.StructArray.from_arrays([
            pa.array([len(x) for x in lists], pa.int64()), pa.array([hashlib.sha256(x).hexdigest() for x in lists], pa.string()),
            pa.array([hashlib.sha256(decoder.value.decode(x.tolist())).hexdigest() for x in lists], pa.string()),
        ], ["n_tokens", "ids_sha256", "decoded_sha256"])
    return docs.select("doc_id", digests("token_ids").alias("digests")).select("doc_id", "digests.*")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    scores = ngram_lm.score_texts(docs.withColumn("held_out", split(7, 2)), docs.where(~split(7, 2)))
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens, with a checksum of each piece's ids."""
    encoder = packing.read_encoder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack(read(spark, tables_dir, "documents"), encoder, end=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
