"""The corpus operators over the tables of one data folder.

Every function takes a Spark session and the folder holding ``documents.parquet``, and where they
are needed ``labels.parquet`` and ``benchmark.parquet``. Tokenizer files are found in the folder
that the environment variable ``TOKENIZER_DIR`` names on every machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.config import fresh_work_path
from cabflow.llm import (
    decontamination,
    language_id,
    language_model,
    lexical_search,
    ngram_join,
    packing,
    quality_ranking,
    quality_rules,
    sharding,
    token_counts,
    token_files,
)
from cabflow.llm.samples import remainder
from cabflow.llm.word_tokens import tokenizer_path

SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = language_id.learn_languages(docs.where(~held_out))
    found = language_id.identify(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), most=10)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = _table(spark, folder, "documents")
    return quality_rules.judge(docs, quality_rules.learn_references(docs), keep=["doc_id"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_path(), end_id=1, keep=["doc_id"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their 4-word shingles."""
    return ngram_join.link_documents(_table(spark, folder, "documents"), width=4, percent=85)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = sharding.shard(_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram pieces of every document."""
    vocabulary = tokenizer_path("piece_bpe_32k.model")
    return token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary, keep=["doc_id"])


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model learned from six sevenths of them."""
    docs = _table(spark, folder, "documents")
    held_out = remainder(F.col("doc_id"), 7) == 2
    model = language_model.learn(docs.where(~held_out))
    found = language_model.score(docs, model, keep=["doc_id"])
    count = F.lit(model.tokens).cast("long").alias("train_tokens")
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", count, "base_score", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of them."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = remainder(F.col("doc_id"), 3) == 1
    model = quality_ranking.learn_ranking(docs, labels.where(~held_out))
    found = quality_ranking.score(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report what reading them back gives."""
    path = fresh_work_path(spark, "token_files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_path(), end_id=2)
    return token_files.read_token_files(spark, path)
