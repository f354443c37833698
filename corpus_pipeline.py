"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written before the next one
reads it. All but the last return rows of ``docs`` with their columns as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.config import fresh_work_path
from cabflow.llm import decontamination, ngram_join, packing, quality_ranking, quality_rules
from cabflow.llm.word_tokens import tokenizer_path


def rank_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a ranking learned from the labelled ones predicts to be bad."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_ranking.keep_good(docs, quality_ranking.learn_ranking(docs, labels))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike any language of the corpus."""
    return quality_rules.keep_sound(docs, quality_rules.learn_references(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by 80 % of their 5-word shingles."""
    return ngram_join.keep_one_of_each_group(docs, width=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_path(), end_id=1, length=2048, keep=["doc_id"])


STAGES = [
    ("quality classifier", rank_quality),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``folder`` and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_work_path(spark, name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
