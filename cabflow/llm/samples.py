"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``: a fixed split into parts."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def sample_ids(labelled: DataFrame, label: str, doc_id: str, most: int) -> DataFrame:
    """Columns doc_id and label of at most ``most`` rows of each label, the same in every run.

    These are the rows whose ids have the smallest hashes. Rows without an id or a label are left
    out and repeated rows count once. The ids of each label are counted first (approximately), so
    that only about twice as many rows as needed are compared, however many there are.
    """
    rows = labelled.select(labelled[doc_id].alias("doc_id"), labelled[label].alias("label")).dropna()
    sizes = rows.groupBy("label").agg(F.approx_count_distinct("doc_id").alias("ids"))
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + F.lit(0.5)
    # One row a label, of which a classifier holds every one in memory anyway.
    near = rows.join(F.broadcast(sizes), "label").where(place * F.col("ids") < 2 * most + 100).select("doc_id", "label").distinct()
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    return near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= most).drop("n")
