"""Session settings the jobs rely on, and the shared folder they write to.

Strict conversions need ANSI mode (Spark's default since 4.0): a value that does not
convert raises ``CAST_INVALID_INPUT`` and fails the job instead of turning into NULL.

Jobs that store tables, checkpoint streams or record finished batches write under the
folder the cluster names in ``spark.checkpoint.dir``; it must be a shared file system
(HDFS, object store) so that a lost executor or a restarted driver finds the same data.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

#: Settings every job expects. AQE re-plans joins and coalesces shuffle partitions at
#: run time and splits skewed partitions of sort-merge joins.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs depend on."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


#: Bounds for very large inputs: map tasks times shuffle partitions is the number of blocks to serve.
MOST_SCAN_TASKS = 50_000
MOST_PARTITIONS = 20_000


def sizing_conf(input_bytes: int, partition_bytes: int = 256 << 20, min_partitions: int = 200) -> dict[str, str]:
    """Scan and shuffle sizes for jobs reading about ``input_bytes`` of raw feeds.

    Scans split files into pieces of ``partition_bytes``, or larger ones if there were more than
    ``MOST_SCAN_TASKS`` of them. Shuffles start with one partition per ``partition_bytes`` of
    input, at most ``MOST_PARTITIONS``, and AQE merges the small ones towards half that size after
    each stage. 100 TB of input gives splits of 2 GB and 20,000 partitions; as staging shuffles
    keys, digests and the columns a job reads, about a tenth of the input, these hold 500 MB each.
    """
    if input_bytes < 0 or partition_bytes <= 0:
        raise ValueError("input_bytes must be >= 0 and partition_bytes > 0")
    partitions = max(min_partitions, min(MOST_PARTITIONS, -(-input_bytes // partition_bytes)))
    split_bytes = max(partition_bytes, -(-input_bytes // MOST_SCAN_TASKS))
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
    }


def apply_sizing_conf(spark: SparkSession, input_bytes: int, partition_bytes: int = 256 << 20) -> None:
    """Set ``sizing_conf`` on the session (before the jobs are planned)."""
    for key, value in sizing_conf(input_bytes, partition_bytes).items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Without the setting the session's warehouse folder is used, which a cluster shares as well.
    The folder also serves ``DataFrame.checkpoint``.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        value = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, e.g. ``work_path(spark, "fact_trips")``."""
    return os.path.join(checkpoint_root(spark), "cabflow", *parts)


def fresh_work_path(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared checkpoint folder."""
    return work_path(spark, job, uuid.uuid4().hex)
