"""Cut a job's lineage with a table in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabflow.config import fresh_work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    It is computed once, and a lost executor costs no more than a new read. Like other
    checkpoints, the folders can be emptied when no job runs.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
