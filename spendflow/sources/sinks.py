"""Writers for produced tables.

Jobs write Parquet.  A job that replaces a table it also read first cuts its
lineage with a reliable checkpoint in the cluster's checkpoint folder, so the
overwrite never reads and deletes the same files in one job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for checkpoints")
    return d


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/spendflow/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a table that ``df`` may have been computed from.

    The result is checkpointed first (lineage cut, files in the checkpoint
    folder), then written; the returned DataFrame reads the checkpoint.
    """
    cut = df.checkpoint(eager=True)
    write_table(cut, path, partition_by)
    return cut


def write_dynamic_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; others stay as they are."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def write_json(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a headed CSV table (for exports read by spreadsheet tools)."""
    df.write.mode("overwrite").option("header", True).csv(path)
