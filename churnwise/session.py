"""Session helpers: where jobs keep intermediate tables, models and checkpoints.

Everything a job writes for itself goes under the session's checkpoint
directory (``spark.checkpoint.dir`` / ``SparkContext.setCheckpointDir``), which
on a cluster is a shared file system every executor can reach.  Without one the
jobs stop with an error.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; raises when none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a shared folder "
            "(or call SparkContext.setCheckpointDir) before running churnwise jobs"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/churnwise/{name}-{uuid.uuid4().hex[:12]}"


def models_root(spark: SparkSession) -> str:
    """The folder where jobs of any session leave models for one another."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark).rpartition("/")[0]
    return f"{root.rstrip('/')}/churnwise-models"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once as Parquet under the session's checkpoint
    folder and read back.  Later steps start from files that every executor
    can reach, so a lost executor costs no recomputation."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Reads one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def partitions_for(spark: SparkSession, rows: int, per_partition: int = 2_000,
                   most_per_partition: int = 1_000_000) -> int:
    """Partitions for a table of ``rows`` rows: about ``per_partition`` rows
    each up to the cluster's default parallelism, more partitions only to
    keep each under ``most_per_partition`` rows.  Small tables get a few
    tasks (and files), large ones spread over the whole cluster."""
    wanted = min(spark.sparkContext.defaultParallelism, math.ceil(rows / per_partition))
    return max(1, wanted, math.ceil(rows / most_per_partition))
