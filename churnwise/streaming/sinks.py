"""Exactly-once file sinks for ``foreachBatch`` that never replace a folder.

Each attempt at a micro-batch writes into a new folder of its own,
``batch=<id>/attempt=<random>``, and once that write has finished, a
one-row commit record ``(batch, attempt)`` under ``_commits``.  A batch
replayed after a failure simply writes another attempt.  Readers take, per
batch, one committed attempt (the smallest name): a batch's output depends
only on the batch, so every committed attempt holds the same rows, and an
attempt cut short before its commit record is never read.  ``compact``
folds all batches up to one into a single compacted attempt of that batch;
readers then take the latest compaction plus the batches after it, so
reading stays proportional to the data, not to the number of batches.
Nothing is ever deleted or overwritten; superseded attempts can be removed
offline.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


COMMITS = "_commits"


def write_batch(df: DataFrame, folder: str, batch_id: int, prefix: str = "a", partition_by: tuple[str, ...] = ()) -> str:
    """Writes one attempt at micro-batch ``batch_id`` into a new folder,
    records it as committed and returns that folder.  Columns in ``partition_by``
    become folders, so that readers can skip those they do not need."""
    attempt = f"{prefix}{uuid.uuid4().hex}"
    path = f"{folder}/batch={batch_id}/attempt={attempt}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    record = df.sparkSession.createDataFrame([(batch_id, attempt)], "batch long, attempt string")
    record.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{COMMITS}/{batch_id}-{attempt}")
    return path


def committed_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """(batch, attempt) of the attempts to read: the latest compaction (an
    attempt named ``c...``, holding every batch up to its own), then for each
    later batch one committed attempt."""
    records = spark.read.schema("batch long, attempt string").parquet(f"{folder}/{COMMITS}/*")
    compacted = F.col("attempt").startswith("c")
    upto = records.where(compacted).select(F.max("batch")).scalar()
    base = records.where(compacted & (F.col("batch") == upto))
    later = records.where(~compacted & (upto.isNull() | (F.col("batch") > upto)))
    return base.unionByName(later).groupBy("batch").agg(F.min("attempt").alias("attempt"))


def read_committed(spark: SparkSession, folder: str, schema: StructType | None = None) -> DataFrame:
    """Rows of the attempts to read, with their ``batch`` number."""
    reader = spark.read.option("basePath", folder)
    if schema is not None:  # naming the folders' columns too lets a store without rows be read
        reader = reader.schema(StructType([*schema, StructField("batch", LongType()), StructField("attempt", StringType())]))
    rows = reader.parquet(f"{folder}/batch=*/attempt=*")
    rows = rows.withColumn("batch", F.col("batch").cast("long")).withColumn("attempt", F.col("attempt").cast("string"))
    return rows.join(committed_attempts(spark, folder), ["batch", "attempt"], "left_semi").drop("attempt")


def compact(spark: SparkSession, folder: str, schema: StructType | None = None) -> int | None:
    """Folds every committed batch into one compacted attempt of the latest
    committed batch and returns that batch number (None when there is
    nothing to fold).  Runs beside a live stream: batches committed meanwhile
    come after the compaction and are read as before."""
    upto = committed_attempts(spark, folder).agg(F.max("batch")).first()[0]
    if upto is None:
        return None
    rows = read_committed(spark, folder, schema)
    write_batch(rows.where(F.col("batch") <= upto).drop("batch"), folder, upto, prefix="c")
    return upto


def read_batches(spark: SparkSession, folder: str, schema: StructType | None = None) -> DataFrame:
    """Union of the committed batches (the ``batch`` column dropped)."""
    return read_committed(spark, folder, schema).drop("batch")
