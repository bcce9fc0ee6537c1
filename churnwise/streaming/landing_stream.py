"""Landing files as a stream: parse, feature (and optionally score) each
file as it arrives.

The source is a folder of line tables (file_name, line_no, line,
arrived_at); files are taken oldest first and may cut landed files
anywhere.  Each micro-batch runs the same batch operators as the landing
and feature jobs, with every landed file's first line taken from a small
store of file heads (one row per file), and
writes accepted rows and quarantined lines to idempotent batch folders.
The streaming checkpoint makes a restart resume after the last committed
batch with no gap and no duplicate.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from churnwise import schema as S
from churnwise.operators import landing as L
from churnwise.operators.features import add_features, featured_sql
from churnwise.streaming.files import new_files
from churnwise.streaming.sinks import read_committed, write_batch

log = logging.getLogger("churnwise")

# Reference SQL of the stream's final featured rows: the landing ingest of
# the whole line table, then the feature job, whatever the batch boundaries.
STREAM_LANDING_FEATURES_SQL = featured_sql(("file_name", "line_no"), source=L.LANDING_INGEST_SQL)

LINES_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
    StructField("arrived_at", TimestampType()),
])


def landing_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing line tables under ``source`` as a stream, oldest file first."""
    return new_files(spark, LINES_SCHEMA, source, files_per_batch)


def featured_landing_rows(parsed: DataFrame) -> DataFrame:
    """Accepted landed rows -> file_name, line_no and the 33 featured columns."""
    return add_features(L.accepted_rows(parsed))


HEADS_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("first_no", IntegerType()),
    StructField("first_line", StringType()),
])


def complete_lines(batch: DataFrame, batch_id: int, state: str) -> tuple[DataFrame, DataFrame]:
    """The lines that can be parsed now, and their files' first lines.

    A file's first line is its header, without which no other line can be read.  So
    lines whose file has not shown its line 1 yet wait: every micro-batch passes
    them on to the next under ``state``, where the first lines are kept too."""
    spark = batch.sparkSession
    lines = batch.select(*LINES_SCHEMA.names)
    if batch_id > 0:
        waiting = read_committed(spark, f"{state}/waiting", LINES_SCHEMA).where(F.col("batch") == batch_id - 1)
        lines = lines.unionByName(waiting.drop("batch"))
    heads = spark.read.schema(HEADS_SCHEMA).parquet(
        write_batch(L.file_heads(lines.where("line_no = 1")), f"{state}/heads", batch_id)
    )
    if batch_id > 0:
        earlier = read_committed(spark, f"{state}/heads", HEADS_SCHEMA).where(F.col("batch") < batch_id).drop("batch")
        seen = earlier.join(lines.select("file_name").distinct(), "file_name", "left_semi")
        heads = heads.unionByName(seen).dropDuplicates(["file_name"])
    write_batch(lines.join(heads, "file_name", "left_anti").select(*LINES_SCHEMA.names), f"{state}/waiting", batch_id)
    return lines.join(heads, "file_name", "left_semi"), heads


def _process(batch: DataFrame, batch_id: int, output: str, quarantine: str, state: str,
             model: PipelineModel | None) -> None:
    parsed = L.parse_lines(L.annotate_lines(*complete_lines(batch, batch_id, state))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(L.rejected_lines(parsed), quarantine, batch_id)
        if model is None:
            out = featured_landing_rows(parsed)
        else:
            scored = model.transform(L.accepted_rows(parsed))
            out = scored.select(
                "file_name", "line_no", S.KEY, "p",
                F.when(F.col("p") > 0.5, "HIGH").otherwise("LOW").alias("risk_band"),
            )
        write_batch(out, output, batch_id)
    finally:
        parsed.unpersist()


def run_landing_stream(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    model_path: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Starts (and with ``available_now`` runs to the end of the current
    input) the landing stream.  Without ``model_path`` it writes featured
    rows; with it, churn probabilities and risk bands.  First lines, and lines that
    wait for theirs, are kept beside the checkpoint (``<checkpoint>-state``), so
    micro-batches may cut landed files anywhere and bring their parts in any order."""
    model = PipelineModel.load(model_path) if model_path else None
    writer = (
        landing_stream(spark, source, files_per_batch).writeStream
        .foreachBatch(lambda df, bid: _process(df, bid, output, quarantine, f"{checkpoint}-state", model))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        log.info("landing stream caught up: %s", output)
    return query
