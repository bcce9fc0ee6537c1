"""The capture log kept current from the request and response logs as streams.

Every capture field merges across any split of the logs -- the input is the
request's row, attempts count distinct reply rows, the final reply is the
smallest reply key -- so the stream keeps no state: each micro-batch stores its
request rows and its distinct reply rows in its own idempotent batch folder, and
``read_capture_table`` merges the batches on read with the batch capture
operators.  A reply or request logged any time later still pairs, the work per
batch is proportional to the batch, and ``compact_capture_table`` folds the
stored batches into one so that reading does not grow with their number.

Progress is kept in a checkpoint, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from churnwise import schema as S
from churnwise.operators.traffic import capture_log, captured, reply_summary
from churnwise.streaming.files import new_files
from churnwise.streaming.sinks import compact, read_batches, write_batch

log = logging.getLogger("churnwise")

REQUESTS_SCHEMA = StructType([
    StructField("request_id", LongType()), StructField("endpoint", StringType()),
    StructField(S.KEY, StringType()), StructField("content_type", StringType()),
    StructField("body", StringType()), StructField("sent_at", TimestampType()),
    StructField("logged_at", TimestampType()),
])
RESPONSES_SCHEMA = StructType([
    StructField("request_id", LongType()), StructField("status_code", IntegerType()),
    StructField("body", StringType()), StructField("model_name", StringType()),
    StructField("latency_ms", DoubleType()), StructField("responded_at", TimestampType()),
])


EVENTS_COLUMNS = [
    "request_id", "event_time", "event_ms", "is_reply", "endpoint", S.KEY, "sent_us", "content_type", "body",
    "status_code", "reply_body", "model_name", "latency_ms", "responded_us", "fingerprint",
]


def capture_events(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Both logs as one table of events with a shared layout (JVM-side)."""
    none = {
        "string": F.lit(None).cast("string"), "long": F.lit(None).cast("long"), "int": F.lit(None).cast("int"),
    }
    req = requests.select(
        "request_id", F.col("logged_at").alias("event_time"), F.unix_millis("logged_at").alias("event_ms"),
        F.lit(0).alias("is_reply"),
        "endpoint", S.KEY, F.unix_micros("sent_at").alias("sent_us"), "content_type", "body",
        none["int"].alias("status_code"), none["string"].alias("reply_body"), none["string"].alias("model_name"),
        F.lit(None).cast("double").alias("latency_ms"), none["long"].alias("responded_us"),
        none["string"].alias("fingerprint"),
    )
    rsp = responses.select(
        "request_id", F.col("responded_at").alias("event_time"), F.unix_millis("responded_at").alias("event_ms"),
        F.lit(1).alias("is_reply"),
        none["string"].alias("endpoint"), none["string"].alias(S.KEY), none["long"].alias("sent_us"),
        none["string"].alias("content_type"), none["string"].alias("body"),
        "status_code", F.col("body").alias("reply_body"), "model_name", "latency_ms",
        F.unix_micros("responded_at").alias("responded_us"),
        F.xxhash64("status_code", "body", "model_name", "latency_ms", "responded_at").cast("string")
        .alias("fingerprint"),
    )
    return req.unionByName(rsp).select(*EVENTS_COLUMNS)


def store_capture_batch(events: DataFrame, batch_id: int, output: str) -> None:
    """One micro-batch of both logs -> its request rows and distinct reply
    rows, each in the batch's own folder (overwritten on replay)."""
    requests = events.where(F.col("is_reply") == 0).select(
        "request_id", "endpoint", S.KEY, F.timestamp_micros("sent_us").alias("sent_at"), "content_type", "body",
    ).dropDuplicates(["request_id"])
    replies = events.where(F.col("is_reply") == 1).select(
        "request_id", "status_code", F.col("reply_body").alias("body"), "model_name", "latency_ms",
        F.timestamp_micros("responded_us").alias("responded_at"),
    ).dropDuplicates()
    write_batch(requests, f"{output}/requests", batch_id)
    write_batch(replies, f"{output}/replies", batch_id)


def run_capture_stream(
    spark: SparkSession,
    requests_source: str,
    responses_source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    sample_percent: float = 100.0,
):
    """Starts (and with ``available_now`` runs to the end of the current
    logs) the stateless capture stream into ``output``."""
    requests, responses = _log_streams(spark, requests_source, responses_source, files_per_batch)
    if sample_percent < 100:
        requests = requests.where(captured(F.col("request_id"), sample_percent))
        responses = responses.where(captured(F.col("request_id"), sample_percent))
    writer = (
        capture_events(requests, responses).writeStream
        .foreachBatch(lambda df, bid: store_capture_batch(df, bid, output))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now, output)


def read_capture_table(spark: SparkSession, output: str) -> DataFrame:
    """The current capture log: the stored batches merged, one row per
    logged request, exactly as the batch capture log over the same rows."""
    requests = read_batches(spark, f"{output}/requests").dropDuplicates(["request_id"])
    replies = read_batches(spark, f"{output}/replies")
    return capture_log(requests, reply_summary(replies))


def compact_capture_table(spark: SparkSession, output: str) -> int | None:
    """Folds the stored batches of the capture table into one, so reads
    stop growing with the number of batches; returns the batch folded up to."""
    upto = compact(spark, f"{output}/requests")
    compact(spark, f"{output}/replies")
    return upto


def _log_streams(spark: SparkSession, requests_source: str, responses_source: str, files_per_batch: int | None):
    requests = new_files(spark, REQUESTS_SCHEMA, requests_source, files_per_batch)
    responses = new_files(spark, RESPONSES_SCHEMA, responses_source, files_per_batch)
    return requests, responses


def _start(writer, available_now: bool, output: str):
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        log.info("capture stream caught up: %s", output)
    return query
