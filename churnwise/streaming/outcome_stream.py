"""What became of every scored customer, kept current from three streams.

Requests, replies and churn reports arrive in any order, reports weeks late and
sometimes corrected.  Each micro-batch files its own facts, then writes a new row for
every request whose outcome they may change: requests that came in or were answered,
and earlier ones of customers with a new report.  A request's latest row holds.

Facts merge in any order: of several replies the final one stays, of several reports the
latest.  All tables are cut into buckets by key, and a micro-batch reads only the buckets
that its own keys fall into.  The streaming checkpoint and one folder per micro-batch make
a restart resume without gaps or repeats.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnwise import schema as S
from churnwise.operators.traffic import reply_values, validate_requests
from churnwise.streaming.capture_stream import REQUESTS_SCHEMA, RESPONSES_SCHEMA
from churnwise.streaming.files import new_files
from churnwise.streaming.sinks import read_committed, write_batch

log = logging.getLogger("churnwise")

BUCKETS = 64
REPORTS = f"{S.KEY} string, churned_at timestamp, reported_at timestamp"
ASKED = f"request_id long, {S.KEY} string, sent_at timestamp"
ANSWERED = "request_id long, reply struct<since:long,body:string,model_name:string>"
REPORTED = f"{S.KEY} string, report struct<reported_at:timestamp,churned_at:timestamp>"
OUTCOMES = f"{ASKED}, model_name string, p double, churned_at timestamp"


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def outcome_events(requests: DataFrame, responses: DataFrame, reports: DataFrame) -> DataFrame:
    """The facts of all three logs that count: accepted requests with one record and a customer,
    successful replies, and reports."""
    asked = validate_requests(requests).where(f"accepted and records = 1 and {S.KEY} is not null")
    answered = responses.where("status_code = 200").select("request_id", F.struct(
        (-F.unix_micros("responded_at")).alias("since"), "body", "model_name").alias("reply"))
    reported = reports.select(S.KEY, F.struct("reported_at", "churned_at").alias("report"))
    return (
        asked.select("request_id", S.KEY, "sent_at")
        .unionByName(answered, allowMissingColumns=True).unionByName(reported, allowMissingColumns=True)
    )


def _merged(facts: DataFrame, table: str) -> DataFrame:
    """One row per key, whatever number of facts there is."""
    if table == "asked":
        return facts.select("request_id", S.KEY, "sent_at").dropDuplicates(["request_id"])
    if table == "answered":
        return facts.groupBy("request_id").agg(F.min("reply").alias("reply"))
    return facts.groupBy(S.KEY).agg(F.max("report").alias("report"))


def _filed(spark: SparkSession, folder: str, schema: str, key: str, keys: DataFrame, batch_id: int) -> DataFrame:
    """Rows stored up to a micro-batch under the given keys, with their ``batch``."""
    buckets = [row[0] for row in keys.select(_bucket(key)).distinct().collect()]  # BUCKETS at most
    rows = read_committed(spark, folder, StructType.fromDDL(f"{schema}, bucket int"))
    wanted = rows.where(F.col("bucket").isin(buckets) & (F.col("batch") <= batch_id))
    return wanted.join(keys, key, "left_semi").drop("bucket")


def _latest(outcomes: DataFrame) -> DataFrame:
    columns = [c for c in outcomes.columns if c not in ("request_id", "batch")]
    row = F.max_by(F.struct(*columns), "batch").alias("row")
    return outcomes.groupBy("request_id").agg(row).select("request_id", "row.*")


def update_outcomes(events: DataFrame, batch_id: int, output: str) -> None:
    """Files one micro-batch's facts and rewrites the outcomes that they touch."""
    spark, key_of = events.sparkSession, {"asked": "request_id", "answered": "request_id", "reported": S.KEY}
    schemas = {"asked": ASKED, "answered": ANSWERED, "reported": REPORTED}
    present = {"asked": "sent_at is not null", "answered": "reply is not null", "reported": "report is not null"}
    new = {}
    events = events.persist(StorageLevel.MEMORY_AND_DISK)  # so that the logs are read and checked once
    try:
        for table, key in key_of.items():
            facts = _merged(events.where(present[table]), table).withColumn("bucket", _bucket(key)).repartition("bucket")
            path = write_batch(facts, f"{output}/{table}", batch_id, partition_by=("bucket",))
            new[table] = spark.read.schema(schemas[table]).parquet(path)
    finally:
        events.unpersist()

    def filed(table: str, keys: DataFrame) -> DataFrame:
        return _merged(_filed(spark, f"{output}/{table}", schemas[table], key_of[table], keys, batch_id), table)

    ids = new["asked"].select("request_id").union(new["answered"].select("request_id")).distinct()
    values = reply_values(F.col("reply.body"))
    scored = filed("asked", ids).join(filed("answered", ids), "request_id").select(
        "request_id", S.KEY, "sent_at", "reply.model_name", F.when(F.size(values) == 1, values[0]).alias("p")
    )
    if batch_id > 0:
        customers = new["reported"].select(S.KEY)
        earlier = _filed(spark, f"{output}/outcomes", OUTCOMES, S.KEY, customers, batch_id - 1)
        again = _latest(earlier).drop("churned_at").join(scored, "request_id", "left_anti")
        scored = scored.unionByName(again)
    reports = filed("reported", scored.select(S.KEY).distinct())
    outcomes = scored.join(reports, S.KEY, "left").select(
        "request_id", S.KEY, "sent_at", "model_name", "p", "report.churned_at"
    )
    outcomes = outcomes.withColumn("bucket", _bucket(S.KEY))
    write_batch(outcomes, f"{output}/outcomes", batch_id, partition_by=("bucket",))


def read_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """The current outcome of every answered request."""
    rows = read_committed(spark, f"{output}/outcomes", StructType.fromDDL(f"{OUTCOMES}, bucket int"))
    return _latest(rows.drop("bucket"))


def run_outcome_stream(
    spark: SparkSession, requests: str, responses: str, reports: str, output: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
):
    """Starts (and with ``available_now`` runs to the end of the current logs) the outcome stream."""
    logs = [
        new_files(spark, schema, path, files_per_batch)
        for schema, path in ((REQUESTS_SCHEMA, requests), (RESPONSES_SCHEMA, responses), (REPORTS, reports))
    ]
    writer = (
        outcome_events(*logs).writeStream
        .foreachBatch(lambda events, batch_id: update_outcomes(events, batch_id, output))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        log.info("outcome stream caught up: %s", output)
    return query
