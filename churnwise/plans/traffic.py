"""Jobs over the scoring endpoint's request and response logs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import drift, metrics
from churnwise.operators import traffic as T
from churnwise.operators.holdout import customer_labels
from churnwise.plans.profiling import load_subscribers
from churnwise.session import new_work_dir, read_table

log = logging.getLogger("churnwise")


def _logs(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "score_requests"), read_table(spark, tables_dir, "score_responses")


def request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks each logged request against the model's input format: CSV content and exactly 30
    numeric values per record."""
    return T.request_validation(read_table(spark, tables_dir, "score_requests"))


def response_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful replies split into one probability per request record, in record order."""
    return T.response_parse(read_table(spark, tables_dir, "score_responses"))


def request_response_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record of an accepted request paired with the probability at its position in the final
    successful reply."""
    return T.request_response_pairing(*_logs(spark, tables_dir))


def capture_traffic(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The capture log: one row per logged request with its input and its final reply (repeated
    replies counted once), written to a fresh folder and read back."""
    log_df = T.capture_traffic(*_logs(spark, tables_dir))
    out = output_dir or new_work_dir(spark, "capture")
    log_df.write.mode("errorifexists").parquet(out)
    log.info("capture log written to %s", out)
    return spark.read.parquet(out)


def capture_sample(
    spark: SparkSession, tables_dir: str, percent: float = 100.0, output_dir: str | None = None
) -> DataFrame:
    """The capture log of a configured percentage of requests, with each request's sample slot.
    A request is always in or always out, and a lower percentage only removes requests."""
    sample = T.capture_traffic(*_logs(spark, tables_dir), sample_percent=percent)
    out = output_dir or new_work_dir(spark, "capture-sample")
    sample.withColumn("sample_slot", T.sample_slot(F.col("request_id"))).write.parquet(out)
    log.info("capture log of %s%% of requests written to %s", percent, out)
    return spark.read.parquet(out)


def live_score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each served model's live scores by week against its holdout scores: counts, means, deciles
    and the greatest gap between both distributions."""
    return drift.live_score_drift(*_logs(spark, tables_dir), read_table(spark, tables_dir, "holdout_scores"))


def live_auc_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC of each served model on live traffic: one-record requests paired with a usable score,
    labelled by the customer's churn label."""
    requests, responses = _logs(spark, tables_dir)
    scores = T.live_scores(requests, responses, customer_labels(load_subscribers(spark, tables_dir)))
    # every scored request is labelled, so requests = positives + negatives
    return metrics.exact_auc(scores, ["model_name"]).selectExpr(
        "model_name", "positives + negatives AS requests", "positives", "negatives", "auc"
    )
