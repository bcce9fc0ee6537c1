"""Streaming jobs run over the landing and scoring log tables.

Each job streams the table's files (oldest first) through its checkpointed
query until it has caught up (``availableNow``), then returns the table the
stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators.outcomes import live_outcome_auc
from churnwise.plans.models import trained_model
from churnwise.session import new_work_dir
from churnwise.streaming.capture_stream import read_capture_table, run_capture_stream
from churnwise.streaming.landing_stream import run_landing_stream
from churnwise.streaming.outcome_stream import read_outcomes, run_outcome_stream
from churnwise.streaming.sinks import read_batches


def _table_path(tables_dir: str, name: str) -> str:
    # A glob, so the file stream source also accepts a table stored as one file.
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def stream_landing_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the landing stream to the end of the landing line table (resumable from its checkpoint)
    and returns the featured rows it appended."""
    work = new_work_dir(spark, "landing-features-stream")
    run_landing_stream(spark, _table_path(tables_dir, "landing_lines"), f"{work}/featured",
                       f"{work}/quarantine", f"{work}/checkpoint")
    return read_batches(spark, f"{work}/featured")


def stream_score_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the landing stream with the saved churn model and returns the churn probability and risk
    band of every accepted landed row."""
    model_path = trained_model(spark, tables_dir).model_path
    work = new_work_dir(spark, "landing-scores-stream")
    run_landing_stream(spark, _table_path(tables_dir, "landing_lines"), f"{work}/scores",
                       f"{work}/quarantine", f"{work}/checkpoint", model_path=model_path)
    return read_batches(spark, f"{work}/scores")


def stream_capture_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the capture stream over both endpoint logs (resumable, stateless) and returns the
    capture table it keeps."""
    work = new_work_dir(spark, "capture-stream")
    run_capture_stream(spark, _table_path(tables_dir, "score_requests"), _table_path(tables_dir, "score_responses"),
                       f"{work}/versions", f"{work}/checkpoint")
    return read_capture_table(spark, f"{work}/versions")


def stream_live_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the outcome stream over requests, replies and churn reports (resumable from its
    checkpoint) and returns each served model's AUC by week, as far as outcomes are known."""
    work = new_work_dir(spark, "outcome-stream")
    sources = [_table_path(tables_dir, name) for name in ("score_requests", "score_responses", "churn_reports")]
    run_outcome_stream(spark, *sources, f"{work}/tables", f"{work}/checkpoint")
    return live_outcome_auc(read_outcomes(spark, f"{work}/tables"))
