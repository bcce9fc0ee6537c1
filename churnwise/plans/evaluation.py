"""Evaluation jobs over the stored holdout scores and the training-run register."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import calibration, comparison, outcomes
from churnwise.operators import holdout as H
from churnwise.operators.features import add_features
from churnwise.plans.profiling import load_subscribers
from churnwise.session import new_work_dir, read_table

log = logging.getLogger("churnwise")


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.labelled_holdout(read_table(spark, tables_dir, "holdout_scores"), load_subscribers(spark, tables_dir))


def labelled_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored holdout scores joined to each customer's churn label; unusable scores (NULL, NaN,
    unknown customer) dropped, repeated rows once. The shared input of the evaluation jobs."""
    return _labelled(spark, tables_dir)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC per stored run on the labelled holdout, ties counting one half."""
    return H.roc_auc(_labelled(spark, tables_dir))


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ROC AUC per stored run from equal-mass score bins, for score tables too large to
    rank exactly; class counts stay exact."""
    return H.roc_auc_binned(_labelled(spark, tables_dir))


def error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of holdout rows each stored run misclassifies at p > 0.5."""
    return H.error_rate(_labelled(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy and macro / weighted means per stored
    run at p > 0.5."""
    return H.classification_report(_labelled(spark, tables_dir))


def score_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class, HIGH / LOW risk band and CHURN / STAY verdict against the label for every
    stored score."""
    return H.score_verdicts(_labelled(spark, tables_dir))


def segment_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC per stored run and contract type, to see where the models separate churners
    worst."""
    return H.segment_auc(_labelled(spark, tables_dir), load_subscribers(spark, tables_dir))


def baseline_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tuning trial's validation AUC against the baseline run's, on the same stored holdout
    scores."""
    aucs = H.roc_auc(_labelled(spark, tables_dir))
    return H.baseline_comparison(read_table(spark, tables_dir, "model_runs"), aucs)


def best_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The completed tuning trial with the highest validation AUC, with its hyperparameters."""
    aucs = H.roc_auc(_labelled(spark, tables_dir))
    return H.best_trial(read_table(spark, tables_dir, "model_runs"), aucs)


def trial_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training run ranked by validation AUC on the stored holdout scores, with status and
    hyperparameters."""
    aucs = H.roc_auc(_labelled(spark, tables_dir))
    return H.trial_leaderboard(read_table(spark, tables_dir, "model_runs"), aucs)


def model_metrics_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The model metrics document -- best tuned and baseline validation AUC, the gain, winning
    hyperparameters, lineage and class balance -- written as JSON to ``output_dir`` (a fresh
    folder under the checkpoint root when not given) and read back."""
    subscribers = load_subscribers(spark, tables_dir)
    aucs = H.roc_auc(H.labelled_holdout(read_table(spark, tables_dir, "holdout_scores"), subscribers)).cache()
    best = H.best_trial(read_table(spark, tables_dir, "model_runs"), aucs)
    doc = H.metrics_document(
        best, aucs, add_features(subscribers),
        training_data_location=f"{tables_dir.rstrip('/')}/subscribers.parquet",
    )
    out = output_dir or new_work_dir(spark, "metrics")
    doc.coalesce(1).write.json(out, mode="errorifexists")
    log.info("model metrics document written to %s", out)
    aucs.unpersist()
    return spark.read.schema(doc.schema).json(out)


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The churn rate that each stored score stands for: the non-decreasing function of the score
    that is closest to the labels of its run."""
    return calibration.score_calibration(_labelled(spark, tables_dir))


def auc_gain_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tuning trial's AUC gain over the baseline with a 95% confidence interval, from the
    customers that both scored."""
    return comparison.auc_gain_interval(read_table(spark, tables_dir, "model_runs"), _labelled(spark, tables_dir))


def churn_label_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after customers leave their report arrives, corrected for leavers whose report is
    still to come."""
    return outcomes.churn_label_lag(read_table(spark, tables_dir, "churn_reports"))
