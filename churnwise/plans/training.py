"""Training-set preparation: featured CSV -> encoded, split, label-first files."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.operators.encoding import fit_category_encoder
from churnwise.operators.quantiles import feature_quantile_bins as quantile_bins
from churnwise.operators.split import stratified_split
from churnwise.plans.profiling import featured_subscribers, run_feature_job
from churnwise.session import new_work_dir, stored
from churnwise.sources.csv_io import read_featured_csv, write_label_first

log = logging.getLogger("churnwise")


@dataclass
class TrainingSet:
    """An encoded, split training table and where its files are."""

    table: DataFrame          # customerID, split, label, features (array<double>)
    encoder: PipelineModel    # fitted on all featured rows
    train_path: str
    validation_path: str
    featured_path: str


def encode_and_split(featured: DataFrame, encoder: PipelineModel, seed: int = 42) -> DataFrame:
    """Featured rows -> (customerID, split, label, features) with the exact stratified split."""
    encoded = stored(encoder.transform(featured).select(
        S.KEY, F.col(S.LABEL).alias("label"), F.col("inputs").alias("features")
    ), "encoded")
    return stratified_split(encoded, label="label", seed=seed).select(S.KEY, "split", "label", "features")


def prepare_training_set(spark: SparkSession, subscribers_path: str, work_dir: str, seed: int = 42) -> TrainingSet:
    """Runs the feature job into ``work_dir/featured``, reads every part file
    back, fits the category dictionary on all rows, splits 80/20 by label
    and writes ``work_dir/train`` and ``work_dir/validation`` as headerless,
    label-first CSV."""
    featured_path = f"{work_dir}/featured"
    run_feature_job(spark, subscribers_path, featured_path)
    featured = read_featured_csv(spark, featured_path)
    encoder = fit_category_encoder(featured)
    table = stored(encode_and_split(featured, encoder, seed), "split")
    train_path, validation_path = f"{work_dir}/train", f"{work_dir}/validation"
    write_label_first(table.where(F.col("split") == "train"), train_path)
    write_label_first(table.where(F.col("split") == "validation"), validation_path)
    log.info("training set: train -> %s, validation -> %s", train_path, validation_path)
    return TrainingSet(table, encoder, train_path, validation_path, featured_path)


def training_set_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature job, category encoding and exact 80/20 stratified split; writes the label-first
    headerless train and validation files and returns the split table."""
    work = new_work_dir(spark, "training-set")
    ts = prepare_training_set(spark, f"{tables_dir.rstrip('/')}/subscribers.parquet", work)
    return ts.table


def split_table(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The encoded split computed straight from the subscriber table (no files)."""
    featured = featured_subscribers(spark, tables_dir)
    return encode_and_split(featured, fit_category_encoder(featured), seed)


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, churners and churn rate of the train and validation splits."""
    return split_table(spark, tables_dir).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("churners"),
    ).withColumn("churn_rate", F.col("churners") / F.col("rows"))


def feature_quantile_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantile cut points of every numeric model input, for histogram-based tree
    training."""
    return quantile_bins(featured_subscribers(spark, tables_dir))


# Reference SQL of split_summary: the counts follow from the quotas alone
# (validation = ceil(n / 5); train quotas by largest remainder, ties to the
# smaller label), whichever rows the hash picks.
SPLIT_SUMMARY_SQL = """
WITH c AS (SELECT churn_binary AS label, count(*) AS n_l FROM featured GROUP BY 1),
t AS (SELECT sum(n_l) AS n, sum(n_l) - (sum(n_l) + 4) // 5 AS n_train FROM c),
q AS (
  SELECT c.label, c.n_l, t.n, t.n_train,
         (t.n_train * c.n_l) // t.n AS fl, (t.n_train * c.n_l) % t.n AS rem
  FROM c, t
),
r AS (
  SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS rk,
         n_train - sum(fl) OVER () AS leftover
  FROM q
),
k AS (SELECT label, n_l, fl + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS tr FROM r)
SELECT 'train' AS split, sum(tr)::BIGINT AS rows, sum(CASE WHEN label = 1 THEN tr ELSE 0 END)::BIGINT AS churners,
       sum(CASE WHEN label = 1 THEN tr ELSE 0 END)::DOUBLE / sum(tr) AS churn_rate FROM k
UNION ALL
SELECT 'validation', sum(n_l - tr)::BIGINT, sum(CASE WHEN label = 1 THEN n_l - tr ELSE 0 END)::BIGINT,
       sum(CASE WHEN label = 1 THEN n_l - tr ELSE 0 END)::DOUBLE / sum(n_l - tr) FROM k
"""
