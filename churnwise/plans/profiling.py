"""Feature job and the profiles and audits of the subscriber table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.operators import audit, profile
from churnwise.operators.features import add_features
from churnwise.session import new_work_dir
from churnwise.sources.csv_io import read_featured_csv, read_raw_csv, write_csv_with_header
from churnwise.sources.snapshots import new_version, publish

log = logging.getLogger("churnwise")


def load_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw subscriber export, read with its declared schema."""
    return spark.read.schema(S.RAW_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/subscribers.parquet")


def featured_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The featured subscriber table, computed from the raw export (no files written)."""
    return add_features(load_subscribers(spark, tables_dir))


def run_feature_job(spark: SparkSession, input_path: str, output_path: str, input_format: str = "parquet") -> dict:
    """Raw subscriber export -> featured CSV folder (with a header), which must not exist yet.

    Input and output row counts are gathered with ``Observation`` during the
    single write, so the job reads its input once.  Returns the counts.
    """
    raw = (
        read_raw_csv(spark, input_path) if input_format == "csv"
        else spark.read.schema(S.RAW_SCHEMA).parquet(input_path)
    )
    seen_in = Observation("input_rows")
    seen_out = Observation("output_rows")
    featured = add_features(raw.observe(seen_in, F.count(F.lit(1)).alias("rows")))
    featured = featured.observe(seen_out, F.count(F.lit(1)).alias("rows"))
    log.info("feature job: reading %s", input_path)
    write_csv_with_header(featured, output_path)
    rows_in, rows_out = seen_in.get["rows"], seen_out.get["rows"]
    log.info("feature job: %d rows x %d columns in, %d rows x %d columns out -> %s",
             rows_in, len(raw.columns), rows_out, len(featured.columns), output_path)
    if rows_in != rows_out:
        raise RuntimeError(f"feature job changed the row count: {rows_in} in, {rows_out} out")
    return {"input_rows": rows_in, "output_rows": rows_out, "output_path": output_path}


def publish_featured(spark: SparkSession, input_path: str, folder: str, input_format: str = "parquet") -> dict:
    """Runs the feature job and replaces what readers of ``folder`` get (see ``sources.snapshots``)."""
    counts = run_feature_job(spark, input_path, new_version(folder), input_format)
    publish(spark, folder, counts["output_path"])
    return counts


def feature_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw subscriber export -> the 33-column featured table (cleaned TotalCharges, churn label and
    eleven value, service and risk features), written as CSV with a header, row counts checked,
    published in place of the last version in ``output_dir``, and read back."""
    out = output_dir or new_work_dir(spark, "featured")
    written = publish_featured(spark, f"{tables_dir.rstrip('/')}/subscribers.parquet", out)
    return read_featured_csv(spark, written["output_path"])


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the raw and the featured subscriber table."""
    raw = load_subscribers(spark, tables_dir)
    return profile.table_shape(raw, add_features(raw))


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and their percentage per churn label of the featured table."""
    return profile.class_distribution(featured_subscribers(spark, tables_dir))


def churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the binary churn label over the featured table."""
    return profile.churn_rate(featured_subscribers(spark, tables_dir))


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells (NULL, or NaN in double columns) of the featured table over all columns and
    rows."""
    return profile.missing_values(featured_subscribers(spark, tables_dir))


def imbalance_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negatives per positive of the churn label: the positive-class weight for training."""
    return profile.imbalance_ratio(featured_subscribers(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per featured column: position, modelling role, missing cells, and whether training checks for
    it."""
    return profile.column_profile(featured_subscribers(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five featured rows in a repeatable order (a top-n, not a full sort)."""
    return profile.preview(featured_subscribers(spark, tables_dir))


def churn_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate per contract x internet service x payment method, values as stored."""
    return profile.churn_rate_by_segment(load_subscribers(spark, tables_dir))


def risk_flag_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate with and without each engineered risk flag."""
    return profile.risk_flag_lift(featured_subscribers(spark, tables_dir))


def service_adoption_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate and mean monthly charge by number of services taken."""
    return profile.service_adoption_profile(featured_subscribers(spark, tables_dir))


def category_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every raw categorical value, flagged when outside the documented vocabulary (case,
    spacing, Unicode variants)."""
    return audit.category_value_audit(load_subscribers(spark, tables_dir))


def total_charges_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kinds of raw TotalCharges text the feature job turns into numbers, with counts, zero-tenure
    rows and value range."""
    return audit.total_charges_audit(load_subscribers(spark, tables_dir))


def subscriber_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with more than one raw row: exact repeats told apart from conflicting rows, with
    the columns that conflict."""
    return audit.subscriber_duplicates(load_subscribers(spark, tables_dir))
