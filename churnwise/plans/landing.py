"""Landing jobs: parse arriving subscriber files, quarantine bad lines,
inventory the files and encode the new rows."""

from __future__ import annotations

import logging
from datetime import datetime, time, timedelta, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.operators import daily_profile
from churnwise.operators import dictionary as D
from churnwise.operators import landing as L
from churnwise.operators.features import add_features
from churnwise.plans.profiling import load_subscribers
from churnwise.session import new_work_dir, read_table, stored
from churnwise.sources.csv_io import read_featured_csv, write_csv_with_header
from churnwise.sources.snapshots import new_version, publish

log = logging.getLogger("churnwise")


def parse_landing(lines: DataFrame) -> DataFrame:
    """Landing lines -> classified, split and typed data lines with the reason a line is set aside."""
    return L.parse_lines(L.annotate_lines(lines))


def run_landing_ingest(lines: DataFrame, raw_dir: str, quarantine_dir: str) -> dict:
    """Appends accepted rows to the raw subscriber folder and rejected lines
    to the quarantine folder.  The parse is persisted once and feeds both
    writes, so the landing lines are read and split a single time."""
    parsed = parse_landing(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        L.accepted_rows(parsed).write.mode("append").parquet(raw_dir)
        L.rejected_lines(parsed).write.mode("append").parquet(quarantine_dir)
        counts = {r["ok"]: r["n"] for r in
                  parsed.groupBy((F.col("reason").isNull()).alias("ok")).agg(F.count(F.lit(1)).alias("n")).collect()}
    finally:
        parsed.unpersist()
    log.info("landing ingest: %d accepted -> %s, %d rejected -> %s",
             counts.get(True, 0), raw_dir, counts.get(False, 0), quarantine_dir)
    return {"accepted": counts.get(True, 0), "rejected": counts.get(False, 0)}


def landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parses the landing files into typed raw subscriber rows (appended to a fresh folder) and sets
    malformed lines aside; returns the accepted rows."""
    out = new_work_dir(spark, "landing")
    run_landing_ingest(read_table(spark, tables_dir, "landing_lines"), f"{out}/raw", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/raw").select("file_name", "line_no", *S.RAW_COLUMNS)


def landing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines that cannot become subscriber rows, with the first failed check, for
    quarantine."""
    return L.rejected_lines(parse_landing(read_table(spark, tables_dir, "landing_lines")))


def landing_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed file: line counts, header form, line endings, business date, arrival
    window and the earlier file it repeats."""
    return L.file_inventory(read_table(spark, tables_dir, "landing_lines"))


def category_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code dictionary of the categorical model inputs over the subscriber table: every value
    with its 0-based code in sorted order."""
    return D.category_dictionary(load_subscribers(spark, tables_dir))


def encode_landing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of the landed rows' categorical fields under the dictionary of
    the existing subscriber table; unseen values get a reserved code."""
    rows = L.accepted_rows(parse_landing(read_table(spark, tables_dir, "landing_lines")))
    return D.with_codes(
        D.long_categories(rows, ["file_name", "line_no"]), D.category_dictionary(load_subscribers(spark, tables_dir))
    )


def merge_landed(subscribers: DataFrame, parsed: DataFrame) -> DataFrame:
    """Subscriber rows with every landed customer replaced or added by its newest accepted row.

    Newest is the latest arrival, then the greater file name and line number.  A
    maximum finds it, so a customer that lands very often is no burden."""
    landed = parsed.where("reason is null").groupBy(S.KEY).agg(
        F.max_by(F.struct(*[c for c in S.RAW_COLUMNS if c != S.KEY]), F.struct("arrived_at", "file_name", "line_no")).alias("row")
    ).select(S.KEY, "row.*").select(*S.RAW_COLUMNS)
    kept = subscribers.join(landed, S.KEY, "left_anti").select(*S.RAW_COLUMNS)
    return kept.unionByName(landed)


def merged_subscribers(spark: SparkSession, tables_dir: str, quarantine_dir: str) -> DataFrame:
    """The subscriber table with all landed rows merged in, as a written table; rejected lines go
    to ``quarantine_dir``."""
    parsed = stored(parse_landing(read_table(spark, tables_dir, "landing_lines")), "landed")
    L.rejected_lines(parsed).write.parquet(quarantine_dir)
    subscribers = load_subscribers(spark, tables_dir)
    merged = stored(merge_landed(subscribers, parsed), "merged")
    landed = parsed.where("reason is null").select(S.KEY).distinct()
    replaced = subscribers.select(S.KEY).distinct().join(landed, S.KEY, "left_semi").count()
    new, rows = landed.count(), merged.count()
    log.info("refresh: %d customers replaced, %d added, %d rows kept", replaced, new - replaced, rows - new)
    return merged


def feature_job_from_landing(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The nightly refresh: newly landed rows merged into the subscriber table, then the feature
    job.  The featured table is written as CSV, published in place of the last refresh in
    ``output_dir``, and read back."""
    out = output_dir or new_work_dir(spark, "refresh")
    version = new_version(out)
    merged = merged_subscribers(spark, tables_dir, f"{version}-quarantine")
    write_csv_with_header(add_features(merged), version)
    publish(spark, out, version)
    return read_featured_csv(spark, version)


def incremental_profile(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Summarises the landed days that ``store_dir`` lacks, from their own lines, and returns the
    profile of all landed rows up to each day from the stored summaries."""
    store = store_dir or new_work_dir(spark, "daily-profile")
    last = daily_profile.last_day(spark, store)
    lines = read_table(spark, tables_dir, "landing_lines")
    if last is not None:  # reaches the scan as a filter on the arrival time
        next_midnight = datetime.combine(last + timedelta(days=1), time(), timezone.utc)
        lines = lines.where(F.col("arrived_at") >= F.lit(next_midnight))
    accepted = parse_landing(lines).where("reason is null")
    daily_profile.add_days(accepted.select(daily_profile.day_of("arrived_at").alias("day"), *S.RAW_COLUMNS), store)
    return daily_profile.profile_to_date(daily_profile.stored_summaries(spark, store))
