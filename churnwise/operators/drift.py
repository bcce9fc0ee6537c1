"""Drift of live scores against the scores a model got on its holdout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions import utc_monday
from churnwise.operators.metrics import null_safe_join, score_bucket
from churnwise.operators.traffic import pair_records
from churnwise.session import stored

#: Score buckets between one power of two and the next.
BUCKETS = 1 << 12


def live_scores_by_week(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """``model_name, week, p`` of every paired record with a usable score.  Weeks start on
    Monday, in UTC, by the time the request was sent."""
    sent = requests.select("request_id", utc_monday("sent_at").alias("week"))
    usable = pair_records(requests, responses).where("paired and p is not null and not isnan(p)")
    return usable.join(sent, "request_id").select("model_name", "week", "p")


def live_score_drift(requests: DataFrame, responses: DataFrame, holdout: DataFrame) -> DataFrame:
    """One row per model and week: ``live_`` and ``holdout_`` ``count``, ``mean`` and ``deciles``, and
    ``max_gap``, the greatest difference between the shares of scores up to any x.

    Equal scores are counted before any ordering.  Distinct scores are ordered within
    narrow buckets only, and running sums over the buckets' totals place them in their
    model and week, so no task holds all scores of a busy model.
    """
    live = live_scores_by_week(requests, responses).groupBy("model_name", "week", "p").agg(F.count("*").alias("live"))
    past = (
        holdout.dropDuplicates().where("p is not null and not isnan(p)")
        .groupBy(F.col("run_name").alias("model_name"), "p").agg(F.count("*").alias("holdout"))
    )
    weeks = live.select("model_name", "week").distinct()
    counts = live.withColumn("holdout", F.lit(0)).unionByName(
        weeks.join(past, "model_name").withColumn("live", F.lit(0))
    ).groupBy("model_name", "week", "p").agg(F.sum("live").alias("live"), F.sum("holdout").alias("holdout"))
    counts = stored(counts.withColumn("bucket", score_bucket(F.col("p"), BUCKETS)), "score-counts")
    bucket = ["model_name", "week", "bucket"]
    totals = counts.groupBy(*bucket).agg(F.sum("live").alias("live"), F.sum("holdout").alias("holdout"))
    group = Window.partitionBy("model_name", "week")
    lower = group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*bucket).orderBy("p").rowsBetween(Window.unboundedPreceding, 0)
    sides = ("live", "holdout")
    placed = totals.select(
        *bucket, *[F.sum(side).over(group).alias(f"{side}_count") for side in sides],
        *[F.coalesce(F.sum(side).over(lower), F.lit(0)).alias(f"{side}_lower") for side in sides],
    )
    within = counts.select("*", *[F.sum(side).over(upto).alias(f"{side}_within") for side in sides])
    counts = null_safe_join(within, placed, bucket)
    for side in sides:
        counts = counts.withColumn(f"{side}_upto", F.col(f"{side}_lower") + F.col(f"{side}_within"))

    def decile(side: str, k: int):
        reached = (F.col(side) > 0) & (10 * F.col(f"{side}_upto") >= k * F.col(f"{side}_count"))
        return F.min(F.when(reached, F.col("p")))

    def summary(side: str) -> list:
        return [
            F.max(f"{side}_count").alias(f"{side}_count"),
            (F.sum(F.col("p") * F.col(side)) / F.nullif(F.max(f"{side}_count"), F.lit(0))).alias(f"{side}_mean"),
            F.array(*[decile(side, k) for k in range(1, 10)]).alias(f"{side}_deciles"),
        ]

    gap = F.abs(
        F.col("live_upto") / F.col("live_count") - F.col("holdout_upto") / F.nullif(F.col("holdout_count"), F.lit(0))
    )
    drift = counts.groupBy("model_name", "week").agg(*summary("live"), *summary("holdout"), F.max(gap).alias("max_gap"))
    return drift.withColumn("holdout_deciles", F.when(F.col("holdout_count") > 0, F.col("holdout_deciles")))
