"""Drift of the model inputs in live requests against the data a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.functions import utc_monday
from churnwise.operators.metrics import score_bucket
from churnwise.session import stored

#: Value buckets between one power of two and the next.
BUCKETS = 1 << 10


def with_share(counts: DataFrame, group: list[str], number: str, name: str) -> DataFrame:
    """``counts(group, value, number)`` with two shares of their group: ``name``, that of values up to
    this one, and ``name_before``, that of smaller values.

    Values are added up within narrow buckets and the buckets' totals once more, so no task
    orders a whole group.  ``counts`` must be a written table with one row per value.
    """
    counts = counts.withColumn("bucket", score_bucket(F.col("value"), BUCKETS))
    totals = counts.groupBy(*group, "bucket").agg(F.sum(number).alias("in_bucket"))
    ordered = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *group, "bucket", F.coalesce(F.sum("in_bucket").over(ordered), F.lit(0)).alias("lower"),
        F.nullif(F.sum("in_bucket").over(Window.partitionBy(*group)), F.lit(0)).alias("all"),
    )
    upto = Window.partitionBy(*group, "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    places = counts.withColumn("within", F.sum(number).over(upto)).join(totals, [*group, "bucket"])
    reached = F.col("lower") + F.col("within")
    return places.withColumn(name, reached / F.col("all")).withColumn(
        f"{name}_before", (reached - F.col(number)) / F.col("all")
    ).drop("bucket", "within", "lower", "all")


def _values(rows: DataFrame, *keys: str) -> DataFrame:
    """``keys, input, value`` of every model input; missing values are NULL."""
    named = F.arrays_zip(F.array(*map(F.lit, S.MODEL_INPUTS)).alias("input"), F.col("inputs").alias("value"))
    long = rows.select(*keys, F.inline(named))
    return long.withColumn("value", F.nanvl("value", F.lit(None).cast("double")) + F.lit(0.0))  # -0.0 is 0.0


def live_input_drift(records: DataFrame, training: DataFrame) -> DataFrame:
    """One row per week and model input, from ``records(sent_at, inputs)`` and ``training(inputs)``.

    ``max_gap`` is the greatest difference between the shares of live and of training values up to
    any x.  Between two live values the live share stands still, so it is enough to compare at each
    live value and right before it; the training data is therefore summed up once, not per week.
    """
    live = stored(
        _values(records.select(utc_monday("sent_at").alias("week"), "inputs"), "week")
        .groupBy("week", "input", "value").agg(F.count("*").alias("live")), "live-values",
    )
    past = stored(_values(training).groupBy("input", "value").agg(F.count("*").alias("past")), "training-values")

    def numbers(counts: DataFrame, side: str, *keys: str) -> DataFrame:
        known = F.when(F.col("value").isNotNull(), F.col(side))
        return counts.groupBy(*keys).agg(
            F.coalesce(F.sum(known), F.lit(0)).alias(f"{side}_values"),
            (F.sum(side) - F.coalesce(F.sum(known), F.lit(0))).alias(f"{side}_missing"),
        )

    both = past.unionByName(live.select("input", "value", F.lit(0).alias("past"))).where("value is not null")
    both = stored(both.groupBy("input", "value").agg(F.sum("past").alias("past")), "all-values")
    past_shares = with_share(both, ["input"], "past", "past_share").drop("past")
    shares = with_share(live.where("value is not null"), ["week", "input"], "live", "live_share")
    gap = F.greatest(
        F.abs(F.col("live_share") - F.col("past_share")), F.abs(F.col("live_share_before") - F.col("past_share_before"))
    )
    gaps = shares.join(past_shares, ["input", "value"]).groupBy("week", "input").agg(F.max(gap).alias("max_gap"))
    return (
        numbers(live, "live", "week", "input").join(numbers(past, "past", "input"), "input", "left")
        .join(gaps, ["week", "input"], "left")
        .select(
            "week", "input", "live_values", "live_missing", F.coalesce("past_values", F.lit(0)).alias("training_values"),
            F.coalesce("past_missing", F.lit(0)).alias("training_missing"), "max_gap",
        )
    )
