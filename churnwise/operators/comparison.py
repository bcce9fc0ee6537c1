"""Whether one model really ranks customers better than another (DeLong, DeLong and
Clarke-Pearson, "Comparing the areas under two or more correlated ROC curves", 1988)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.holdout import LABELLED_HOLDOUT_SQL
from churnwise.operators.metrics import score_bucket
from churnwise.session import stored

#: Score buckets between one power of two and the next.
BUCKETS = 1 << 12


def placements(scored: DataFrame, group: list[str]) -> DataFrame:
    """``group, p, churner_place, stayer_place, churners, stayers`` for every distinct score.

    A churner's place is the share of the group's stayers with a lower score, a stayer's the
    share of churners with a higher one; equal scores count half.  Scores are counted within
    narrow buckets and the buckets' totals added up, so no task ranks a whole group.
    """
    churner = F.col("label") == 1
    counts = stored(scored.groupBy(*group, score_bucket(F.col("p"), BUCKETS).alias("bucket"), "p").agg(
        F.count_if(churner).alias("yes"), F.count_if(~churner).alias("no")
    ), "score-counts")
    earlier = Window.partitionBy(*group, "bucket").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    lower = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    totals = counts.groupBy(*group, "bucket").agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
    totals = totals.select(
        *group, "bucket", F.sum("all_yes").over(whole).alias("churners"), F.sum("all_no").over(whole).alias("stayers"),
        *[F.coalesce(F.sum(f"all_{side}").over(lower), F.lit(0)).alias(f"lower_{side}") for side in ("yes", "no")],
    )
    below = {side: F.col(f"lower_{side}") + F.coalesce(F.sum(side).over(earlier), F.lit(0)) for side in ("yes", "no")}
    higher = F.col("churners") - below["yes"] - F.col("yes")
    return counts.join(totals, [*group, "bucket"]).select(
        *group, "p", "churners", "stayers",
        F.try_divide(below["no"] + F.col("no") / 2, "stayers").alias("churner_place"),
        F.try_divide(higher + F.col("yes") / 2, "churners").alias("stayer_place"),
    )


def auc_gain_interval(model_runs: DataFrame, labelled: DataFrame, baseline: str = "baseline") -> DataFrame:
    """Each trial's gain in ROC AUC over the baseline run, with its standard error and 95%
    interval, from the customers that both runs scored.

    A customer's shift is its place under the trial less that under the baseline.  The mean
    shift of the churners is the gain; the spread of both classes' shifts gives the error.
    """
    trials = model_runs.where("kind = 'trial'").select("run_name")
    base = labelled.where(F.col("run_name") == baseline).select("customerID", F.col("p").alias("base_p"))
    both = stored(
        labelled.join(F.broadcast(trials), "run_name", "left_semi").join(base, "customerID"), "scored-by-both"
    )
    sides = both.select("run_name", "label", F.inline(F.array(
        F.struct(F.lit("trial").alias("side"), F.col("p").alias("p")),
        F.struct(F.lit("baseline").alias("side"), F.col("base_p").alias("p")),
    )))
    places = stored(placements(sides, ["run_name", "side"]), "placements")

    def places_of(side: str, score: str) -> DataFrame:
        place = F.struct("churner_place", "stayer_place").alias(side)
        return places.where(F.col("side") == side).select("run_name", F.col("p").alias(score), place)

    def shift(column: str) -> Column:
        return F.col(f"trial.{column}") - F.col(f"baseline.{column}")

    # Few customers share a pair of scores, but where many do, they are one row from here on.
    pairs = both.groupBy("run_name", "label", "p", "base_p").agg(F.count("*").alias("n"))
    shifts = (
        pairs.join(places_of("trial", "p"), ["run_name", "p"]).join(places_of("baseline", "base_p"), ["run_name", "base_p"])
        .select("run_name", "label", "n", F.when(F.col("label") == 1, shift("churner_place"))
                .otherwise(shift("stayer_place")).alias("shift"))
    )
    x, n = F.col("shift"), F.col("n")
    classes = shifts.groupBy("run_name", "label").agg(
        F.sum("n").alias("n"), (F.sum(n * x) / F.sum(n)).alias("mean"), F.sum(n * x * x).alias("squares")
    ).withColumn("error", F.when(F.col("n") > 1, F.greatest(
        F.lit(0.0), F.col("squares") - F.col("n") * F.col("mean") * F.col("mean")) / (F.col("n") - 1) / F.col("n")))

    def of(label: int, column: str) -> Column:
        return F.max(F.when(F.col("label") == label, F.col(column)))

    found = classes.groupBy("run_name").agg(
        of(1, "n").alias("churners"), of(0, "n").alias("stayers"), of(1, "mean").alias("gain"),
        F.sqrt(of(1, "error") + of(0, "error")).alias("std_error"),
    )
    return trials.join(found, "run_name", "left").select(
        "run_name", F.coalesce("churners", F.lit(0)).alias("churners"), F.coalesce("stayers", F.lit(0)).alias("stayers"),
        "gain", "std_error", (F.col("gain") - 1.96 * F.col("std_error")).alias("low"),
        (F.col("gain") + 1.96 * F.col("std_error")).alias("high"),
    )


AUC_GAIN_INTERVAL_SQL = f"""
WITH holdout AS ({LABELLED_HOLDOUT_SQL}),
both_runs AS (SELECT t.run_name, customerID, t.label, t.p, b.p AS base_p FROM holdout t
              JOIN holdout b USING (customerID) JOIN model_runs r ON r.run_name = t.run_name AND r.kind = 'trial'
              WHERE b.run_name = 'baseline'),
shifts AS (
  SELECT a.run_name, a.customerID, any_value(a.label) AS label,
         avg((CASE WHEN o.p = a.p THEN 0.5 WHEN (o.p < a.p) = (a.label = 1) THEN 1 ELSE 0 END)
           - (CASE WHEN o.base_p = a.base_p THEN 0.5 WHEN (o.base_p < a.base_p) = (a.label = 1) THEN 1 ELSE 0 END)) AS shift
  FROM both_runs a JOIN both_runs o ON a.run_name = o.run_name AND a.label <> o.label GROUP BY 1, 2),
sizes AS (SELECT run_name, count(*) FILTER (label = 1) AS churners, count(*) FILTER (label = 0) AS stayers
          FROM both_runs GROUP BY 1),
g AS (SELECT run_name, avg(shift) FILTER (label = 1) AS gain,
             sqrt(var_samp(shift) FILTER (label = 1) / count(*) FILTER (label = 1)
                + var_samp(shift) FILTER (label = 0) / count(*) FILTER (label = 0)) AS std_error
      FROM shifts GROUP BY 1)
SELECT r.run_name, coalesce(churners, 0)::BIGINT AS churners, coalesce(stayers, 0)::BIGINT AS stayers, gain, std_error,
       gain - 1.96 * std_error AS low, gain + 1.96 * std_error AS high
FROM model_runs r LEFT JOIN sizes USING (run_name) LEFT JOIN g USING (run_name) WHERE r.kind = 'trial'
"""
