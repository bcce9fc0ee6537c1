"""Evaluation of stored model scores on the labelled holdout.

``labelled_holdout`` is the shared input: each stored (run, customer, p)
score with the customer's churn label.  The other functions turn it into
per-run metrics and join them to the training-run register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.functions import flag
from churnwise.operators import metrics


def customer_labels(subscribers: DataFrame) -> DataFrame:
    """One row per customer: label 1 if any of its rows has Churn exactly 'Yes'."""
    return subscribers.groupBy(S.KEY).agg(F.max(flag(F.col("Churn") == "Yes")).alias("label"))


def labelled_holdout(holdout: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Stored holdout scores with the customer's label.

    Repeated holdout rows collapse first (partial aggregation map-side, so a
    heavily repeated row never reaches one task whole); scores that are NULL
    or NaN and customers absent from the subscriber table are dropped.
    """
    scores = (
        holdout.where(F.col("p").isNotNull() & ~F.isnan("p"))
        .groupBy("run_name", S.KEY)
        .agg(F.max("p").alias("p"))
    )
    return scores.join(customer_labels(subscribers), S.KEY).select("run_name", S.KEY, "label", "p")


def roc_auc(labelled: DataFrame) -> DataFrame:
    return metrics.exact_auc(labelled, ["run_name"])


def roc_auc_binned(labelled: DataFrame, bins: int = 2048) -> DataFrame:
    return metrics.binned_auc(labelled, ["run_name"], bins=bins)


def error_rate(labelled: DataFrame) -> DataFrame:
    return metrics.error_rate(labelled, ["run_name"])


def classification_report(labelled: DataFrame) -> DataFrame:
    return metrics.classification_report(labelled, ["run_name"])


def score_verdicts(labelled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Class, risk band and verdict of each stored score, strict threshold."""
    high = F.col("p") > F.lit(threshold)
    actual = F.when(F.col("label") == 1, "CHURN").otherwise("STAY")
    pred_label = F.when(high, "CHURN").otherwise("STAY")
    return labelled.select(
        "run_name", S.KEY, "p",
        metrics.predicted("p", threshold).alias("predicted"),
        F.when(high, "HIGH").otherwise("LOW").alias("risk_band"),
        actual.alias("actual"),
        pred_label.alias("predicted_label"),
        F.when(actual == pred_label, "CORRECT").otherwise("WRONG").alias("verdict"),
    )


def customer_contracts(subscribers: DataFrame) -> DataFrame:
    """A customer's Contract when all its rows agree (NULL included), else NULL."""
    return subscribers.groupBy(S.KEY).agg(
        F.when(
            (F.count("Contract") == F.count(F.lit(1))) & (F.min("Contract") == F.max("Contract")),
            F.min("Contract"),
        ).alias("contract")
    )


def segment_auc(labelled: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Exact ROC AUC per run and contract type (NULL contract a group of its own)."""
    seg = labelled.join(customer_contracts(subscribers), S.KEY)
    return metrics.exact_auc(seg, ["run_name", "contract"])


def _run_aucs(model_runs: DataFrame, aucs: DataFrame) -> DataFrame:
    return model_runs.join(aucs.select("run_name", "auc"), "run_name", "left")


def baseline_comparison(model_runs: DataFrame, aucs: DataFrame, baseline: str = "baseline") -> DataFrame:
    """Each tuning trial's AUC against the baseline run's, on the same holdout."""
    # A scalar subquery: aucs has one row per run_name.
    base = aucs.where(F.col("run_name") == baseline).select("auc").scalar()
    trials = _run_aucs(model_runs.where(F.col("kind") == "trial"), aucs)
    return trials.select(
        "run_name", "status", "auc", base.alias("baseline_auc"),
    ).withColumn("improvement", F.col("auc") - F.col("baseline_auc"))


def best_trial(model_runs: DataFrame, aucs: DataFrame) -> DataFrame:
    """The completed trial with the highest AUC (ties to the smallest name)."""
    cands = _run_aucs(
        model_runs.where((F.col("kind") == "trial") & (F.col("status") == "Completed")), aucs
    ).where(F.col("auc").isNotNull())
    return (
        cands.orderBy(F.col("auc").desc(), F.col("run_name").asc())
        .limit(1)
        .select("run_name", "tuning_job", "auc", "hyperparameters")
    )


def trial_leaderboard(model_runs: DataFrame, aucs: DataFrame) -> DataFrame:
    """All registered runs ranked by AUC (descending, then name); NULL rank without AUC."""
    runs = _run_aucs(model_runs, aucs)
    ranked = runs.where(F.col("auc").isNotNull()).selectExpr(
        "run_name", "row_number() OVER (ORDER BY auc DESC, run_name) AS rank"
    )
    return runs.join(ranked, "run_name", "left").select(
        "run_name", "kind", "status", "hyperparameters", "auc", F.col("rank").cast("int")
    )


def metrics_document(
    best: DataFrame,
    aucs: DataFrame,
    featured: DataFrame,
    training_data_location: str,
    feature_engineering_job: str = "churnwise feature job (raw subscribers -> 33-column featured table)",
    model_type: str = "binary logistic gradient-boosted trees",
    baseline: str = "baseline",
) -> DataFrame:
    """The one-row model metrics document: AUCs, gain, winning parameters,
    lineage and class balance (over all subscriber rows, repeats included)."""
    balance = featured.agg(
        F.count_if(F.col(S.LABEL) == 0).alias("negative_class"),
        F.count_if(F.col(S.LABEL) == 1).alias("positive_class"),
    )
    # Scalar subqueries: aucs has one row per run and best at most one row.
    base = aucs.where(F.col("run_name") == baseline).select("auc").scalar()
    top = best.select(F.struct("auc", "hyperparameters", "run_name")).scalar()
    one = balance.select(
        "negative_class", "positive_class",
        base.alias("baseline_auc"),
        top.getField("auc").alias("validation_auc"),
        top.getField("hyperparameters").alias("hyperparameters"),
        top.getField("run_name").alias("training_job"),
    )

    def metric(c):
        return F.struct(F.col(c).cast("double").alias("value"), F.lit(0.0).alias("standard_deviation"))

    return one.select(
        F.struct(
            metric("validation_auc").alias("validation_auc"),
            metric("baseline_auc").alias("baseline_auc"),
            F.struct(
                (F.col("validation_auc") - F.col("baseline_auc")).alias("value"),
                F.lit(0.0).alias("standard_deviation"),
            ).alias("improvement"),
        ).alias("binary_classification_metrics"),
        "hyperparameters",
        "training_job",
        F.lit(training_data_location).alias("training_data_location"),
        F.lit(feature_engineering_job).alias("feature_engineering_job"),
        F.lit(model_type).alias("model_type"),
        F.lit(S.LABEL).alias("target_variable"),
        F.struct(
            F.col("negative_class").cast("bigint").alias("negative_class"),
            F.col("positive_class").cast("bigint").alias("positive_class"),
            F.try_divide(F.col("negative_class").cast("double"), F.col("positive_class")).alias("scale_pos_weight"),
        ).alias("class_balance"),
    )


LABELLED_HOLDOUT_SQL = """
WITH labels AS (
  SELECT customerID, max(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END)::INTEGER AS label
  FROM subscribers GROUP BY customerID
),
h AS (
  SELECT DISTINCT run_name, customerID, p FROM holdout_scores WHERE p IS NOT NULL AND NOT isnan(p)
)
SELECT h.run_name, h.customerID, labels.label, h.p FROM h JOIN labels USING (customerID)
"""

_AUC_BODY = """
, d AS (
  SELECT {g}, p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM lh GROUP BY {g}, p
),
r AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY {g} ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM d
)
SELECT {g}, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0))::DOUBLE / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS auc
FROM r GROUP BY {g}
"""


def auc_sql(labelled_sql: str, group: str) -> str:
    """Reference SQL of the exact AUC per group over a labelled-score query."""
    return f"WITH lh AS ({labelled_sql})" + _AUC_BODY.format(g=group)


ROC_AUC_SQL = auc_sql(LABELLED_HOLDOUT_SQL, "run_name")

ERROR_RATE_SQL = f"""
WITH lh AS ({LABELLED_HOLDOUT_SQL})
SELECT run_name, count(*)::BIGINT AS rows,
       (count(*) FILTER (WHERE (CASE WHEN p > 0.5 THEN 1 ELSE 0 END) <> label))::BIGINT AS errors,
       (count(*) FILTER (WHERE (CASE WHEN p > 0.5 THEN 1 ELSE 0 END) <> label))::DOUBLE / count(*) AS error_rate
FROM lh GROUP BY run_name
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH lh AS ({LABELLED_HOLDOUT_SQL}),
c AS (
  SELECT run_name,
         count(*) FILTER (WHERE label = 1 AND p > 0.5) AS tp,
         count(*) FILTER (WHERE label = 0 AND p > 0.5) AS fp,
         count(*) FILTER (WHERE label = 1 AND NOT p > 0.5) AS fn,
         count(*) FILTER (WHERE label = 0 AND NOT p > 0.5) AS tn
  FROM lh GROUP BY run_name
),
k AS (
  SELECT run_name, tp, fp, fn, tn, tp + fp + fn + tn AS n,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE ELSE 0.0 END AS p1,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE ELSE 0.0 END AS r1,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn)::DOUBLE ELSE 0.0 END AS p0,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp)::DOUBLE ELSE 0.0 END AS r0
  FROM c
),
f AS (
  SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1,
            CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0
  FROM k
)
SELECT run_name, '0' AS "row", p0 AS precision, r0 AS recall, f0 AS f1, (tn + fp)::BIGINT AS support FROM f
UNION ALL SELECT run_name, '1', p1, r1, f1, (tp + fn)::BIGINT FROM f
UNION ALL SELECT run_name, 'accuracy', NULL, NULL, (tp + tn) / n::DOUBLE, n::BIGINT FROM f
UNION ALL SELECT run_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT run_name, 'weighted avg', (p0 * (tn + fp) + p1 * (tp + fn)) / n::DOUBLE,
       (r0 * (tn + fp) + r1 * (tp + fn)) / n::DOUBLE, (f0 * (tn + fp) + f1 * (tp + fn)) / n::DOUBLE, n::BIGINT FROM f
"""

SCORE_VERDICTS_SQL = f"""
WITH lh AS ({LABELLED_HOLDOUT_SQL})
SELECT run_name, customerID, p, CASE WHEN p > 0.5 THEN 1 ELSE 0 END::INTEGER AS predicted,
       CASE WHEN p > 0.5 THEN 'HIGH' ELSE 'LOW' END AS risk_band,
       CASE WHEN label = 1 THEN 'CHURN' ELSE 'STAY' END AS actual,
       CASE WHEN p > 0.5 THEN 'CHURN' ELSE 'STAY' END AS predicted_label,
       CASE WHEN (label = 1) = (p > 0.5) THEN 'CORRECT' ELSE 'WRONG' END AS verdict
FROM lh
"""

SEGMENT_AUC_SQL = f"""
WITH contracts AS (
  SELECT customerID, CASE WHEN count(Contract) = count(*) AND min(Contract) = max(Contract)
                          THEN min(Contract) END AS contract
  FROM subscribers GROUP BY customerID
),
lh AS (
  SELECT l.run_name, c.contract, l.label, l.p FROM ({LABELLED_HOLDOUT_SQL}) l JOIN contracts c USING (customerID)
)""" + _AUC_BODY.format(g="run_name, contract").replace("PARTITION BY run_name, contract", "PARTITION BY run_name, contract")

BASELINE_COMPARISON_SQL = f"""
WITH auc AS ({ROC_AUC_SQL}),
base AS (SELECT auc AS baseline_auc FROM auc WHERE run_name = 'baseline')
SELECT m.run_name, m.status, a.auc, (SELECT baseline_auc FROM base) AS baseline_auc,
       a.auc - (SELECT baseline_auc FROM base) AS improvement
FROM model_runs m LEFT JOIN auc a USING (run_name)
WHERE m.kind = 'trial'
"""

BEST_TRIAL_SQL = f"""
WITH auc AS ({ROC_AUC_SQL})
SELECT m.run_name, m.tuning_job, a.auc, m.hyperparameters
FROM model_runs m JOIN auc a USING (run_name)
WHERE m.kind = 'trial' AND m.status = 'Completed' AND a.auc IS NOT NULL
ORDER BY a.auc DESC, m.run_name LIMIT 1
"""

TRIAL_LEADERBOARD_SQL = f"""
WITH auc AS ({ROC_AUC_SQL}),
j AS (SELECT m.run_name, m.kind, m.status, m.hyperparameters, a.auc FROM model_runs m LEFT JOIN auc a USING (run_name))
SELECT run_name, kind, status, hyperparameters, auc,
       CASE WHEN auc IS NOT NULL THEN
         (row_number() OVER (PARTITION BY auc IS NULL ORDER BY auc DESC, run_name))::INTEGER END AS rank
FROM j
"""
