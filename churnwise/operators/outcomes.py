"""What became of customers, from a late feed of churn reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.functions import flag, utc_monday
from churnwise.operators import metrics
from churnwise.operators.holdout import auc_sql
from churnwise.operators.traffic import PAIRED_RECORDS_SQL

_DAY = 86_400_000_000  # microseconds


def latest_reports(reports: DataFrame) -> DataFrame:
    """``customerID, churned_at`` by each customer's latest report: the one with the greatest
    ``reported_at``, then the later date, any date before NULL.  NULL withdraws a report."""
    latest = F.max(F.struct("reported_at", "churned_at"))
    return reports.groupBy(S.KEY).agg(latest.alias("latest")).select(S.KEY, "latest.churned_at")


def churn_label_lag(reports: DataFrame) -> DataFrame:
    """How many days after customers leave the first report arrives.

    Returns ``lag_days, customers, comparable, share_known`` for every lag that occurs.  The table
    ends at its last report, so recent leavers can only show short lags.  A lag is therefore
    compared among those who left early enough to show it, and ``share_known``, the share of
    leavers known after so many days, is the product over all longer lags
    (the product-limit estimator in reversed time).
    """
    end = reports.select(F.max("reported_at")).scalar()
    dated = F.min(F.when(F.col("churned_at").isNotNull(), F.col("reported_at")))
    customers = reports.groupBy(S.KEY).agg(
        F.max(F.struct("reported_at", "churned_at")).alias("latest"), dated.alias("first_report")
    ).where("latest.churned_at is not null")
    left = F.unix_micros("latest.churned_at")
    lag = F.greatest(F.lit(0), F.ceil((F.unix_micros("first_report") - left) / _DAY)).cast("int")
    seen = F.floor((F.unix_micros(end) - left) / _DAY).cast("int")
    # From here on there is one row per day, whatever the number of customers.
    days = customers.select(lag.alias("lag"), seen.alias("seen")).where("lag <= seen").select(F.inline(F.array(
        F.struct(F.col("lag").alias("lag_days"), F.lit(1).alias("lagged"), F.lit(0).alias("gone")),
        F.struct((F.col("seen") + 1).alias("lag_days"), F.lit(0).alias("lagged"), F.lit(1).alias("gone")),
    ))).groupBy("lag_days").agg(F.sum("lagged").alias("customers"), F.sum("gone").alias("gone"))
    upto = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0)
    lags = days.withColumn("comparable", F.sum(F.col("customers") - F.col("gone")).over(upto)).where("customers > 0")
    longer = Window.orderBy("lag_days").rowsBetween(1, Window.unboundedFollowing)
    kept = F.collect_list(1 - F.col("customers") / F.col("comparable")).over(longer)
    share = F.aggregate(kept, F.lit(1.0), lambda product, part: product * part)
    return lags.select("lag_days", "customers", "comparable", share.alias("share_known"))


def live_outcome_auc(outcomes: DataFrame) -> DataFrame:
    """``model_name, week, requests, churned, auc`` over scored requests ``(model_name, sent_at, p,
    churned_at)``.  Requests without a usable score, or sent after the customer had left, are dropped."""
    usable = F.col("p").isNotNull() & ~F.isnan("p")
    there = F.col("churned_at").isNull() | (F.col("sent_at") < F.col("churned_at"))
    labelled = outcomes.where(usable & there).select(
        "model_name", utc_monday("sent_at").alias("week"), flag(F.col("churned_at").isNotNull()).alias("label"), "p"
    )
    return metrics.exact_auc(labelled, ["model_name", "week"]).select(
        "model_name", "week", (F.col("positives") + F.col("negatives")).alias("requests"),
        F.col("positives").alias("churned"), "auc",
    )


CHURN_LABEL_LAG_SQL = """
WITH c AS (
  SELECT customerID, min(reported_at) FILTER (churned_at IS NOT NULL) AS first_report
  FROM churn_reports GROUP BY 1),
latest AS (SELECT customerID, churned_at FROM churn_reports
           QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY reported_at DESC, churned_at DESC NULLS LAST) = 1),
d AS (
  SELECT greatest(0, ceil((epoch_us(first_report) - epoch_us(churned_at)) / 86400000000))::INTEGER AS lag,
         floor(((SELECT max(epoch_us(reported_at)) FROM churn_reports) - epoch_us(churned_at)) / 86400000000)::INTEGER AS seen
  FROM latest JOIN c USING (customerID) WHERE churned_at IS NOT NULL),
k AS (SELECT * FROM d WHERE lag <= seen),
l AS (SELECT lag AS lag_days, count(*) AS customers,
             (SELECT count(*) FROM k o WHERE o.lag <= k.lag AND k.lag <= o.seen) AS comparable FROM k GROUP BY lag)
SELECT lag_days, customers, comparable,
       coalesce((SELECT product(1 - customers::DOUBLE / comparable) FROM l o WHERE o.lag_days > l.lag_days), 1.0) AS share_known
FROM l
"""

LIVE_OUTCOME_AUC_SQL = f"""
SELECT model_name, week, (positives + negatives)::BIGINT AS requests, positives AS churned, auc FROM ({auc_sql(f"""
  SELECT model_name, date_trunc('week', q.sent_at AT TIME ZONE 'UTC')::DATE AS week,
         (churned_at IS NOT NULL)::INTEGER AS label, v AS p
  FROM ({PAIRED_RECORDS_SQL}) pr JOIN score_requests q USING (request_id)
  LEFT JOIN (SELECT customerID AS id, churned_at FROM churn_reports QUALIFY row_number() OVER (
               PARTITION BY customerID ORDER BY reported_at DESC, churned_at DESC NULLS LAST) = 1) ON id = pr.customerID
  WHERE records = 1 AND paired AND v IS NOT NULL AND NOT isnan(v) AND pr.customerID IS NOT NULL
    AND (churned_at IS NULL OR q.sent_at < churned_at)
""", "model_name, week")}) a
"""
