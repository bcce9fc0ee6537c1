"""Data-quality audits of the raw subscriber export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.functions import DECIMAL_PATTERN
from churnwise.operators.metrics import null_safe_join
from churnwise.session import stored


def category_value_audit(raw: DataFrame) -> DataFrame:
    """Counts of every value of each categorical column, flagged against the
    documented vocabulary (exact match: case, spaces and Unicode form count).

    The 16 columns are unpivoted with ``stack``; the aggregation right after it
    is partial per task, so only (column, value) partial counts are shuffled.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in S.AUDITED_COLUMNS)
    long = raw.select(F.expr(f"stack({len(S.AUDITED_COLUMNS)}, {pairs}) AS (column, value)"))
    expected = F.lit(False)
    for c in S.AUDITED_COLUMNS:
        expected = F.when(F.col("column") == c, F.col("value").isin(S.VOCABULARY[c])).otherwise(expected)
    return (
        long.groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("expected", F.coalesce(expected, F.lit(False)))
    )


def total_charges_kind(text):
    return (
        F.when(text.isNull(), "null")
        .when(text == " ", "single_space")
        .when(text.rlike(DECIMAL_PATTERN), "number")
        .when((text == "") | text.rlike(r"^  +\z"), "blank")
        .otherwise("other")
    )


def total_charges_audit(raw: DataFrame) -> DataFrame:
    """Kinds of raw TotalCharges text with their counts and numeric range."""
    tc = F.col("TotalCharges")
    value = F.when(tc.rlike(DECIMAL_PATTERN), tc.try_cast("double"))
    return (
        raw.select(total_charges_kind(tc).alias("kind"), F.col("tenure"), value.alias("v"))
        .groupBy("kind")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("tenure") == 0).alias("zero_tenure_rows"),
            F.min("v").alias("min_value"),
            F.max("v").alias("max_value"),
        )
    )


def subscriber_duplicates(raw: DataFrame) -> DataFrame:
    """Customers with more than one row: exact repeats versus conflicts.

    Most customers have one row, so ids are counted first and only the rows of
    repeated ones are compared.  The ids of those are stored: Spark knows their
    size then, and shuffles the rows to them only if they are too many to broadcast.

    Two aggregations follow, both with map-side combining: first identical rows
    collapse to (row, count) -- grouping treats NULL = NULL and NaN = NaN --
    then per customer the distinct rows are counted and each column is tested
    for disagreement (min != max, or some but not all values NULL).  A
    customer holding a large share of the rows never lands whole in one task
    before partial aggregation has shrunk it.
    """
    cols = S.RAW_COLUMNS
    repeated = stored(raw.groupBy(S.KEY).count().where("count > 1").select(S.KEY), "repeated-customers")
    rows = null_safe_join(raw, repeated, [S.KEY], "left_semi")
    distinct_rows = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    aggs = [F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")]
    differs = []
    for c in cols[1:]:
        aggs += [
            F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"),
            F.count(c).alias(f"cnt_{c}"),
        ]
        differs.append(F.when(
            (F.col(f"min_{c}") != F.col(f"max_{c}"))
            | ((F.col(f"cnt_{c}") > 0) & (F.col(f"cnt_{c}") < F.col("distinct_rows"))),
            F.lit(c),
        ))
    return distinct_rows.groupBy(S.KEY).agg(*aggs).select(
        S.KEY,
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.col("distinct_rows") > 1).alias("conflicting"),
        F.filter(F.array(*differs), lambda x: x.isNotNull()).alias("conflict_columns"),
    )


_AUDIT_UNION = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS value FROM subscribers" for c in S.AUDITED_COLUMNS
)

CATEGORY_VALUE_AUDIT_SQL = f"""
WITH u AS (
  {_AUDIT_UNION}
),
vocab("column", value) AS (VALUES
  ('gender','Female'),('gender','Male'),
  ('Partner','Yes'),('Partner','No'),('Dependents','Yes'),('Dependents','No'),
  ('PhoneService','Yes'),('PhoneService','No'),('PaperlessBilling','Yes'),('PaperlessBilling','No'),
  ('Churn','Yes'),('Churn','No'),
  ('MultipleLines','Yes'),('MultipleLines','No'),('MultipleLines','No phone service'),
  ('InternetService','Fiber optic'),('InternetService','DSL'),('InternetService','No'),
  ('OnlineSecurity','Yes'),('OnlineSecurity','No'),('OnlineSecurity','No internet service'),
  ('OnlineBackup','Yes'),('OnlineBackup','No'),('OnlineBackup','No internet service'),
  ('DeviceProtection','Yes'),('DeviceProtection','No'),('DeviceProtection','No internet service'),
  ('TechSupport','Yes'),('TechSupport','No'),('TechSupport','No internet service'),
  ('StreamingTV','Yes'),('StreamingTV','No'),('StreamingTV','No internet service'),
  ('StreamingMovies','Yes'),('StreamingMovies','No'),('StreamingMovies','No internet service'),
  ('Contract','Month-to-month'),('Contract','One year'),('Contract','Two year'),
  ('PaymentMethod','Electronic check'),('PaymentMethod','Mailed check'),
  ('PaymentMethod','Bank transfer'),('PaymentMethod','Credit card'))
SELECT u."column", u.value, count(*)::BIGINT AS rows,
       bool_or(v.value IS NOT NULL) AS expected
FROM u LEFT JOIN vocab v ON u."column" = v."column" AND u.value = v.value
GROUP BY u."column", u.value
"""

TOTAL_CHARGES_AUDIT_SQL = """
WITH k AS (
  SELECT CASE WHEN TotalCharges IS NULL THEN 'null'
              WHEN TotalCharges = ' ' THEN 'single_space'
              WHEN regexp_full_match(TotalCharges, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'number'
              WHEN TotalCharges = '' OR regexp_full_match(TotalCharges, '  +') THEN 'blank'
              ELSE 'other' END AS kind, tenure, TotalCharges
  FROM subscribers
)
SELECT kind, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE tenure = 0))::BIGINT AS zero_tenure_rows,
       min(CASE WHEN kind = 'number' THEN TotalCharges::DOUBLE END) AS min_value,
       max(CASE WHEN kind = 'number' THEN TotalCharges::DOUBLE END) AS max_value
FROM k GROUP BY kind
"""

SUBSCRIBER_DUPLICATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM subscribers),
n AS (SELECT customerID, count(*)::BIGINT AS rows FROM subscribers GROUP BY customerID HAVING count(*) > 1),
c AS (
  SELECT customerID, count(*)::BIGINT AS distinct_rows,
    list_filter([
      CASE WHEN count(DISTINCT gender) + max(gender IS NULL)::INT > 1 THEN 'gender' END,
      CASE WHEN count(DISTINCT SeniorCitizen) + max(SeniorCitizen IS NULL)::INT > 1 THEN 'SeniorCitizen' END,
      CASE WHEN count(DISTINCT Partner) + max(Partner IS NULL)::INT > 1 THEN 'Partner' END,
      CASE WHEN count(DISTINCT Dependents) + max(Dependents IS NULL)::INT > 1 THEN 'Dependents' END,
      CASE WHEN count(DISTINCT tenure) + max(tenure IS NULL)::INT > 1 THEN 'tenure' END,
      CASE WHEN count(DISTINCT PhoneService) + max(PhoneService IS NULL)::INT > 1 THEN 'PhoneService' END,
      CASE WHEN count(DISTINCT MultipleLines) + max(MultipleLines IS NULL)::INT > 1 THEN 'MultipleLines' END,
      CASE WHEN count(DISTINCT InternetService) + max(InternetService IS NULL)::INT > 1 THEN 'InternetService' END,
      CASE WHEN count(DISTINCT OnlineSecurity) + max(OnlineSecurity IS NULL)::INT > 1 THEN 'OnlineSecurity' END,
      CASE WHEN count(DISTINCT OnlineBackup) + max(OnlineBackup IS NULL)::INT > 1 THEN 'OnlineBackup' END,
      CASE WHEN count(DISTINCT DeviceProtection) + max(DeviceProtection IS NULL)::INT > 1 THEN 'DeviceProtection' END,
      CASE WHEN count(DISTINCT TechSupport) + max(TechSupport IS NULL)::INT > 1 THEN 'TechSupport' END,
      CASE WHEN count(DISTINCT StreamingTV) + max(StreamingTV IS NULL)::INT > 1 THEN 'StreamingTV' END,
      CASE WHEN count(DISTINCT StreamingMovies) + max(StreamingMovies IS NULL)::INT > 1 THEN 'StreamingMovies' END,
      CASE WHEN count(DISTINCT Contract) + max(Contract IS NULL)::INT > 1 THEN 'Contract' END,
      CASE WHEN count(DISTINCT PaperlessBilling) + max(PaperlessBilling IS NULL)::INT > 1 THEN 'PaperlessBilling' END,
      CASE WHEN count(DISTINCT PaymentMethod) + max(PaymentMethod IS NULL)::INT > 1 THEN 'PaymentMethod' END,
      CASE WHEN count(DISTINCT MonthlyCharges) + max(MonthlyCharges IS NULL)::INT > 1 THEN 'MonthlyCharges' END,
      CASE WHEN count(DISTINCT TotalCharges) + max(TotalCharges IS NULL)::INT > 1 THEN 'TotalCharges' END,
      CASE WHEN count(DISTINCT Churn) + max(Churn IS NULL)::INT > 1 THEN 'Churn' END
    ], lambda x: x IS NOT NULL) AS conflict_columns
  FROM d GROUP BY customerID
)
SELECT n.customerID, n.rows, c.distinct_rows, c.distinct_rows > 1 AS conflicting, c.conflict_columns
FROM n JOIN c USING (customerID)
"""
