"""Profiles of the raw and featured subscriber table.

Each profile is one aggregation pass over the table (map-side partial
aggregation, a single small shuffle) followed by work on the tiny result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from churnwise import schema as S


def table_shape(raw: DataFrame, featured: DataFrame) -> DataFrame:
    """Rows and columns of the raw and the featured table."""
    def shape(df: DataFrame, stage: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(stage).alias("stage"), "rows", F.lit(len(df.columns)).alias("columns")
        )
    return shape(raw, "raw").unionByName(shape(featured, "featured"))


def class_distribution(featured: DataFrame) -> DataFrame:
    """Rows and percentage per churn label."""
    counts = featured.groupBy(F.col(S.LABEL).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())  # at most two result rows
    return counts.select("label", "rows", (F.lit(100.0) * F.col("rows") / total).alias("percent"))


def churn_rate(featured: DataFrame) -> DataFrame:
    """Overall mean of the binary churn label."""
    return featured.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(S.LABEL).cast("bigint"), F.lit(0).cast("bigint")).alias("churners"),
    ).select("rows", "churners", F.try_divide(F.col("churners").cast("double"), F.col("rows")).alias("churn_rate"))


def imbalance_ratio(featured: DataFrame) -> DataFrame:
    """Negatives per positive of the churn label."""
    return featured.agg(
        F.count_if(F.col(S.LABEL) == 0).alias("negatives"),
        F.count_if(F.col(S.LABEL) == 1).alias("positives"),
    ).select(
        "negatives", "positives",
        F.try_divide(F.col("negatives").cast("double"), F.col("positives")).alias("ratio"),
    )


def _missing(df: DataFrame, c: str):
    cond = F.col(c).isNull()
    if isinstance(df.schema[c].dataType, DoubleType):
        cond = cond | F.isnan(F.col(c))
    return cond


def missing_values(featured: DataFrame) -> DataFrame:
    """Missing cells (NULL, or NaN in a double column) over the whole table."""
    per_row = sum((F.when(_missing(featured, c), 1).otherwise(0) for c in featured.columns), F.lit(0))
    return featured.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(per_row.cast("bigint")), F.lit(0).cast("bigint")).alias("missing_cells"),
    ).select(
        "rows",
        (F.col("rows") * F.lit(len(featured.columns))).alias("cells"),
        "missing_cells",
    )


def column_role(name: str, is_string: bool) -> str:
    if name == S.KEY:
        return "key"
    if name in (S.LABEL_TEXT, S.LABEL):
        return "label"
    return "categorical" if is_string else "numeric"


def column_profile(featured: DataFrame) -> DataFrame:
    """One row per column: position, modelling role, missing cells, checked."""
    counts = featured.agg(*[
        F.count_if(_missing(featured, c)).alias(f"m{i}") for i, c in enumerate(featured.columns)
    ])
    entries = []
    for i, field in enumerate(featured.schema.fields):
        role = column_role(field.name, field.dataType.simpleString() == "string")
        entries.append(F.struct(
            F.lit(field.name).alias("column"),
            F.lit(i + 1).alias("position"),
            F.lit(role).alias("role"),
            F.col(f"m{i}").alias("missing"),
            F.lit(field.name in S.CHECKED_COLUMNS).alias("checked"),
        ))
    return counts.select(F.inline(F.array(*entries)))


def preview(featured: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows ordered by customerID, then by every other column.

    Ascending order puts NULL first; strings compare by code point.  Spark
    plans this as a per-partition top-n (TakeOrderedAndProject), not a sort.
    """
    order = [F.col(c).asc_nulls_first() for c in featured.columns]
    return featured.orderBy(*order).limit(n)


def churn_rate_by_segment(raw: DataFrame) -> DataFrame:
    """Churn rate per Contract x InternetService x PaymentMethod, values as stored."""
    keys = ["Contract", "InternetService", "PaymentMethod"]
    return raw.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("Churn") == "Yes").alias("churners"),
    ).withColumn("churn_rate", F.col("churners") / F.col("rows"))


def risk_flag_lift(featured: DataFrame) -> DataFrame:
    """Rows and churn rate with and without each risk flag.

    One aggregation computes all ten (flag, value) cells at once, so the table
    is read once and no row is multiplied before the shuffle.
    """
    aggs = []
    cells = []
    for f in S.RISK_FLAGS:
        for v in (0, 1):
            aggs.append(F.count_if(F.col(f) == v).alias(f"{f}_{v}_rows"))
            aggs.append(F.count_if((F.col(f) == v) & (F.col(S.LABEL) == 1)).alias(f"{f}_{v}_churn"))
            cells.append(F.struct(
                F.lit(f).alias("flag"), F.lit(v).alias("value"),
                F.col(f"{f}_{v}_rows").alias("rows"), F.col(f"{f}_{v}_churn").alias("churners"),
            ))
    return (
        featured.agg(*aggs)
        .select(F.inline(F.array(*cells)))
        .where(F.col("rows") > 0)
        .withColumn("churn_rate", F.col("churners") / F.col("rows"))
    )


def service_adoption_profile(featured: DataFrame) -> DataFrame:
    """Churn rate and mean monthly charge per number of services taken."""
    monthly = F.nanvl(F.col("MonthlyCharges"), F.lit(None).cast("double"))
    return featured.groupBy("total_services").agg(
        F.max("service_adoption_rate").alias("service_adoption_rate"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col(S.LABEL).cast("double")).alias("churn_rate"),
        F.avg(monthly).alias("mean_monthly_charge"),
    )


# Reference SQL, over a view `featured` holding the feature job's output
# (or `subscribers` for the raw-table profiles).
TABLE_SHAPE_SQL = """
SELECT 'raw' AS stage, count(*)::BIGINT AS rows, 21 AS columns FROM subscribers
UNION ALL
SELECT 'featured', count(*)::BIGINT, 33 FROM featured
"""

CLASS_DISTRIBUTION_SQL = """
SELECT churn_binary AS label, count(*)::BIGINT AS rows,
       100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM featured GROUP BY churn_binary
"""

CHURN_RATE_SQL = """
SELECT count(*)::BIGINT AS rows, coalesce(sum(churn_binary), 0)::BIGINT AS churners,
       CASE WHEN count(*) > 0 THEN sum(churn_binary)::DOUBLE / count(*) END AS churn_rate
FROM featured
"""

IMBALANCE_RATIO_SQL = """
SELECT count_if(churn_binary = 0)::BIGINT AS negatives, count_if(churn_binary = 1)::BIGINT AS positives,
       CASE WHEN count_if(churn_binary = 1) > 0
            THEN count_if(churn_binary = 0)::DOUBLE / count_if(churn_binary = 1) END AS ratio
FROM featured
"""

CHURN_RATE_BY_SEGMENT_SQL = """
SELECT Contract, InternetService, PaymentMethod, count(*)::BIGINT AS rows,
       (count(*) FILTER (WHERE Churn = 'Yes'))::BIGINT AS churners,
       (count(*) FILTER (WHERE Churn = 'Yes'))::DOUBLE / count(*) AS churn_rate
FROM subscribers GROUP BY ALL
"""

SERVICE_ADOPTION_PROFILE_SQL = """
SELECT total_services, total_services / 8.0::DOUBLE AS service_adoption_rate, count(*)::BIGINT AS rows,
       avg(churn_binary::DOUBLE) AS churn_rate,
       avg(CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END) AS mean_monthly_charge
FROM featured GROUP BY total_services
"""

RISK_FLAG_LIFT_SQL = """
WITH u AS (
  UNPIVOT (SELECT high_risk_payment, month_to_month_risk, has_fiber_optic, fiber_high_charges,
                  senior_short_tenure, churn_binary FROM featured)
  ON high_risk_payment, month_to_month_risk, has_fiber_optic, fiber_high_charges, senior_short_tenure
  INTO NAME flag VALUE value
)
SELECT flag, value, count(*)::BIGINT AS rows, count_if(churn_binary = 1)::BIGINT AS churners,
       count_if(churn_binary = 1)::DOUBLE / count(*) AS churn_rate
FROM u GROUP BY flag, value
"""

PREVIEW_SQL = """
SELECT * FROM featured ORDER BY ALL ASC NULLS FIRST LIMIT 5
"""

_DOUBLE_COLUMNS = {"MonthlyCharges", "TotalCharges", "tenure_years", "charges_per_tenure",
                   "avg_monthly_charges", "service_adoption_rate"}


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _DOUBLE_COLUMNS else f"({c} IS NULL)"


MISSING_VALUES_SQL = (
    "SELECT count(*)::BIGINT AS rows, (33 * count(*))::BIGINT AS cells, coalesce(sum("
    + " + ".join(f"{_missing_sql(c)}::INT" for c in S.FEATURED_COLUMNS)
    + "), 0)::BIGINT AS missing_cells FROM featured"
)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {i + 1} AS position, "
    f"'{column_role(c, c not in _DOUBLE_COLUMNS and dict(S.ENGINEERED).get(c) is None and c not in S.RAW_INT_COLUMNS)}' AS role, "
    f"(count(*) FILTER (WHERE {_missing_sql(c)}))::BIGINT AS missing, {str(c in S.CHECKED_COLUMNS).lower()} AS checked "
    "FROM featured"
    for i, c in enumerate(S.FEATURED_COLUMNS)
)
