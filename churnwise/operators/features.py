"""The feature job: raw subscriber rows -> the 33-column featured table.

Every function is ``DataFrame -> DataFrame``, keeps every row and only adds or
retypes columns, so the chain collapses into a single projection inside one
whole-stage-codegen span with no exchange.  It works on batch and streaming
DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.functions import flag, nan_to_null, parse_decimal


def clean_total_charges_expr(text: Column) -> Column:
    """Exactly one space means no charges yet (0.0); otherwise the numeric
    value of the text with surrounding spaces ignored, NULL if not a number."""
    return F.when(text == F.lit(" "), F.lit(0.0)).otherwise(parse_decimal(F.trim(text)))


def feature_exprs() -> dict[str, Column]:
    """The derived columns, as expressions over the raw columns.

    A NaN MonthlyCharges counts as NULL in every derived column; the raw
    column itself is kept as delivered.
    """
    tenure = F.col("tenure")
    monthly = nan_to_null("MonthlyCharges")
    total = clean_total_charges_expr(F.col("TotalCharges"))
    total_services = sum(
        (flag(F.col(c) == F.lit("Yes")) for c in S.SERVICE_COLUMNS), F.lit(0)
    )
    has_fiber = flag(F.col("InternetService") == F.lit(S.FIBER))
    return {
        "TotalCharges": total,
        "churn_binary": flag(F.col("Churn") == F.lit("Yes")),
        "tenure_years": tenure.cast("double") / F.lit(12.0),
        "charges_per_tenure": F.try_divide(monthly, tenure.cast("double") + F.lit(1.0)),
        "avg_monthly_charges": F.when(
            tenure > 0, F.try_divide(total, tenure.cast("double"))
        ).otherwise(monthly),
        "total_services": total_services.cast("int"),
        "service_adoption_rate": total_services.cast("double") / F.lit(float(len(S.SERVICE_COLUMNS))),
        "high_risk_payment": flag(F.col("PaymentMethod") == F.lit(S.HIGH_RISK_PAYMENT)),
        "month_to_month_risk": flag(F.col("Contract") == F.lit(S.MONTHLY_CONTRACT)),
        "has_fiber_optic": has_fiber,
        "is_senior_citizen": F.col("SeniorCitizen").cast("int"),
        "fiber_high_charges": flag((has_fiber == 1) & (monthly > F.lit(S.HIGH_CHARGE))),
        "senior_short_tenure": flag(
            (F.col("SeniorCitizen") == 1) & (tenure < F.lit(S.SHORT_TENURE))
        ),
    }


def add_features(raw: DataFrame) -> DataFrame:
    """Raw 21 columns (plus any pass-through columns) -> featured columns.

    Pass-through columns (for example ``file_name``/``line_no`` of landed
    rows) are kept in front; the 33 featured columns follow in order.
    """
    exprs = feature_exprs()
    extra = [c for c in raw.columns if c not in S.RAW_COLUMNS]
    cols = [F.col(c) for c in extra]
    for c in S.RAW_COLUMNS:
        cols.append(exprs[c].alias(c) if c in exprs else F.col(c))
    for c, t in S.ENGINEERED:
        cols.append(exprs[c].cast(t).alias(c))
    return raw.select(*cols)


# Reference SQL of the featured table, for checking add_features.
_FEATURED_R = """r AS (
  SELECT *,
         CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS m,
         CASE WHEN TotalCharges = ' ' THEN 0.0
              WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(TotalCharges) AS DOUBLE) END AS tc
  FROM subscribers
)"""

_FEATURED_SELECT = """customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService,
       MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection,
       TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod,
       MonthlyCharges, tc AS TotalCharges, Churn,
       CAST(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS churn_binary,
       tenure / 12.0::DOUBLE AS tenure_years,
       CASE WHEN tenure + 1 <> 0 THEN m / (tenure + 1.0::DOUBLE) END AS charges_per_tenure,
       CASE WHEN tenure > 0 THEN tc / tenure::DOUBLE ELSE m END AS avg_monthly_charges,
       CAST((PhoneService = 'Yes' IS TRUE)::INT + (MultipleLines = 'Yes' IS TRUE)::INT
          + (OnlineSecurity = 'Yes' IS TRUE)::INT + (OnlineBackup = 'Yes' IS TRUE)::INT
          + (DeviceProtection = 'Yes' IS TRUE)::INT + (TechSupport = 'Yes' IS TRUE)::INT
          + (StreamingTV = 'Yes' IS TRUE)::INT + (StreamingMovies = 'Yes' IS TRUE)::INT AS INTEGER)
         AS total_services,
       ((PhoneService = 'Yes' IS TRUE)::INT + (MultipleLines = 'Yes' IS TRUE)::INT
          + (OnlineSecurity = 'Yes' IS TRUE)::INT + (OnlineBackup = 'Yes' IS TRUE)::INT
          + (DeviceProtection = 'Yes' IS TRUE)::INT + (TechSupport = 'Yes' IS TRUE)::INT
          + (StreamingTV = 'Yes' IS TRUE)::INT + (StreamingMovies = 'Yes' IS TRUE)::INT) / 8.0::DOUBLE
         AS service_adoption_rate,
       CAST(CASE WHEN PaymentMethod = 'Electronic check' THEN 1 ELSE 0 END AS INTEGER) AS high_risk_payment,
       CAST(CASE WHEN Contract = 'Month-to-month' THEN 1 ELSE 0 END AS INTEGER) AS month_to_month_risk,
       CAST(CASE WHEN InternetService = 'Fiber optic' THEN 1 ELSE 0 END AS INTEGER) AS has_fiber_optic,
       SeniorCitizen AS is_senior_citizen,
       CAST(CASE WHEN InternetService = 'Fiber optic' AND m > 80 THEN 1 ELSE 0 END AS INTEGER) AS fiber_high_charges,
       CAST(CASE WHEN SeniorCitizen = 1 AND tenure < 12 THEN 1 ELSE 0 END AS INTEGER) AS senior_short_tenure
FROM r
"""


def featured_sql(keep: tuple[str, ...] = (), source: str | None = None) -> str:
    """SQL of the featured table over ``subscribers``; ``keep`` names
    pass-through columns put first, ``source`` is SQL defining
    ``subscribers`` when it is not a table."""
    ctes = ([f"subscribers AS ({source})"] if source else []) + [_FEATURED_R]
    return "WITH " + ",\n".join(ctes) + "\nSELECT " + "".join(f"{c}, " for c in keep) + _FEATURED_SELECT


FEATURED_SQL = featured_sql()


def with_featured(sql: str) -> str:
    """Wraps a query over a view named ``featured`` so that it runs on the
    base ``subscribers`` table alone."""
    return f"WITH featured AS ({FEATURED_SQL}) SELECT * FROM ({sql}) AS q"
