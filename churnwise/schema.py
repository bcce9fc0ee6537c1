"""Column names, types and vocabularies of the subscriber data model."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

KEY = "customerID"
LABEL_TEXT = "Churn"
LABEL = "churn_binary"

# The 21 columns of the raw churn export, in file order.
RAW_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges", "Churn",
]
RAW_INT_COLUMNS = ["SeniorCitizen", "tenure"]
RAW_DOUBLE_COLUMNS = ["MonthlyCharges"]

RAW_SCHEMA = StructType([
    StructField(
        c,
        IntegerType() if c in RAW_INT_COLUMNS
        else DoubleType() if c in RAW_DOUBLE_COLUMNS
        else StringType(),
        True,
    )
    for c in RAW_COLUMNS
])

# Services counted by total_services (InternetService itself is not counted).
SERVICE_COLUMNS = [
    "PhoneService", "MultipleLines", "OnlineSecurity", "OnlineBackup",
    "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
]
ADDON_COLUMNS = [
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
    "StreamingTV", "StreamingMovies",
]

# Engineered columns appended by the feature job, with their types.
ENGINEERED = [
    ("churn_binary", IntegerType()),
    ("tenure_years", DoubleType()),
    ("charges_per_tenure", DoubleType()),
    ("avg_monthly_charges", DoubleType()),
    ("total_services", IntegerType()),
    ("service_adoption_rate", DoubleType()),
    ("high_risk_payment", IntegerType()),
    ("month_to_month_risk", IntegerType()),
    ("has_fiber_optic", IntegerType()),
    ("is_senior_citizen", IntegerType()),
    ("fiber_high_charges", IntegerType()),
    ("senior_short_tenure", IntegerType()),
]
ENGINEERED_COLUMNS = [c for c, _ in ENGINEERED]
FEATURED_COLUMNS = RAW_COLUMNS + ENGINEERED_COLUMNS

FEATURED_SCHEMA = StructType(
    [
        StructField(f.name, DoubleType() if f.name == "TotalCharges" else f.dataType, True)
        for f in RAW_SCHEMA.fields
    ]
    + [StructField(c, t, True) for c, t in ENGINEERED]
)

# The 30 model inputs in training order: raw gender..TotalCharges, then the
# eleven engineered features (everything but the key and the two labels).
MODEL_INPUTS = RAW_COLUMNS[1:20] + ENGINEERED_COLUMNS[1:]
CATEGORICAL_INPUTS = [
    c for c in MODEL_INPUTS
    if c in RAW_COLUMNS and c not in RAW_INT_COLUMNS + RAW_DOUBLE_COLUMNS + ["TotalCharges"]
]
NUMERIC_INPUTS = [c for c in MODEL_INPUTS if c not in CATEGORICAL_INPUTS]

# Engineered columns the training job checks for before it starts.
CHECKED_COLUMNS = ["churn_binary", "tenure_years", "charges_per_tenure", "total_services"]

# Risk flags whose churn lift is profiled.
RISK_FLAGS = [
    "high_risk_payment", "month_to_month_risk", "has_fiber_optic",
    "fiber_high_charges", "senior_short_tenure",
]

# Documented vocabulary of each raw categorical column.
YES_NO = ["Yes", "No"]
ADDON_VALUES = ["Yes", "No", "No internet service"]
VOCABULARY = {
    "gender": ["Female", "Male"],
    "Partner": YES_NO,
    "Dependents": YES_NO,
    "PhoneService": YES_NO,
    "MultipleLines": ["Yes", "No", "No phone service"],
    "InternetService": ["Fiber optic", "DSL", "No"],
    **{c: ADDON_VALUES for c in ADDON_COLUMNS},
    "Contract": ["Month-to-month", "One year", "Two year"],
    "PaperlessBilling": YES_NO,
    "PaymentMethod": ["Electronic check", "Mailed check", "Bank transfer", "Credit card"],
    "Churn": YES_NO,
}
AUDITED_COLUMNS = [c for c in RAW_COLUMNS if c in VOCABULARY]

# Values the risk flags look for, and the interaction thresholds.
HIGH_RISK_PAYMENT = "Electronic check"
MONTHLY_CONTRACT = "Month-to-month"
FIBER = "Fiber optic"
HIGH_CHARGE = 80.0
SHORT_TENURE = 12
