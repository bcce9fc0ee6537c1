import math

import pytest
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.operators.features import FEATURED_SQL, add_features
from churnwise.plans import profiling
from churnwise.session import read_table
from frames import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_features_match_reference_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same_rows(add_features(read_table(spark, d, "subscribers")), duck(d), FEATURED_SQL)


def _raw(spark, rows):
    return spark.createDataFrame(rows, S.RAW_SCHEMA)


def _row(**kw):
    base = dict(
        customerID="A", gender="Male", SeniorCitizen=0, Partner="No", Dependents="No", tenure=10,
        PhoneService="Yes", MultipleLines="No", InternetService="DSL", OnlineSecurity="No",
        OnlineBackup="No", DeviceProtection="No", TechSupport="No", StreamingTV="No",
        StreamingMovies="No", Contract="One year", PaperlessBilling="No", PaymentMethod="Mailed check",
        MonthlyCharges=50.0, TotalCharges="500", Churn="No",
    )
    base.update(kw)
    return tuple(base[c] for c in S.RAW_COLUMNS)


def test_total_charges_cleaning_edges(spark):
    cases = {" ": 0.0, "  ": None, "": None, "n/a": None, "12.50": 12.5, " 7 ": 7.0, None: None, "1e2": 100.0}
    rows = [_row(customerID=f"c{i}", TotalCharges=v) for i, v in enumerate(cases)]
    out = {r.customerID: r.TotalCharges for r in add_features(_raw(spark, rows)).collect()}
    for i, expected in enumerate(cases.values()):
        assert out[f"c{i}"] == expected


def test_thresholds_and_nulls(spark):
    rows = [
        _row(customerID="fiber80", InternetService="Fiber optic", MonthlyCharges=80.0),
        _row(customerID="fiber80.25", InternetService="Fiber optic", MonthlyCharges=80.25),
        _row(customerID="fiberNaN", InternetService="Fiber optic", MonthlyCharges=float("nan")),
        _row(customerID="senior12", SeniorCitizen=1, tenure=12),
        _row(customerID="senior11", SeniorCitizen=1, tenure=11),
        _row(customerID="tenure-1", tenure=-1),
        _row(customerID="tenure0", tenure=0, TotalCharges=" "),
        _row(customerID="nulls", SeniorCitizen=None, tenure=None, Churn=None, PaymentMethod=None),
        _row(customerID="yes-variant", Churn="yes", Contract="Month-to-month ", PhoneService="Ｙｅｓ"),
    ]
    out = {r.customerID: r for r in add_features(_raw(spark, rows)).collect()}
    assert out["fiber80"].fiber_high_charges == 0
    assert out["fiber80.25"].fiber_high_charges == 1
    assert out["fiberNaN"].fiber_high_charges == 0
    assert out["fiberNaN"].charges_per_tenure is None and math.isnan(out["fiberNaN"].MonthlyCharges)
    assert out["senior12"].senior_short_tenure == 0 and out["senior11"].senior_short_tenure == 1
    assert out["tenure-1"].charges_per_tenure is None
    assert out["tenure-1"].avg_monthly_charges == 50.0
    assert out["tenure0"].TotalCharges == 0.0 and out["tenure0"].avg_monthly_charges == 50.0
    assert out["tenure0"].charges_per_tenure == 50.0
    n = out["nulls"]
    assert n.churn_binary == 0 and n.is_senior_citizen is None and n.senior_short_tenure == 0
    assert n.tenure_years is None and n.high_risk_payment == 0
    v = out["yes-variant"]
    assert v.churn_binary == 0 and v.month_to_month_risk == 0 and v.total_services == 0
    assert v.service_adoption_rate == 0.0


def test_features_keep_rows_and_schema(spark, odd):
    raw = read_table(spark, odd, "subscribers")
    featured = add_features(raw)
    assert featured.columns == S.FEATURED_COLUMNS
    assert [f.dataType for f in featured.schema.fields] == [f.dataType for f in S.FEATURED_SCHEMA.fields]
    assert featured.count() == raw.count()


def test_feature_plan_has_no_exchange_or_python(spark, odd):
    plan = add_features(read_table(spark, odd, "subscribers"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters" in plan or "FileScan parquet" in plan


def test_feature_job_writes_csv_that_reads_back_equal(spark, odd, tmp_path):
    out = str(tmp_path / "featured")
    counts = profiling.run_feature_job(spark, f"{odd}/subscribers.parquet", out)
    assert counts["input_rows"] == counts["output_rows"] == read_table(spark, odd, "subscribers").count()
    from churnwise.sources.csv_io import read_featured_csv

    back = read_featured_csv(spark, out)
    assert back.columns == S.FEATURED_COLUMNS
    assert_same_rows(back, duck(odd), FEATURED_SQL)


def test_feature_job_reads_raw_csv_with_declared_schema(spark, tmp_path):
    # Made-up raw export for the test, including a single-space TotalCharges.
    text = ",".join(S.RAW_COLUMNS) + "\n" + "X1,Male,0,No,No,0,Yes,No,DSL,No,No,No,No,No,No,One year,No,\"Bank transfer, automatic\",20.5, ,No\n"
    src = tmp_path / "raw.csv"
    src.write_text(text)
    out = str(tmp_path / "out")
    counts = profiling.run_feature_job(spark, str(src), out, input_format="csv")
    assert counts["output_rows"] == 1
    from churnwise.sources.csv_io import read_featured_csv

    r = read_featured_csv(spark, out).first()
    assert r.TotalCharges == 0.0 and r.PaymentMethod == "Bank transfer, automatic"


def test_a_number_with_a_line_break_is_none(spark):
    from churnwise.functions import parse_decimal

    rows = spark.createDataFrame([("12",), ("12\n",), ("12\r",), ("1e3",)], "t string")
    assert [r[0] for r in rows.select(parse_decimal("t")).collect()] == [12.0, None, None, 1000.0]
