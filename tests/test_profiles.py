import pytest

from churnwise.operators import audit, profile
from churnwise.operators.features import with_featured
from churnwise.plans import profiling as P
from frames import assert_same_rows, duck

CASES = [
    (P.table_shape, with_featured(profile.TABLE_SHAPE_SQL)),
    (P.class_distribution, with_featured(profile.CLASS_DISTRIBUTION_SQL)),
    (P.churn_rate, with_featured(profile.CHURN_RATE_SQL)),
    (P.imbalance_ratio, with_featured(profile.IMBALANCE_RATIO_SQL)),
    (P.missing_values, with_featured(profile.MISSING_VALUES_SQL)),
    (P.column_profile, with_featured(profile.COLUMN_PROFILE_SQL)),
    (P.churn_rate_by_segment, profile.CHURN_RATE_BY_SEGMENT_SQL),
    (P.service_adoption_profile, with_featured(profile.SERVICE_ADOPTION_PROFILE_SQL)),
    (P.risk_flag_lift, with_featured(profile.RISK_FLAG_LIFT_SQL)),
    (P.preview, with_featured(profile.PREVIEW_SQL)),
    (P.category_value_audit, audit.CATEGORY_VALUE_AUDIT_SQL),
    (P.total_charges_audit, audit.TOTAL_CHARGES_AUDIT_SQL),
    (P.subscriber_duplicates, audit.SUBSCRIBER_DUPLICATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profile_matches_reference_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_percentages_add_up(spark, odd):
    rows = P.class_distribution(spark, odd).collect()
    assert abs(sum(r.percent for r in rows) - 100.0) < 1e-9


def test_flag_rows_add_up(spark, odd):
    total = P.churn_rate(spark, odd).first().rows
    per_flag = {}
    for r in P.risk_flag_lift(spark, odd).collect():
        per_flag[r.flag] = per_flag.get(r.flag, 0) + r.rows
    assert set(per_flag.values()) == {total}


def test_preview_is_a_top_n_not_a_sort(spark, odd):
    plan = P.preview(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_conflict_columns_on_built_rows(spark):
    from churnwise import schema as S

    base = ["K1", "Male", 0, "No", "No", 5, "Yes", "No", "DSL", "No", "No", "No", "No", "No", "No",
            "One year", "No", "Mailed check", float("nan"), "10", "No"]
    other = list(base)
    other[5] = 6
    other[19] = "20"
    nulled = list(base)
    nulled[1] = None
    rows = [tuple(base), tuple(base), tuple(other), tuple(["K2"] + base[1:]), tuple(["K2"] + base[1:]),
            tuple(["K3"] + base[1:]), tuple(["K4"] + nulled[1:]), tuple(["K4"] + base[1:])]
    df = spark.createDataFrame(rows, S.RAW_SCHEMA)
    out = {r.customerID: r for r in audit.subscriber_duplicates(df).collect()}
    assert set(out) == {"K1", "K2", "K4"}
    assert (out["K1"].rows, out["K1"].distinct_rows, out["K1"].conflicting) == (3, 2, True)
    assert out["K1"].conflict_columns == ["tenure", "TotalCharges"]
    assert (out["K2"].rows, out["K2"].distinct_rows, out["K2"].conflict_columns) == (2, 1, [])
    assert out["K4"].conflict_columns == ["gender"]


def test_only_rows_of_repeated_customers_are_compared(spark):
    from churnwise import schema as S

    ids = ["K1", "K2", "K2", None, None, "K3"]
    df = spark.createDataFrame([(key, "Male", i % 2) + (None,) * 18 for i, key in enumerate(ids)], S.RAW_SCHEMA)
    found = audit.subscriber_duplicates(df)
    assert {(r.customerID, r.rows, *r.conflict_columns) for r in found.collect()} == {
        ("K2", 2, "SeniorCitizen"), (None, 2, "SeniorCitizen")}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan.split("Aggregate")[-1]  # rows are dropped before they are grouped
