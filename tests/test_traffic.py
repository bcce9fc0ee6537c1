import pytest

from churnwise.operators import traffic as T
from churnwise.plans import traffic as TP
from frames import assert_same_rows, duck

CASES = [
    (TP.request_validation, T.REQUEST_VALIDATION_SQL),
    (TP.response_parse, T.RESPONSE_PARSE_SQL),
    (TP.request_response_pairing, T.REQUEST_RESPONSE_PAIRING_SQL),
    (TP.capture_traffic, T.CAPTURE_TRAFFIC_SQL),
    (TP.live_auc_by_model, T.LIVE_AUC_BY_MODEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_traffic_matches_reference_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_validation_rules_on_built_requests(spark):
    rec = ",".join(["1"] * 29 + ["nan"])
    rows = [
        (1, "text/csv", rec + "\n"),
        (2, "text/csv; charset=utf-8", rec + "\r\n" + rec),
        (3, "application/json", '{"x": 1}'),
        (4, "text/csv", ",".join(["1"] * 20)),
        (5, "text/csv", rec.replace("nan", "abc")),
        (6, "text/csv", ""),
        (7, "text/csv", rec.replace(",1,", ", 1 ,", 1)),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, content_type string, body string")
    out = {r.request_id: r for r in T.request_validation(df).collect()}
    assert (out[1].records, out[1].accepted) == (1, True)
    assert (out[2].records, out[2].accepted) == (2, True)
    assert out[3].reason == "content_type"
    assert out[4].reason == "field_count"
    assert out[5].reason == "bad_value"
    assert (out[6].records, out[6].reason) == (1, "field_count")
    assert out[7].accepted


def test_capture_share_is_a_stable_subset(spark, odd):
    req = spark.read.parquet(f"{odd}/score_requests.parquet")
    rsp = spark.read.parquet(f"{odd}/score_responses.parquet")
    full = T.capture_traffic(req, rsp)
    part = T.capture_traffic(req, rsp, sample_percent=30)
    again = T.capture_traffic(req.repartition(7), rsp, sample_percent=30)
    n, k = full.count(), part.count()
    assert 0.25 * n < k < 0.35 * n
    assert part.select("request_id").exceptAll(full.select("request_id")).count() == 0
    assert sorted(r[0] for r in part.select("request_id").collect()) == \
        sorted(r[0] for r in again.select("request_id").collect())
    assert T.capture_traffic(req, rsp, sample_percent=0).count() == 0
