import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from churnwise.operators import calibration, comparison, outcomes
from churnwise.operators import holdout as H
from churnwise.operators import metrics
from churnwise.plans import evaluation as E
from frames import assert_same_rows, duck

CASES = [
    (E.labelled_holdout, H.LABELLED_HOLDOUT_SQL),
    (E.roc_auc, H.ROC_AUC_SQL),
    (E.error_rate, H.ERROR_RATE_SQL),
    (E.classification_report, H.CLASSIFICATION_REPORT_SQL),
    (E.score_verdicts, H.SCORE_VERDICTS_SQL),
    (E.segment_auc, H.SEGMENT_AUC_SQL),
    (E.baseline_comparison, H.BASELINE_COMPARISON_SQL),
    (E.best_trial, H.BEST_TRIAL_SQL),
    (E.trial_leaderboard, H.TRIAL_LEADERBOARD_SQL),
    (E.score_calibration, calibration.SCORE_CALIBRATION_SQL),
    (E.auc_gain_interval, comparison.AUC_GAIN_INTERVAL_SQL),
    (E.churn_label_lag, outcomes.CHURN_LABEL_LAG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_evaluation_matches_reference_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def brute_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_against_pair_counting(spark):
    rng = random.Random(7)
    rows = []
    for g in ["a", "b", "c", None]:
        for _ in range(300):
            y = rng.random() < 0.3
            p = round(rng.gauss(0.6 if y else 0.4, 0.2), 2)
            rows.append((g, int(y), p))
    # one score value holding a third of a group, and a group with one class only
    rows += [("a", rng.randint(0, 1), 0.5) for _ in range(300)]
    rows += [("d", 1, rng.random()) for _ in range(20)]
    df = spark.createDataFrame(rows, "g string, label int, p double")
    for per_octave in (4, metrics.SCORE_BUCKETS):
        got = {r.g: r for r in metrics.exact_auc(df, ["g"], error_threshold=0.5,
                                                 buckets_per_octave=per_octave).collect()}
        for g in ["a", "b", "c", None, "d"]:
            mine = [(y, p) for gg, y, p in rows if gg == g]
            expect = brute_auc(mine)
            if expect is None:
                assert got[g].auc is None
            else:
                assert got[g].auc == pytest.approx(expect, abs=1e-12)
            assert got[g].positives == sum(1 for y, _ in mine if y == 1)
            wrong = sum(1 for y, p in mine if (1 if p > 0.5 else 0) != y)
            assert got[g].error == pytest.approx(wrong / len(mine), abs=1e-15)


def test_auc_negation_law(spark, odd):
    lh = H.labelled_holdout(
        spark.read.parquet(f"{odd}/holdout_scores.parquet"), spark.read.parquet(f"{odd}/subscribers.parquet")
    )
    a = {r.run_name: r.auc for r in H.roc_auc(lh).collect()}
    b = {r.run_name: r.auc for r in H.roc_auc(lh.withColumn("p", -F.col("p"))).collect()}
    for k in a:
        assert a[k] + b[k] == pytest.approx(1.0, abs=1e-12)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_binned_auc_within_tolerance(spark, request, folder):
    d = request.getfixturevalue(folder)
    exact = {r.run_name: r for r in E.roc_auc(spark, d).collect()}
    binned = {r.run_name: r for r in E.roc_auc_binned(spark, d).collect()}
    assert set(exact) == set(binned)
    for k, r in exact.items():
        assert (binned[k].positives, binned[k].negatives) == (r.positives, r.negatives)
        assert abs(binned[k].auc - r.auc) <= 0.002


def test_binned_auc_on_continuous_scores(spark):
    rng = random.Random(3)
    rows = [(int(y), rng.gauss(0.7 if y else 0.3, 0.25)) for y in (rng.random() < 0.25 for _ in range(20000))]
    df = spark.createDataFrame(rows, "label int, p double").withColumn("g", F.lit(1))
    exact = metrics.exact_auc(df, ["g"]).first().auc
    approx = metrics.binned_auc(df, ["g"]).first().auc
    assert abs(exact - approx) <= 0.002


def test_classification_report_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.2), (0, 0.5)], "label int, p double").withColumn("g", F.lit("x"))
    rows = {r.row: r for r in metrics.classification_report(df, ["g"]).collect()}
    assert rows["1"].precision == 0.0 and rows["1"].recall == 0.0 and rows["1"].f1 == 0.0
    assert rows["1"].support == 0 and rows["0"].recall == 1.0
    assert rows["accuracy"].f1 == 1.0 and rows["accuracy"].precision is None


def test_metrics_document(spark, odd):
    doc = E.model_metrics_report(spark, odd).first()
    best = E.best_trial(spark, odd).first()
    base = {r.run_name: r.auc for r in E.roc_auc(spark, odd).collect()}["baseline"]
    m = doc.binary_classification_metrics
    assert m.validation_auc.value == pytest.approx(best.auc)
    assert m.baseline_auc.value == pytest.approx(base)
    assert m.improvement.value == pytest.approx(best.auc - base)
    assert doc.training_job == best.run_name and doc.hyperparameters == best.hyperparameters
    cb = doc.class_balance
    assert cb.scale_pos_weight == pytest.approx(cb.negative_class / cb.positive_class)


@pytest.mark.parametrize("scale", [100.0, 1e-7, -3.0])
def test_binned_auc_suits_scores_of_any_scale(spark, scale):
    rng = random.Random(11)
    rows = [(int(y), scale * min(max(rng.gauss(0.6 if y else 0.4, 0.2), 0.0), 1.0)) for y in [rng.random() < 0.3 for _ in range(4000)]]
    df = spark.createDataFrame(rows, "label int, p double")
    assert metrics.binned_auc(df, []).first().auc == pytest.approx(brute_auc(rows), abs=0.002)


def test_binned_auc_tells_scores_close_to_one_apart(spark):
    rng = random.Random(8)
    rows = [(int(rng.random() < 0.3), 1 - rng.random() * 1e-9) for _ in range(4000)]
    rows = [(y, p if y else min(1.0, p + 3e-10)) for y, p in rows]
    df = spark.createDataFrame(rows, "label int, p double")
    assert metrics.binned_auc(df, []).first().auc == pytest.approx(metrics.exact_auc(df, []).first().auc, abs=0.002)


def test_calibration_does_not_depend_on_the_ranges(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(run, str(i), int(rng.random() < p), p) for run in "ab" for i, p in
            enumerate(rng.choice([rng.random(), 0.25, 0.5]) for _ in range(1500))]
    labelled = spark.createDataFrame(rows, "run_name string, customerID string, label int, p double")
    whole = {(r.run_name, r.p): r.calibrated for r in calibration.score_calibration(labelled).collect()}
    monkeypatch.setattr(calibration, "RANGE", 7)
    assert {(r.run_name, r.p): r.calibrated for r in calibration.score_calibration(labelled).collect()} == whole
    for run in "ab":
        rates = [rate for (name, p), rate in sorted(whole.items()) if name == run]
        assert rates == sorted(rates)
        assert sum(whole[r[0], r[3]] for r in rows if r[0] == run) == pytest.approx(sum(r[2] for r in rows if r[0] == run))


def test_an_interval_needs_two_customers_of_each_class(spark):
    runs = spark.createDataFrame([("t", "trial"), ("u", "trial"), ("baseline", "baseline")], "run_name string, kind string")
    rows = [(run, c, y, p) for run in ("t", "baseline") for c, y, p in [("a", 1, 0.9), ("b", 0, 0.9), ("c", 0, 0.1)]]
    labelled = spark.createDataFrame(rows, "run_name string, customerID string, label int, p double")
    found = {r.run_name: tuple(r)[1:] for r in comparison.auc_gain_interval(runs, labelled).collect()}
    assert found == {"t": (1, 2, 0.0, None, None, None), "u": (0, 0, None, None, None, None)}


def test_cut_off_reports_still_give_the_true_lags(spark):
    rng, day = random.Random(6), timedelta(days=1)
    start, end = datetime(2026, 1, 1), datetime(2026, 6, 30)
    rows = []
    for i in range(20_000):
        left = start + rng.random() * (end - start)
        reported = left + rng.choice([0.5, 3.5, 40.5]) * day
        rows += [(str(i), left, reported)] * rng.choice([1, 2]) if reported <= end else []
    reports = spark.createDataFrame(rows, "customerID string, churned_at timestamp, reported_at timestamp")
    known = {r.lag_days: r.share_known for r in outcomes.churn_label_lag(reports).collect()}
    assert known == pytest.approx({1: 1 / 3, 4: 2 / 3, 41: 1.0}, abs=0.015)
