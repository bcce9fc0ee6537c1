"""Captured shares, weekly drift and the nightly refresh, against plain Python."""

import re
from bisect import bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.functions import utc_monday
from churnwise.operators import traffic as T
from churnwise.operators.features import add_features
from churnwise.plans import landing as LP
from churnwise.plans import models, training
from churnwise.plans import traffic as TP
from churnwise.plans.profiling import load_subscribers
from churnwise.session import read_table
from frames import assert_same_frames


def test_a_lower_percentage_only_removes_requests(spark, sf001):
    whole = TP.capture_sample(spark, sf001)
    slots = {r.request_id: r.sample_slot for r in whole.collect()}
    assert len(slots) == read_table(spark, sf001, "score_requests").count()
    for percent in (0, 30, 100):
        kept = {r.request_id for r in TP.capture_sample(spark, sf001, percent).collect()}
        assert kept == {i for i, slot in slots.items() if slot < percent}
        assert len(kept) / len(slots) == pytest.approx(percent / 100, abs=0.04)


def test_weekly_drift_matches_counting(spark, odd):
    requests, responses, holdout = (
        read_table(spark, odd, name) for name in ("score_requests", "score_responses", "holdout_scores")
    )
    sent = {r.request_id: r.sent_at.date() for r in requests.select("request_id", "sent_at").collect()}
    live, past = defaultdict(list), defaultdict(list)
    for r in T.pair_records(requests, responses).where("paired").collect():
        if r.p is not None and r.p == r.p:
            day = sent[r.request_id]
            live[r.model_name, day - timedelta(days=day.weekday())].append(r.p)
    for r in set(holdout.collect()):
        if r.p is not None and r.p == r.p:
            past[r.run_name].append(r.p)

    def deciles(values):
        return [sorted(values)[-(-k * len(values) // 10) - 1] for k in range(1, 10)] if values else None

    rows = {(r.model_name, r.week): r for r in TP.live_score_drift(spark, odd).collect()}
    assert rows.keys() == live.keys()
    for key, row in rows.items():
        now, then = sorted(live[key]), sorted(past[key[0]])
        assert (row.live_count, row.holdout_count) == (len(now), len(then))
        assert row.live_deciles == deciles(now) and row.holdout_deciles == deciles(then)
        assert row.live_mean == pytest.approx(sum(now) / len(now))
        gap = max(abs(bisect_right(now, x) / len(now) - bisect_right(then, x) / len(then)) for x in now + then) if then else None
        assert row.max_gap == (pytest.approx(gap) if then else None)


def test_no_task_orders_all_scores_of_a_model(spark, odd):
    plan = TP.live_score_drift(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    ordered = [re.findall("[a-z_]+(?=#)", keys) for keys in re.findall(r"windowspecdefinition\(([^()]*) ASC", plan)]
    by_score = [keys for keys in ordered if keys[-1] == "p"]
    assert by_score and all("bucket" in keys[:-1] for keys in by_score)


def test_the_newest_landed_row_replaces_a_customer(spark, odd):
    merged = LP.feature_job_from_landing(spark, odd)
    parsed = LP.parse_landing(read_table(spark, odd, "landing_lines")).where("reason is null").collect()
    newest = {}
    for row in sorted(parsed, key=lambda r: (r.arrived_at, r.file_name.encode(), r.line_no)):
        newest[row[S.KEY]] = tuple(row[c] for c in S.RAW_COLUMNS)
    old = load_subscribers(spark, odd)
    rows = [tuple(r) for r in old.collect() if r[S.KEY] not in newest] + list(newest.values())
    assert_same_frames(merged, add_features(spark.createDataFrame(rows, old.schema)))


def test_without_landed_rows_the_refresh_is_the_feature_job(spark, odd):
    old = load_subscribers(spark, odd)
    parsed = LP.parse_landing(read_table(spark, odd, "landing_lines").limit(0))
    assert_same_frames(LP.merge_landed(old, parsed), old.where(F.lit(True)))


def test_weeks_are_those_of_utc_in_any_session(spark):
    times = ["2026-01-04T23:59:59.999999Z", "2026-01-05T00:00:00Z", "1969-12-28T12:00:00Z", "2026-06-28T03:00:00Z"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(utc_monday(F.col("t").cast("timestamp")).alias("w"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert [str(r.w) for r in rows.collect()] == ["2025-12-29", "2026-01-05", "1969-12-22", "2026-06-22"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_input_drift_matches_comparing_at_every_value(spark, odd):
    found = {(r.week, r.input): r for r in models.live_input_drift(spark, odd).collect()}
    requests = read_table(spark, odd, "score_requests")
    accepted = {r.request_id: r.sent_at for r in T.validate_requests(requests).where("accepted").collect()}
    live, past = defaultdict(list), defaultdict(list)
    for r in models.request_records(requests).collect():
        if r.request_id in accepted:
            day = accepted[r.request_id].date()
            for name, value in zip(S.MODEL_INPUTS, r.inputs):
                live[day - timedelta(days=day.weekday()), name].append(value)
    for r in training.split_table(spark, odd).collect():
        for name, value in zip(S.MODEL_INPUTS, r.features):
            past[name].append(None if value is None or value != value else value)
    assert set(found) == set(live)
    for (week, name), values in live.items():
        row = found[week, name]
        a, b = (sorted(v for v in side if v is not None) for side in (values, past[name]))
        assert (row.live_values, row.live_missing) == (len(a), len(values) - len(a))
        assert (row.training_values, row.training_missing) == (len(b), len(past[name]) - len(b))
        gap = max(abs(bisect_right(a, x) / len(a) - bisect_right(b, x) / len(b)) for x in {*a, *b}) if a and b else None
        assert row.max_gap == pytest.approx(gap)
