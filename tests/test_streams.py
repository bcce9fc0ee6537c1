import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.operators import landing as L
from churnwise.operators import traffic as T
from churnwise.operators.features import add_features
import pytest

from churnwise.operators.outcomes import LIVE_OUTCOME_AUC_SQL, live_outcome_auc
from churnwise.streaming.capture_stream import (
    REQUESTS_SCHEMA,
    RESPONSES_SCHEMA,
    read_capture_table,
    run_capture_stream,
)
from churnwise.streaming.landing_stream import STREAM_LANDING_FEATURES_SQL, run_landing_stream
from churnwise.streaming.outcome_stream import (
    REPORTS,
    outcome_events,
    read_outcomes,
    run_outcome_stream,
    update_outcomes,
)
from churnwise.streaming.sinks import committed_attempts, read_batches
from frames import assert_same_frames, assert_same_rows, duck


def _chunks(table, order_cols, parts):
    """Cuts ``table`` (a pyarrow table) into ``parts`` pieces of about equal
    row counts in the order of ``order_cols``."""
    df = table.to_pandas().sort_values(order_cols, kind="stable")
    n = len(df)
    return [df.iloc[i * n // parts:(i + 1) * n // parts] for i in range(parts)]


def _write(table, folder, chunks, numbers):
    """Writes the numbered pieces as files with increasing modification
    times, so a file stream takes them in order."""
    os.makedirs(folder, exist_ok=True)
    for i in numbers:
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunks[i], schema=table.schema, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))


def test_capture_stream_equals_batch_across_batches_and_a_restart(spark, odd, tmp_path):
    req = pq.read_table(f"{odd}/score_requests.parquet")
    rsp = pq.read_table(f"{odd}/score_responses.parquet")
    req_parts, rsp_parts = _chunks(req, ["logged_at"], 4), _chunks(rsp, ["responded_at"], 4)
    _write(req, str(tmp_path / "requests"), req_parts, [0, 1])
    _write(rsp, str(tmp_path / "responses"), rsp_parts, [0, 1, 2])
    out, ckpt = str(tmp_path / "capture"), str(tmp_path / "ckpt")
    run_capture_stream(spark, str(tmp_path / "requests"), str(tmp_path / "responses"), out, ckpt, files_per_batch=1)
    first = read_capture_table(spark, out).count()
    # the rest of both logs arrives after a stop
    _write(req, str(tmp_path / "requests"), req_parts, [2, 3])
    _write(rsp, str(tmp_path / "responses"), rsp_parts, [3])
    run_capture_stream(spark, str(tmp_path / "requests"), str(tmp_path / "responses"), out, ckpt, files_per_batch=1)
    got = read_capture_table(spark, out)
    want = T.capture_traffic(spark.read.parquet(f"{odd}/score_requests.parquet"),
                             spark.read.parquet(f"{odd}/score_responses.parquet"))
    assert 0 < first < want.count()
    assert_same_frames(got, want)


def _late_reply_logs(spark, tmp_path):
    # made-up log rows: request 1 gets a 503 at once and a 200 two days later;
    # both logs move on in between, so the watermark passes request 1's lag
    req = spark.createDataFrame(
        [(1, "e", "K-1", "text/csv", "1", "2026-01-05 00:00:00", "2026-01-05 00:00:01"),
         (2, "e", "K-2", "text/csv", "2", "2026-01-06 12:00:00", "2026-01-06 12:00:00"),
         (3, "e", "K-3", "text/csv", "3", "2026-01-07 00:00:00", "2026-01-07 00:00:00")],
        "request_id bigint, endpoint string, customerID string, content_type string, body string, "
        "sent_at string, logged_at string",
    ).select("request_id", "endpoint", "customerID", "content_type", "body",
             F.to_timestamp("sent_at").alias("sent_at"), F.to_timestamp("logged_at").alias("logged_at"))
    rsp = spark.createDataFrame(
        [(1, 503, "timeout", "m", 1.0, "2026-01-05 00:00:02"),
         (2, 200, "0.1", "m", 1.0, "2026-01-06 12:00:00"),
         (1, 200, "0.9", "m", 1.0, "2026-01-07 00:00:00")],
        "request_id bigint, status_code int, body string, model_name string, latency_ms double, responded_at string",
    ).select("request_id", "status_code", "body", "model_name", "latency_ms",
             F.to_timestamp("responded_at").alias("responded_at"))
    for name, df in (("requests", req), ("responses", rsp)):
        for i, part in enumerate(df.orderBy(df.columns[-1]).collect()):
            path = str(tmp_path / name / f"part-{i}")
            spark.createDataFrame([part], df.schema).coalesce(1).write.parquet(path)
            for f in os.listdir(path):
                os.utime(os.path.join(path, f), (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))


def test_capture_table_pairs_replies_however_late(spark, tmp_path):
    _late_reply_logs(spark, tmp_path)
    out = str(tmp_path / "capture")
    run_capture_stream(spark, str(tmp_path / "requests" / "*"), str(tmp_path / "responses" / "*"),
                       out, str(tmp_path / "ckpt"), files_per_batch=1)
    rows = {r["request_id"]: r for r in read_capture_table(spark, out).collect()}
    assert rows[1]["output"]["status_code"] == 200 and rows[1]["attempts"] == 2
    assert rows[1]["output"]["body"] == "0.9"
    assert rows[2]["output"]["status_code"] == 200 and rows[3]["output"] is None


def test_landing_stream_equals_batch_across_batches_and_a_restart(spark, odd, tmp_path):
    lines = pq.read_table(f"{odd}/landing_lines.parquet")
    # cut in arrival order at row counts, so landed files straddle micro-batches
    parts = _chunks(lines, ["arrived_at", "file_name", "line_no"], 7)
    _write(lines, str(tmp_path / "landing"), parts, [0, 1])
    out, quarantine, ckpt = str(tmp_path / "featured"), str(tmp_path / "quarantine"), str(tmp_path / "ckpt")
    run_landing_stream(spark, str(tmp_path / "landing"), out, quarantine, ckpt, files_per_batch=1)
    _write(lines, str(tmp_path / "landing"), parts, [2, 3, 4, 5, 6])
    run_landing_stream(spark, str(tmp_path / "landing"), out, quarantine, ckpt, files_per_batch=1)
    got = read_batches(spark, out)
    parsed = L.parse_lines(L.annotate_lines(spark.read.parquet(f"{odd}/landing_lines.parquet")))
    want = add_features(L.accepted_rows(parsed))
    assert got.columns == ["file_name", "line_no", *S.RAW_COLUMNS, *[c for c, _ in S.ENGINEERED]]
    assert_same_frames(got, want)
    assert_same_rows(got, duck(odd), STREAM_LANDING_FEATURES_SQL)
    assert_same_frames(read_batches(spark, quarantine), L.rejected_lines(parsed))


def test_lines_wait_for_a_header_that_arrives_later(spark, odd, tmp_path):
    lines = pq.read_table(f"{odd}/landing_lines.parquet")
    parts = _chunks(lines, ["line_no", "file_name"], 3)[::-1]  # every file's last lines come first
    out, state = str(tmp_path / "rows"), str(tmp_path / "ckpt")
    for numbers in ([0], [1, 2]):  # with a stop in between
        _write(lines, str(tmp_path / "landing"), parts, numbers)
        run_landing_stream(spark, str(tmp_path / "landing"), out, str(tmp_path / "bad"), state, files_per_batch=1)
    parsed = L.parse_lines(L.annotate_lines(spark.read.parquet(f"{odd}/landing_lines.parquet")))
    assert_same_frames(read_batches(spark, out), add_features(L.accepted_rows(parsed)))


def test_stream_scores_equal_batch_scores(spark, odd, tmp_path):
    from churnwise.plans import models, streams

    scored = streams.stream_score_landing(spark, odd)
    parsed = L.parse_lines(L.annotate_lines(spark.read.parquet(f"{odd}/landing_lines.parquet")))
    model = models.load_model(models.trained_model(spark, odd).model_path)
    want = model.transform(L.accepted_rows(parsed)).select("file_name", "line_no", S.KEY, "p")
    assert_same_frames(scored.drop("risk_band"), want)


def test_sink_reads_each_batch_once_and_skips_unfinished_attempts(spark, tmp_path):
    from churnwise.streaming.sinks import write_batch

    folder = str(tmp_path / "sink")
    write_batch(spark.range(3), folder, 0)
    write_batch(spark.range(3), folder, 0)  # the same batch replayed
    write_batch(spark.range(10, 12), folder, 1)
    # an attempt cut short: data written, no commit record
    spark.range(100, 105).write.parquet(f"{folder}/batch=2/attempt=aunfinished")
    assert sorted(r[0] for r in read_batches(spark, folder).collect()) == [0, 1, 2, 10, 11]


def test_compaction_keeps_the_rows_and_later_batches(spark, tmp_path):
    from churnwise.streaming.sinks import compact, committed_attempts, write_batch

    folder = str(tmp_path / "sink")
    for b in range(4):
        write_batch(spark.range(b * 10, b * 10 + 3), folder, b)
    write_batch(spark.range(3), folder, 0)  # a replayed batch
    assert compact(spark, folder) == 3
    write_batch(spark.range(100, 102), folder, 4)  # a batch after the compaction
    want = sorted([b * 10 + i for b in range(4) for i in range(3)] + [100, 101])
    assert sorted(r[0] for r in read_batches(spark, folder).collect()) == want
    read = {r["batch"]: r["attempt"] for r in committed_attempts(spark, folder).collect()}
    assert set(read) == {3, 4} and read[3].startswith("c")
    # compacting again folds the compaction and the later batch
    assert compact(spark, folder) == 4
    assert sorted(r[0] for r in read_batches(spark, folder).collect()) == want


def test_capture_table_reads_the_same_after_compaction(spark, odd, tmp_path):
    from churnwise.streaming.capture_stream import compact_capture_table

    req = pq.read_table(f"{odd}/score_requests.parquet")
    rsp = pq.read_table(f"{odd}/score_responses.parquet")
    req_parts, rsp_parts = _chunks(req, ["logged_at"], 3), _chunks(rsp, ["responded_at"], 3)
    _write(req, str(tmp_path / "requests"), req_parts, [0, 1])
    _write(rsp, str(tmp_path / "responses"), rsp_parts, [0, 1])
    out, ckpt = str(tmp_path / "capture"), str(tmp_path / "ckpt")
    run_capture_stream(spark, str(tmp_path / "requests"), str(tmp_path / "responses"), out, ckpt, files_per_batch=1)
    assert compact_capture_table(spark, out) is not None
    _write(req, str(tmp_path / "requests"), req_parts, [2])
    _write(rsp, str(tmp_path / "responses"), rsp_parts, [2])
    run_capture_stream(spark, str(tmp_path / "requests"), str(tmp_path / "responses"), out, ckpt, files_per_batch=1)
    want = T.capture_traffic(spark.read.parquet(f"{odd}/score_requests.parquet"),
                             spark.read.parquet(f"{odd}/score_responses.parquet"))
    assert_same_frames(read_capture_table(spark, out), want)


def test_outcomes_equal_the_batch_result_however_the_logs_interleave(spark, odd, tmp_path):
    names = {"score_requests": ["logged_at"], "score_responses": ["responded_at"], "churn_reports": ["reported_at"]}
    tables = {name: pq.read_table(f"{odd}/{name}.parquet") for name in names}
    parts = {name: _chunks(tables[name], order, 3) for name, order in names.items()}
    # reports run ahead first, then lag behind, with a stop in between
    arrivals = [
        {"score_requests": [0], "score_responses": [0], "churn_reports": [0, 1]},
        {"score_requests": [1, 2], "score_responses": [1, 2], "churn_reports": [2]},
    ]
    folders, out = [str(tmp_path / name) for name in names], str(tmp_path / "outcomes")
    for arrived in arrivals:
        for name, numbers in arrived.items():
            _write(tables[name], str(tmp_path / name), parts[name], numbers)
        run_outcome_stream(spark, *folders, out, str(tmp_path / "checkpoint"), files_per_batch=1)
    assert_same_rows(live_outcome_auc(read_outcomes(spark, out)), duck(odd), LIVE_OUTCOME_AUC_SQL)


def test_reports_correct_outcomes_that_are_already_known(spark, tmp_path):
    # made-up log rows; the report about "a" comes after its score, is repeated, and then withdrawn
    body = ",".join(["1"] * 30)
    t = [datetime(2026, 3, day) for day in range(1, 9)]
    asked = [(i, "e", who, "text/csv", body, t[1], t[1]) for i, who in enumerate(["a", "b", "a"])]
    answered = [(i, 200, f"0.{i + 1}\n", "m", 1.0, t[1]) for i in range(3)]
    batches = [(asked, answered[:2], []), ([], answered[2:], [("a", t[3], t[4])]), ([], [], [("a", t[3], t[4]), ("b", t[0], t[5])]),
               ([], [], [("a", None, t[6])])]
    states = []
    for number, rows in enumerate(batches):
        logs = [spark.createDataFrame(r, s) for r, s in zip(rows, (REQUESTS_SCHEMA, RESPONSES_SCHEMA, REPORTS))]
        for _ in range(2):  # a micro-batch that is run again changes nothing
            update_outcomes(outcome_events(*logs), number, str(tmp_path))
        states.append({r.request_id: (r.p, r.churned_at) for r in read_outcomes(spark, str(tmp_path)).collect()})
    assert states[0] == {0: (0.1, None), 1: (0.2, None)}
    assert states[1] == {0: (0.1, t[3]), 1: (0.2, None), 2: (0.3, t[3])}
    assert states[2] == {0: (0.1, t[3]), 1: (0.2, t[0]), 2: (0.3, t[3])}
    assert states[3] == {0: (0.1, None), 1: (0.2, t[0]), 2: (0.3, None)}
    left = live_outcome_auc(read_outcomes(spark, str(tmp_path))).first()
    assert (left.requests, left.churned, left.auc) == (2, 0, None)  # "b" had left before it was scored


def test_small_log_files_share_an_outcome_batch(spark, odd, tmp_path):
    names = {"score_requests": ["logged_at"], "score_responses": ["responded_at"], "churn_reports": ["reported_at"]}
    for name, order in names.items():
        table = pq.read_table(f"{odd}/{name}.parquet")
        _write(table, str(tmp_path / name), _chunks(table, order, 4), range(4))
    out = str(tmp_path / "outcomes")
    run_outcome_stream(spark, *[str(tmp_path / name) for name in names], out, str(tmp_path / "checkpoint"))
    assert committed_attempts(spark, f"{out}/outcomes").count() == 1
    assert_same_rows(live_outcome_auc(read_outcomes(spark, out)), duck(odd), LIVE_OUTCOME_AUC_SQL)


def test_small_landing_files_share_a_micro_batch(spark, odd, tmp_path):
    lines = pq.read_table(f"{odd}/landing_lines.parquet")
    _write(lines, str(tmp_path / "landing"), _chunks(lines, ["arrived_at", "file_name", "line_no"], 4), range(4))
    out, quarantine = str(tmp_path / "featured"), str(tmp_path / "quarantine")
    run_landing_stream(spark, str(tmp_path / "landing"), out, quarantine, str(tmp_path / "ckpt"))
    assert committed_attempts(spark, out).count() == committed_attempts(spark, quarantine).count() == 1
    assert_same_rows(read_batches(spark, out), duck(odd), STREAM_LANDING_FEATURES_SQL)


def test_small_log_files_share_a_capture_batch(spark, odd, tmp_path):
    for name, order in {"score_requests": ["logged_at"], "score_responses": ["responded_at"]}.items():
        table = pq.read_table(f"{odd}/{name}.parquet")
        _write(table, str(tmp_path / name), _chunks(table, order, 4), range(4))
    out = str(tmp_path / "capture")
    run_capture_stream(spark, str(tmp_path / "score_requests"), str(tmp_path / "score_responses"), out, str(tmp_path / "ckpt"))
    assert committed_attempts(spark, f"{out}/requests").count() == 1
    want = T.capture_traffic(*[spark.read.parquet(f"{odd}/score_{name}.parquet") for name in ("requests", "responses")])
    assert_same_frames(read_capture_table(spark, out), want)
