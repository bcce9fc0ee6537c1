"""Scoring traffic: request and response logs of the real-time endpoint.

Requests carry CSV records of the 30 model inputs; replies carry one
probability per record.  Everything here is per-row string work with
built-in higher-order functions plus per-request aggregations, so a request
is never joined to more than its own replies and no pair of requests is
ever compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.functions import DECIMAL_PATTERN, drop_suffix, parse_decimal, split_records

N_INPUTS = len(S.MODEL_INPUTS)
CSV_CONTENT = "text/csv"


def _fields(record: Column) -> Column:
    return F.split(record, ",", -1)


def good_record(record: Column, width: int = N_INPUTS) -> Column:
    """Exactly ``width`` comma-separated fields, each (spaces trimmed) a
    decimal number or the text 'nan'."""
    fields = _fields(record)
    return (F.size(fields) == width) & F.forall(
        fields, lambda f: F.trim(f).rlike(DECIMAL_PATTERN) | (F.trim(f) == "nan")
    )


def validate_requests(requests: DataFrame, width: int = N_INPUTS) -> DataFrame:
    """Adds ``records_arr``, ``records``, ``bad_records``, ``accepted`` and ``reason``."""
    recs = split_records("body")
    csv = F.col("content_type").startswith(CSV_CONTENT)
    bad = F.size(F.filter("records_arr", lambda r: ~good_record(r, width)))
    wrong_width = F.exists("records_arr", lambda r: F.size(_fields(r)) != width)
    return (
        requests.withColumn("records_arr", recs)
        .withColumn("records", F.size("records_arr").cast("int"))
        .withColumn("bad_records", bad.cast("int"))
        .withColumn("accepted", csv & (F.col("bad_records") == 0))
        .withColumn(
            "reason",
            F.when(~csv, "content_type")
            .when(wrong_width, "field_count")
            .when(F.col("bad_records") > 0, "bad_value"),
        )
    )


def request_validation(requests: DataFrame) -> DataFrame:
    return validate_requests(requests).select("request_id", "records", "bad_records", "accepted", "reason")


def reply_values(body: Column) -> Column:
    """A 200 reply body -> array of probabilities (NULL where a line is not a number)."""
    lines = F.split(drop_suffix(body, "\n"), "\n", -1)
    return F.transform(lines, lambda x: parse_decimal(F.regexp_replace(x, r"^[ \r]+|[ \r]+$", "")))


def response_parse(responses: DataFrame) -> DataFrame:
    """One row per line of every distinct status-200 reply."""
    ok = responses.dropDuplicates().where(F.col("status_code") == 200)
    return ok.select(
        "request_id", "responded_at", "model_name",
        F.posexplode(reply_values(F.col("body"))).alias("pos", "p"),
    ).select("request_id", "responded_at", "model_name", (F.col("pos") + 1).cast("int").alias("record_no"), "p")


def _latest_first(ts: str) -> Column:
    return -F.unix_micros(F.col(ts))


def final_success(responses: DataFrame) -> DataFrame:
    """Per request, its last status-200 reply (latest responded_at, ties to
    the lower body), as (request_id, model_name, values)."""
    best = (
        responses.where(F.col("status_code") == 200)
        .groupBy("request_id")
        .agg(F.min(F.struct(_latest_first("responded_at").alias("k"), F.col("body"), F.col("model_name"))).alias("r"))
    )
    return best.select(
        "request_id",
        F.col("r.model_name").alias("model_name"),
        reply_values(F.col("r.body")).alias("values"),
    )


def pair_records(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Records of accepted requests with the value at the same position in the
    final successful reply; also carries ``records`` and ``model_name``."""
    valid = validate_requests(requests).where("accepted")
    records = valid.select(
        "request_id", S.KEY, "records", F.posexplode("records_arr").alias("pos", "record")
    )
    joined = records.join(final_success(responses), "request_id", "left")
    paired = F.col("values").isNotNull() & (F.size("values") == F.col("records"))
    return joined.select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        S.KEY, "record",
        F.when(paired, F.element_at("values", F.col("pos") + 1)).alias("p"),
        F.coalesce(paired, F.lit(False)).alias("paired"),
        "records", "model_name",
    )


def request_response_pairing(requests: DataFrame, responses: DataFrame) -> DataFrame:
    return pair_records(requests, responses).select("request_id", "record_no", S.KEY, "record", "p", "paired")


def reply_summary(responses: DataFrame) -> DataFrame:
    """Per request: distinct reply rows (attempts) and the final reply
    (latest responded_at, ties to the lower status code, then body)."""
    distinct = responses.dropDuplicates()
    agg = distinct.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.min(F.struct(
            _latest_first("responded_at").alias("k"), "status_code", "body", "model_name", "responded_at"
        )).alias("r"),
    )
    return agg.select(
        "request_id", "attempts",
        F.struct(
            F.col("r.status_code").alias("status_code"),
            F.col("r.body").alias("body"),
            F.col("r.model_name").alias("model_name"),
            F.col("r.responded_at").alias("responded_at"),
        ).alias("output"),
    )


def captured(request_id: Column, sample_percent: float) -> Column:
    """Whether a request is in the captured share: a stable hash of its id
    falls below the percentage (in hundredths of a percent), so a request is
    captured or not whatever job or batch sees it."""
    if sample_percent >= 100:
        return F.lit(True)
    bucket = F.pmod(F.xxhash64(request_id), F.lit(10_000))
    return bucket < F.lit(int(round(sample_percent * 100)))


def sample_slot(request_id: Column) -> Column:
    """A request's place from 0 to 99 in the captured share: it is captured at every
    percentage above its slot."""
    return F.floor(F.pmod(F.xxhash64(request_id), F.lit(10_000)) / 100).cast("int")


def capture_log(requests: DataFrame, summary: DataFrame, sample_percent: float = 100.0) -> DataFrame:
    """One capture row per captured request: its input and its final output.
    ``sample_percent`` is the share of requests captured (all by default)."""
    if sample_percent < 100:
        requests = requests.where(captured(F.col("request_id"), sample_percent))
    return requests.join(summary, "request_id", "left").select(
        "request_id", "endpoint", S.KEY, "sent_at",
        F.struct("content_type", "body").alias("input"),
        F.when(F.col("output.status_code").isNotNull(), F.col("output")).alias("output"),
        F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"),
    )


def capture_traffic(requests: DataFrame, responses: DataFrame, sample_percent: float = 100.0) -> DataFrame:
    return capture_log(requests, reply_summary(responses), sample_percent)


def live_scores(requests: DataFrame, responses: DataFrame, labels: DataFrame) -> DataFrame:
    """One-record accepted requests with a usable paired score and a known
    customer, labelled; a customer scored often counts often."""
    pairs = pair_records(requests, responses).where(
        (F.col("records") == 1) & F.col("paired") & F.col("p").isNotNull() & ~F.isnan("p")
    )
    return pairs.join(labels, S.KEY).select("model_name", S.KEY, "label", "p")


# Reference SQL.
_REQUESTS_SQL = r"""
WITH rq AS (
  SELECT *, list_transform(
              string_split(CASE WHEN ends_with(body, chr(10)) THEN body[1:length(body) - 1] ELSE body END, chr(10)),
              lambda r: CASE WHEN ends_with(r, chr(13)) THEN r[1:length(r) - 1] ELSE r END) AS recs
  FROM score_requests
),
rv AS (
  SELECT *, len(recs)::INTEGER AS records,
    len(list_filter(recs, lambda r: NOT (len(string_split(r, ',')) = 30 AND
        list_bool_and(list_transform(string_split(r, ','), lambda f:
          regexp_full_match(trim(f), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(f) = 'nan')))))::INTEGER
      AS bad_records,
    list_bool_or(list_transform(recs, lambda r: len(string_split(r, ',')) <> 30)) AS wrong_width
  FROM rq
)
"""

REQUEST_VALIDATION_SQL = _REQUESTS_SQL + """
SELECT request_id, records, bad_records,
       starts_with(content_type, 'text/csv') AND bad_records = 0 AS accepted,
       CASE WHEN NOT starts_with(content_type, 'text/csv') THEN 'content_type'
            WHEN wrong_width THEN 'field_count'
            WHEN bad_records > 0 THEN 'bad_value' END AS reason
FROM rv
"""

_REPLY_VALUES = r"""list_transform(
    string_split(CASE WHEN ends_with({b}, chr(10)) THEN {b}[1:length({b}) - 1] ELSE {b} END, chr(10)),
    lambda x: CASE WHEN regexp_full_match(regexp_replace(x, '^[ \r]+|[ \r]+$', '', 'g'),
                                          '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN regexp_replace(x, '^[ \r]+|[ \r]+$', '', 'g')::DOUBLE END)"""

RESPONSE_PARSE_SQL = """
WITH r AS (SELECT DISTINCT * FROM score_responses WHERE status_code = 200),
v AS (SELECT request_id, responded_at, model_name, """ + _REPLY_VALUES.format(b="body") + """ AS vals FROM r)
SELECT request_id, responded_at, model_name, (i)::INTEGER AS record_no, vals[i] AS p
FROM v, range(1, len(vals) + 1) AS t(i)
"""

_PAIRING_SQL = _REQUESTS_SQL + """,
fs AS (
  SELECT request_id, arg_min(body, (-epoch_us(responded_at), body)) AS body,
         arg_min(model_name, (-epoch_us(responded_at), body)) AS model_name
  FROM score_responses WHERE status_code = 200 GROUP BY request_id
),
fv AS (SELECT request_id, model_name, """ + _REPLY_VALUES.format(b="body") + """ AS vals FROM fs),
pr AS (
  SELECT rv.request_id, i::INTEGER AS record_no, rv.customerID, rv.recs[i] AS record, rv.records, fv.model_name,
         coalesce(fv.vals IS NOT NULL AND len(fv.vals) = rv.records, false) AS paired, fv.vals[i] AS v
  FROM rv, range(1, rv.records + 1) AS t(i)
  LEFT JOIN fv ON fv.request_id = rv.request_id
  WHERE starts_with(rv.content_type, 'text/csv') AND rv.bad_records = 0
)
"""

PAIRED_RECORDS_SQL = _PAIRING_SQL + "SELECT * FROM pr"

REQUEST_RESPONSE_PAIRING_SQL = _PAIRING_SQL + """
SELECT request_id, record_no, customerID, record, CASE WHEN paired THEN v END AS p, paired FROM pr
"""

CAPTURE_TRAFFIC_SQL = """
WITH d AS (SELECT DISTINCT * FROM score_responses),
s AS (
  SELECT request_id, count(*)::INTEGER AS attempts,
         arg_min({'status_code': status_code, 'body': body, 'model_name': model_name, 'responded_at': responded_at},
                 (-epoch_us(responded_at), status_code, body)) AS output
  FROM d GROUP BY request_id
)
SELECT q.request_id, q.endpoint, q.customerID, q.sent_at,
       {'content_type': q.content_type, 'body': q.body} AS input,
       s.output, coalesce(s.attempts, 0)::INTEGER AS attempts
FROM score_requests q LEFT JOIN s USING (request_id)
"""


def _live_auc_sql() -> str:
    from churnwise.operators.holdout import _AUC_BODY

    scored = _PAIRING_SQL + """,
labels AS (
  SELECT customerID, max(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END) AS label FROM subscribers GROUP BY customerID
),
lh AS (
  SELECT pr.model_name, labels.label, pr.v AS p FROM pr JOIN labels USING (customerID)
  WHERE pr.records = 1 AND pr.paired AND pr.v IS NOT NULL AND NOT isnan(pr.v)
)""" + _AUC_BODY.format(g="model_name")
    return f"""
SELECT model_name, (positives + negatives)::BIGINT AS requests, positives, negatives, auc
FROM ({scored}) AS a
"""


LIVE_AUC_BY_MODEL_SQL = _live_auc_sql()
