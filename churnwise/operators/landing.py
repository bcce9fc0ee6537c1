"""Arriving subscriber CSV files, delivered as a table of text lines.

``annotate_lines`` classifies every line (header, empty, data) against its
file's header; ``parse_lines`` splits the data lines into fields, validates
and types them.  Both are plain DataFrame transformations: the only
per-file state, the header, comes from one grouped aggregation (partial per
task, so a file holding most of the lines is never gathered in one task)
joined back on ``file_name``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.functions import DECIMAL_PATTERN, WHOLE_PATTERN, csv_fields, drop_suffix

BOM = "﻿"

# Why a data line is set aside, in the order the checks apply.
REJECT_REASONS = ["field_count", "missing_key", "bad_integer", "bad_number"]


def file_heads(lines: DataFrame) -> DataFrame:
    """Per file: its first line number and that line's raw text.  Merging
    the heads of any split of the lines this way gives the heads of all."""
    return lines.groupBy("file_name").agg(
        F.min("line_no").alias("first_no"),
        F.min_by("line", "line_no").alias("first_line"),
    )


def annotate_lines(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Adds ``text`` (one trailing CR removed, and a leading BOM on a file's
    first line), ``header`` (the file's first line so cleaned) and ``kind``:
    'header' for the first line and later lines equal to it, 'empty', or
    'data'.  ``heads`` (as from ``file_heads``) gives the files' first lines
    when ``lines`` may hold only part of a file, as in a micro-batch."""
    heads = (file_heads(lines) if heads is None else heads).select(
        "file_name", "first_no",
        F.regexp_replace(drop_suffix("first_line", "\r"), f"^{BOM}", "").alias("header"),
    ).withColumn("header_fields", csv_fields("header"))
    joined = lines.join(heads, "file_name")
    no_cr = drop_suffix("line", "\r")
    text = F.when(F.col("line_no") == F.col("first_no"), F.regexp_replace(no_cr, f"^{BOM}", "")).otherwise(no_cr)
    return joined.withColumn("text", text).withColumn(
        "kind",
        F.when((F.col("line_no") == F.col("first_no")) | (F.col("text") == F.col("header")), "header")
        .when(F.col("text") == "", "empty")
        .otherwise("data"),
    )


def _nullif_empty(c):
    return F.when(c != "", c)


def _once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """Adds columns computed exactly once per row.  The values pass through a
    one-row ``inline``, which the optimizer cannot see through, so a filter
    on a column derived from them is never rewritten to repeat the (regex)
    work inside the filter or a join condition."""
    packed = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(packed)))


def parse_lines(annotated: DataFrame) -> DataFrame:
    """Data lines -> typed raw subscriber fields plus ``reason`` (NULL when
    the line is accepted).  Fields are named by the file's header.

    Each line is split once and its fields are put in the standard column
    order once; the checks and casts then only index that array."""
    data = annotated.where(F.col("kind") == "data")
    keep = ["file_name", "line_no", "line", *[c for c in annotated.columns if c == "arrived_at"]]
    split = _once(data, keep + ["header_fields"], fields=csv_fields("text"))
    names = F.array(*[F.lit(c) for c in S.RAW_COLUMNS])
    def by_name(n: Column) -> Column:
        pos = F.array_position(F.col("header_fields"), n).cast("int")
        return F.when(pos > 0, F.try_element_at(F.col("fields"), pos))

    ordered = F.transform(names, by_name)
    parsed = _once(split, keep, values=F.when(F.size("fields") == len(S.RAW_COLUMNS), ordered),
                   n_fields=F.size("fields"))
    f = {c: F.element_at(F.col("values"), i + 1) for i, c in enumerate(S.RAW_COLUMNS)}
    int_ok = {c: f[c].isNull() | (f[c] == "") | (f[c].rlike(WHOLE_PATTERN) & f[c].try_cast("int").isNotNull())
              for c in S.RAW_INT_COLUMNS}
    reason = (
        F.when(F.col("n_fields") != len(S.RAW_COLUMNS), "field_count")
        .when(f[S.KEY].isNull() | (f[S.KEY] == ""), "missing_key")
        .when(~(int_ok["SeniorCitizen"] & int_ok["tenure"]), "bad_integer")
        .when(~((f["MonthlyCharges"] == "") | f["MonthlyCharges"].rlike(DECIMAL_PATTERN)), "bad_number")
    )
    typed = []
    for field in S.RAW_SCHEMA.fields:
        v = _nullif_empty(f[field.name])
        if field.name in S.RAW_INT_COLUMNS:
            v = v.try_cast("int")
        elif field.name in S.RAW_DOUBLE_COLUMNS:
            v = v.try_cast("double")
        typed.append(v.alias(field.name))
    return parsed.select(*keep, reason.alias("reason"), *typed)


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Accepted lines as raw subscriber rows keyed by (file_name, line_no)."""
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *S.RAW_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their unchanged text and the first failed check."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def file_inventory(lines: DataFrame) -> DataFrame:
    """One row per landed file: line counts, header form, line endings,
    business date, arrival window and the earlier file it repeats.

    Candidates are found by a content fingerprint -- the line count and two
    64-bit hash sums over (line_no, line) -- grouped across files.  Each is then
    compared with its group's first file line by line, so a file delivered many
    times costs one comparison per delivery.  A name without a date gives NULL.
    """
    annotated = annotate_lines(lines)
    h1 = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("churnwise"), "line", "line_no").cast("decimal(38,0)")
    per_file = annotated.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "data").alias("data_lines"),
        F.max((F.col("line_no") == F.col("first_no")) & F.col("line").startswith(BOM)).alias("bom"),
        F.max(F.col("line").endswith("\r")).alias("crlf"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.sum(h1).alias("h1"),
        F.sum(h2).alias("h2"),
    )
    earliest = per_file.groupBy("lines", "h1", "h2").agg(
        F.min(F.struct("first_arrived_at", "file_name")).getField("file_name").alias("first_copy")
    )
    matched = per_file.join(earliest, ["lines", "h1", "h2"])
    pairs = matched.where("first_copy <> file_name").select("file_name", "first_copy", "lines")
    first = lines.select(F.col("file_name").alias("first_copy"), "line_no", F.col("line").alias("first_text"))
    confirmed = (
        lines.select("file_name", "line_no", "line").join(pairs, "file_name").join(first, ["first_copy", "line_no"])
        .groupBy("file_name", "first_copy", "lines").agg(F.count_if(F.col("line").eqNullSafe(F.col("first_text"))).alias("same"))
        .where("same = lines").select("file_name", F.col("first_copy").alias("duplicate_of"))
    )
    return matched.join(confirmed, "file_name", "left").select(
        "file_name", "lines", "data_lines", "bom", "crlf",
        F.regexp_extract("file_name", r"dt=(\d{4}-\d{2}-\d{2})", 1).try_cast("date").alias("business_date"),
        "first_arrived_at", "last_arrived_at", "duplicate_of",
    )


# Reference SQL.  Fields split at commas outside quotes with the same field
# pattern (RE2 syntax: no possessive quantifiers).
_LANDING_PARSE_SQL = r"""
WITH heads AS (
  SELECT file_name, min(line_no) AS first_no,
         regexp_replace(regexp_replace(arg_min(line, line_no), '\r$', ''), '^' || chr(65279), '') AS header
  FROM landing_lines GROUP BY file_name
),
a AS (
  SELECT l.file_name, l.line_no, l.line, h.header,
         CASE WHEN l.line_no = h.first_no
              THEN regexp_replace(regexp_replace(l.line, '\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(l.line, '\r$', '') END AS text,
         l.line_no = h.first_no AS is_first
  FROM landing_lines l JOIN heads h USING (file_name)
),
d AS (
  SELECT file_name, line_no, line,
         list_transform(regexp_extract_all(',' || text, ',((?:"[^"]*"|"[^"]*$|[^,"])*)', 1),
                        lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"')
                                  THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
  FROM a WHERE NOT is_first AND text <> header AND text <> ''
),
v AS (
  SELECT *,
    CASE WHEN len(fields) <> 21 THEN 'field_count'
         WHEN fields[1] = '' THEN 'missing_key'
         WHEN NOT ((fields[3] = '' OR (regexp_full_match(fields[3], '[+-]?[0-9]+') AND TRY_CAST(fields[3] AS INTEGER) IS NOT NULL))
               AND (fields[6] = '' OR (regexp_full_match(fields[6], '[+-]?[0-9]+') AND TRY_CAST(fields[6] AS INTEGER) IS NOT NULL)))
              THEN 'bad_integer'
         WHEN NOT (fields[19] = '' OR regexp_full_match(fields[19], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
              THEN 'bad_number' END AS reason
  FROM d
)
"""

LANDING_INGEST_SQL = _LANDING_PARSE_SQL + """
SELECT file_name, line_no,
  """ + ",\n  ".join(
    (f"CAST(nullif(fields[{i + 1}], '') AS INTEGER) AS {c}" if c in S.RAW_INT_COLUMNS
     else f"CAST(nullif(fields[{i + 1}], '') AS DOUBLE) AS {c}" if c in S.RAW_DOUBLE_COLUMNS
     else f"nullif(fields[{i + 1}], '') AS {c}")
    for i, c in enumerate(S.RAW_COLUMNS)
) + """
FROM v WHERE reason IS NULL
"""

LANDING_REJECTS_SQL = _LANDING_PARSE_SQL + """
SELECT file_name, line_no, line, reason FROM v WHERE reason IS NOT NULL
"""

LANDING_FILE_INVENTORY_SQL = r"""
WITH heads AS (
  SELECT file_name, min(line_no) AS first_no,
         regexp_replace(regexp_replace(arg_min(line, line_no), '\r$', ''), '^' || chr(65279), '') AS header,
         starts_with(arg_min(line, line_no), chr(65279)) AS bom
  FROM landing_lines GROUP BY file_name
),
a AS (
  SELECT l.*, h.header, h.bom, l.line_no = h.first_no AS is_first,
         CASE WHEN l.line_no = h.first_no
              THEN regexp_replace(regexp_replace(l.line, '\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(l.line, '\r$', '') END AS text
  FROM landing_lines l JOIN heads h USING (file_name)
),
f AS (
  SELECT file_name, count(*)::BIGINT AS lines,
         (count(*) FILTER (WHERE NOT is_first AND text <> header AND text <> ''))::BIGINT AS data_lines,
         bool_or(bom) AS bom, bool_or(ends_with(line, chr(13))) AS crlf,
         CAST(regexp_extract(file_name, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS business_date,
         min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
         string_agg(line_no::VARCHAR || ':' || line, chr(10) ORDER BY line_no) AS content
  FROM a GROUP BY file_name
),
e AS (SELECT content, arg_min(file_name, (first_arrived_at, file_name)) AS first_copy FROM f GROUP BY content)
SELECT file_name, lines, data_lines, bom, crlf, business_date, first_arrived_at, last_arrived_at,
       CASE WHEN first_copy <> file_name THEN first_copy END AS duplicate_of
FROM f JOIN e USING (content)
"""
