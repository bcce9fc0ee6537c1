import pytest
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.functions import csv_fields
from churnwise.operators import dictionary as D
from churnwise.operators import landing as L
from churnwise.plans import landing as LP
from frames import assert_same_rows, duck

CASES = [
    (LP.landing_ingest, L.LANDING_INGEST_SQL),
    (LP.landing_rejects, L.LANDING_REJECTS_SQL),
    (LP.landing_file_inventory, L.LANDING_FILE_INVENTORY_SQL),
    (LP.category_dictionary, D.CATEGORY_DICTIONARY_SQL),
    (LP.encode_landing_rows, D.ENCODE_LANDING_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_landing_matches_reference_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def split_outside_quotes(line):
    """Brute force: split at commas outside double quotes, then unquote."""
    fields, cur, inside = [], "", False
    for ch in line:
        if ch == '"':
            inside = not inside
            cur += ch
        elif ch == "," and not inside:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    out = []
    for f in fields:
        body = f[1:-1]
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"' and body.replace('""', "").count('"') == 0:
            out.append(body.replace('""', '"'))
        else:
            out.append(f)
    return out


LINES = [
    "a,b,c", "", ",", ",,", '"x,y",z', '"he said ""hi""",2', '"unterminated,rest', 'mid"quote,x',
    '"a"b,c', 'a,"",b', '"",', "é,Ｙｅｓ,\t", '"q""",r', '""""', 'x,"a,b,c",y,"d"',
]


def test_csv_fields_against_brute_force(spark):
    df = spark.createDataFrame([(s,) for s in LINES], "line string")
    got = [r.f for r in df.select(csv_fields("line").alias("f")).collect()]
    assert got == [split_outside_quotes(s) for s in LINES]


def _lines(spark, files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, line, None))
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, arrived_at timestamp")


HEADER = ",".join(S.RAW_COLUMNS)
GOOD = "K-1,Female,0,Yes,No,5,Yes,No,DSL,No,No,No,No,No,No,One year,No,\"Bank transfer, automatic\",20.5, ,No"


def test_parse_rules_on_built_files(spark):
    # Made-up landing files for the test: BOM, CR line ends, repeated header,
    # empty lines, short and long lines and bad numbers.
    files = {
        "landing/dt=2026-01-01/a.csv": [
            "﻿" + HEADER + "\r", GOOD + "\r", "", HEADER, GOOD.replace("K-1", "K-2") + ",extra",
            GOOD.replace("K-1,", ",", 1), GOOD.replace(",5,", ",5.0,"), GOOD.replace("20.5", "2x"),
            GOOD.replace(",0,", ",,").replace("20.5", ""), "\r",
        ],
    }
    parsed = LP.parse_landing(_lines(spark, files))
    rows = {r.line_no: r for r in parsed.collect()}
    assert set(rows) == {2, 5, 6, 7, 8, 9}  # header, repeated header and empty lines are skipped
    assert rows[2].reason is None and rows[2].PaymentMethod == "Bank transfer, automatic"
    assert rows[2].TotalCharges == " " and rows[2].MonthlyCharges == 20.5
    assert rows[5].reason == "field_count"
    assert rows[6].reason == "missing_key"
    assert rows[7].reason == "bad_integer"
    assert rows[8].reason == "bad_number"
    assert rows[9].reason is None and rows[9].SeniorCitizen is None and rows[9].MonthlyCharges is None
    rejects = L.rejected_lines(parsed).where(F.col("line_no") == 5).first()
    assert rejects.line == GOOD.replace("K-1", "K-2") + ",extra"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_data_line_is_accepted_or_rejected(spark, request, folder):
    d = request.getfixturevalue(folder)
    lines = spark.read.parquet(f"{d}/landing_lines.parquet")
    annotated = L.annotate_lines(lines)
    data = annotated.where(F.col("kind") == "data").select("file_name", "line_no")
    acc = LP.landing_ingest(spark, d).select("file_name", "line_no")
    rej = LP.landing_rejects(spark, d).select("file_name", "line_no")
    assert acc.intersect(rej).count() == 0
    assert data.exceptAll(acc.unionByName(rej)).count() == 0
    assert acc.unionByName(rej).exceptAll(data).count() == 0


def test_inventory_finds_redelivered_copy(spark):
    body = [HEADER, GOOD, GOOD.replace("K-1", "K-9")]
    rows = []
    for name, t in [("landing/dt=2026-01-02/a.csv", "2026-01-02 10:00:00"),
                    ("landing/dt=2026-01-02/a-redelivered.csv", "2026-01-03 10:00:00"),
                    ("landing/dt=2026-01-02/b.csv", "2026-01-02 11:00:00")]:
        lines = body if name != "landing/dt=2026-01-02/b.csv" else body[:2]
        rows += [(name, i + 1, line, t) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string, arrived_at string") \
        .withColumn("arrived_at", F.to_timestamp("arrived_at"))
    inv = {r.file_name: r for r in L.file_inventory(df).collect()}
    assert inv["landing/dt=2026-01-02/a-redelivered.csv"].duplicate_of == "landing/dt=2026-01-02/a.csv"
    assert inv["landing/dt=2026-01-02/a.csv"].duplicate_of is None
    assert inv["landing/dt=2026-01-02/b.csv"].duplicate_of is None
    assert inv["landing/dt=2026-01-02/a.csv"].data_lines == 2
    assert str(inv["landing/dt=2026-01-02/b.csv"].business_date) == "2026-01-02"


def test_dictionary_laws(spark, odd):
    rows = LP.category_dictionary(spark, odd).collect()
    by_col = {}
    for r in rows:
        by_col.setdefault(r.column, []).append((r.value, r.code))
    assert set(by_col) == set(S.CATEGORICAL_INPUTS)
    for pairs in by_col.values():
        codes = sorted(c for _, c in pairs)
        assert codes == list(range(len(codes)))
        by_value = sorted(pairs, key=lambda vc: vc[0].encode("utf-8"))
        assert [c for _, c in by_value] == codes


def test_a_file_name_without_a_date_has_none(spark):
    inventory = L.file_inventory(_lines(spark, {"landing/undated.csv": [HEADER, GOOD], "landing/dt=2026-13-45/b.csv": [HEADER]}))
    assert [r.business_date for r in inventory.collect()] == [None, None]


def test_a_very_long_quoted_field_parses(spark):
    # made-up text with commas and doubled quotes
    long = 'a,""b"" ' * 100_000
    row = spark.createDataFrame([(f'1,"{long}",x,"open',)], "line string").select(csv_fields("line").alias("f")).first()
    assert row.f == ["1", long.replace('""', '"'), "x", '"open']


def test_a_column_may_have_very_many_values(spark):
    values = spark.range(200_000).select(*[
        F.concat(F.lit("v"), F.hex(F.xxhash64("id"))).alias(c) if c == "Contract" else F.lit("one").alias(c)
        for c in S.CATEGORICAL_INPUTS
    ])
    codes = D.category_dictionary(values).where("column = 'Contract'")
    ordered = sorted(r.Contract for r in values.select("Contract").collect())
    assert [r.value for r in codes.orderBy("code").collect()] == ordered
    assert codes.agg(F.min("code"), F.max("code")).first() == (0, 199_999)
    unseen = spark.createDataFrame([("Contract", "new"), ("Contract", ordered[7]), ("Partner", "new")], "column string, value string")
    assert {(r[0], r[1]): r.code for r in D.with_codes(unseen, D.category_dictionary(values)).collect()} == {
        ("Contract", "new"): 200_000, ("Contract", ordered[7]): 7, ("Partner", "new"): 1}
