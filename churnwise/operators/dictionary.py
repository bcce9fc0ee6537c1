"""Category code dictionaries of the 15 categorical model inputs.

A dictionary is a small table (column, value, code): every distinct value of
a column, NULL written as the text 'nan', numbered 0..k-1 in code-point order.
It is built with one unpivot + distinct (partial aggregation, so repeated
values never pile up in a task) and a ranking by value range over the distinct values only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.operators.ranking import numbered
from churnwise.session import stored

MISSING_TEXT = "nan"


def long_categories(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Unpivots the categorical inputs to (keys..., column, value), NULL -> 'nan'."""
    keys = keys or []
    pairs = ", ".join(f"'{c}', `{c}`" for c in S.CATEGORICAL_INPUTS)
    return df.select(
        *keys, F.expr(f"stack({len(S.CATEGORICAL_INPUTS)}, {pairs}) AS (column, value)")
    ).withColumn("value", F.coalesce("value", F.lit(MISSING_TEXT)))


def category_dictionary(df: DataFrame) -> DataFrame:
    """(column, value, code): codes 0..k-1 by code-point order of the values.

    Values are numbered over all columns at once and range by range, so a column may have
    any number of them; each column's numbers then start at zero.
    """
    placed = stored(numbered(long_categories(df).distinct(), ["column", "value"], "place"), "dictionary")
    first = placed.groupBy("column").agg(F.min("place").alias("first"))  # one row per column
    return placed.join(F.broadcast(first), "column").select(
        "column", "value", (F.col("place") - F.col("first")).cast("int").alias("code")
    )


def with_codes(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``rows(..., column, value)`` with their ``code``.  A value that the dictionary lacks gets the
    column's size, one past its last code.  The dictionary is joined in, not collected."""
    known = stored(dictionary, "codes")  # read twice; its size decides how Spark joins it
    sizes = known.groupBy("column").agg(F.count("*").cast("int").alias("size"))
    return rows.join(known, ["column", "value"], "left").join(F.broadcast(sizes), "column", "left").select(
        *rows.columns, F.coalesce("code", "size", F.lit(0)).alias("code")
    )


CATEGORY_DICTIONARY_SQL = "WITH u AS (\n  " + "\n  UNION ".join(
    f"SELECT '{c}' AS \"column\", coalesce({c}, 'nan') AS value FROM subscribers" for c in S.CATEGORICAL_INPUTS
) + """
)
SELECT "column", value, (row_number() OVER (PARTITION BY "column" ORDER BY value) - 1)::INTEGER AS code FROM u
"""

_ENCODE_LANDING_ROWS_TEMPLATE = """
WITH dict AS ({dictionary}),
sizes AS (SELECT "column", count(*)::INTEGER AS size FROM dict GROUP BY "column"),
rows AS ({rows}),
u AS (
  {union}
)
SELECT u.file_name, u.line_no, u."column", u.value, coalesce(d.code, s.size, 0)::INTEGER AS code
FROM u LEFT JOIN dict d ON u."column" = d."column" AND u.value = d.value
LEFT JOIN sizes s ON u."column" = s."column"
"""


def _encode_landing_rows_sql() -> str:
    from churnwise.operators.landing import LANDING_INGEST_SQL

    union = "\n  UNION ALL ".join(
        f"SELECT file_name, line_no, '{c}' AS \"column\", coalesce({c}, 'nan') AS value FROM rows"
        for c in S.CATEGORICAL_INPUTS
    )
    return _ENCODE_LANDING_ROWS_TEMPLATE.format(
        dictionary=CATEGORY_DICTIONARY_SQL, rows=LANDING_INGEST_SQL, union=union
    )


ENCODE_LANDING_ROWS_SQL = _encode_landing_rows_sql()
