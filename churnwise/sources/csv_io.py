"""CSV edges of the pipeline.

The raw export and the featured table travel as CSV with a header; the
training files are headerless and label-first.  Schemas are always declared,
never inferred: inference costs an extra pass over the input and can change
types from one delivery to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from churnwise import schema as S

# Options that make a CSV round trip lossless: keep leading and trailing
# spaces (a single-space TotalCharges matters), quote with doubled quotes.
_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads raw subscriber CSV files (header line, 21 columns) with the declared schema."""
    return spark.read.options(**_TEXT_OPTIONS).csv(path, schema=S.RAW_SCHEMA, header=True, mode="PERMISSIVE")


# A line break inside a value would end the row for any reader that splits files
# into lines.  Backslashes are escaped first, and by a letter of their own, so the
# order of undoing does not matter.
_ESCAPES = [("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r")]


def _rewritten(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    texts = {}
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            texts[field.name] = F.col(field.name)
            for old, new in pairs:
                texts[field.name] = F.replace(texts[field.name], F.lit(old), F.lit(new))
    return df.withColumns(texts)


def write_csv_with_header(df: DataFrame, path: str) -> None:
    """Writes a table as CSV part files with a header into a new folder; an
    existing folder is never written over (the write fails instead).  Line breaks
    and backslashes in texts are written as ``\\n``, ``\\r`` and ``\\b``."""
    _rewritten(df, _ESCAPES).write.options(**_TEXT_OPTIONS).csv(path, header=True, mode="errorifexists")


def read_featured_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads every ``*.csv`` part file of a featured-table folder.

    Each part file carries its own header line; ``header=True`` drops it from
    every file, so no header is ever taken as data.  Escaped line breaks come back.
    """
    rows = (
        spark.read.options(**_TEXT_OPTIONS)
        .option("pathGlobFilter", "*.csv")
        .csv(path, schema=S.FEATURED_SCHEMA, header=True, mode="PERMISSIVE")
    )
    return _rewritten(rows, [(new, old) for old, new in reversed(_ESCAPES)])


LABEL_FIRST_SCHEMA = StructType(
    [StructField("label", IntegerType(), True)]
    + [StructField(c, DoubleType(), True) for c in S.MODEL_INPUTS]
)


def write_label_first(df: DataFrame, path: str, label: str = "label", features: str = "features") -> None:
    """Writes (label, 30 inputs) as headerless CSV: label first, no key, no index."""
    cols = [F.col(label).cast("int")] + [
        F.col(features)[i].alias(c) for i, c in enumerate(S.MODEL_INPUTS)
    ]
    df.select(*cols).write.options(**_TEXT_OPTIONS).csv(path, header=False, mode="errorifexists")


def read_label_first(spark: SparkSession, path: str) -> DataFrame:
    """Reads a headerless label-first training file: field 0 is the label."""
    return spark.read.options(**_TEXT_OPTIONS).csv(path, schema=LABEL_FIRST_SCHEMA, header=False)
