"""Reusable Column expressions.

All helpers return plain ``pyspark.sql.Column`` objects built from built-in
functions, so they stay inside whole-stage codegen (or at least inside the
JVM) and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  No spaces anywhere; \z also rules out a final line break.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole number: optional sign and digits.
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"

# One CSV field after its leading comma: a run of quoted segments ("...",
# commas allowed inside) and characters other than comma and quote; an
# unterminated quote runs to the end of the line.  This splits exactly at the
# commas outside double quotes.  The line gets a comma prepended, so every
# match consumes at least one character and empty fields are never skipped.
CSV_FIELD_PATTERN = r',((?:"[^"]*+"|"[^"]*+\z|[^,"]++)*+)'
_QUOTED = r'^"(?:[^"]++|"")*+"\z'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(cond: Column) -> Column:
    """1 when ``cond`` is true, else 0 (also when it is NULL)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def nan_to_null(c: Column | str) -> Column:
    """A double column with NaN turned into NULL."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def utc_monday(time: Column | str) -> Column:
    """The Monday of a timestamp's week in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_micros(_col(time)) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), day - F.pmod(day + 3, F.lit(7)))


def is_decimal(text: Column | str) -> Column:
    """True when the text is a decimal number (see DECIMAL_PATTERN)."""
    return _col(text).rlike(DECIMAL_PATTERN)


def parse_decimal(text: Column | str) -> Column:
    """The text's value as a double when it is a decimal number, else NULL."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def drop_suffix(text: Column | str, suffix: str) -> Column:
    """Removes one occurrence of ``suffix`` from the end of the text."""
    t = _col(text)
    n = len(suffix)
    return F.when(t.endswith(suffix), t.substr(F.lit(1), F.length(t) - F.lit(n))).otherwise(t)


def csv_fields(line: Column | str) -> Column:
    """Splits one CSV line into its fields.

    Commas inside double quotes do not split; a quoted field loses its quotes
    and a doubled quote inside it stands for one.  Nothing is trimmed.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(CSV_FIELD_PATTERN), F.lit(1))
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(_QUOTED),
            F.replace(f.substr(F.lit(2), F.length(f) - F.lit(2)), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def split_records(body: Column | str) -> Column:
    """Splits a request body into records.

    One trailing line feed is removed, the rest is split at line feeds, and
    each record loses one trailing carriage return.  An empty body is one
    empty record.
    """
    b = drop_suffix(body, "\n")
    return F.transform(F.split(b, "\n", -1), lambda r: drop_suffix(r, "\r"))
