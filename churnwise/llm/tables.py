"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.session import stored

__all__ = ["UPPER", "ascii_lower", "matches", "small", "small_batches", "stored"]

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only.  Pure ASCII text takes the faster general function,
    which does the same there."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def small(table: DataFrame, most_rows: int) -> DataFrame:
    """``table`` marked for broadcasting if it has at most ``most_rows`` rows;
    larger ones are left to a shuffled join."""
    return F.broadcast(table) if table.count() <= most_rows else table


def matches(left: DataFrame, right: DataFrame, *columns: str) -> Column:
    """Join condition on equal columns in which NULL equals NULL."""
    condition = F.lit(True)
    for column in columns:
        condition = condition & left[column].eqNullSafe(right[column])
    return condition


def small_batches(batches, rows: int = 500):
    """Arrow batches cut into slices of at most ``rows`` rows, so that what a task
    builds from long texts stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
