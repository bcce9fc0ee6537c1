"""Places and running totals over whole tables, without one task that sees all rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import stored

#: Bits of a place that one window covers: a window has at most 2**12 places.
WINDOW_BITS = 12
_ROW_BITS = 33  # of monotonically_increasing_id; the bits above number the partition


def same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Join condition on equal columns in which NULL equals NULL."""
    return reduce(lambda both, c: both & left[c].eqNullSafe(right[c]), columns, F.lit(True))


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``, each row's 0-based place in the order of ``order``.

    Rows are dealt out by value range and written once; inside a partition they
    are in order, and the counts of the partitions before it, one number each, give
    the rest.  Rows that are equal in ``order`` lie side by side in any order.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    kept = stored(ranged.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("__row", _ROW_BITS).alias("__part")
    first, at = [], 0
    for row in kept.groupBy(part).count().orderBy("__part").toLocalIterator():
        first.append((row["__part"], at))
        at += row["count"]
    offsets = rows.sparkSession.createDataFrame(first, "__part long, __first long")
    within = F.col("__row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return kept.withColumn("__part", part).join(F.broadcast(offsets), "__part").select(
        *rows.columns, (F.col("__first") + within).alias(name)
    )


def with_total_before(rows: DataFrame, group: list[str], place: str, value: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the rows of the same ``group``
    whose whole number ``place`` is smaller.

    A group may have any number of rows, but one row per place.  Totals of blocks of
    neighbouring places are summed first, blocks of blocks after them, so that no
    window exceeds ``2**WINDOW_BITS`` rows.  A NULL place counts as the smallest.
    ``rows`` is read several times and should be a written table.
    """
    low, high = rows.agg(F.min(place), F.max(place)).first()
    inner = Window.orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    if low is None or high - low < 1 << WINDOW_BITS:
        running = F.sum(value).over(inner.partitionBy(*group))
        return rows.withColumn(name, F.coalesce(running, F.lit(0)).cast("long"))
    block, total = f"{place}_block", f"{place}_total"
    blocks = rows.withColumn(block, F.shiftright(F.col(place).cast("long"), WINDOW_BITS))
    totals = blocks.groupBy(*group, block).agg(F.sum(value).alias(total))
    earlier = with_total_before(stored(totals, "totals"), group, block, total, "__earlier")
    within = blocks.withColumn("__within", F.coalesce(F.sum(value).over(inner.partitionBy(*group, block)), F.lit(0)))
    return within.join(earlier, same(within, earlier, [*group, block])).select(
        *[within[c] for c in rows.columns], (F.col("__within") + F.col("__earlier")).cast("long").alias(name)
    )
