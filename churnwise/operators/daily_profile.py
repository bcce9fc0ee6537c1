"""A profile of landed subscriber data that is kept day by day.

Each day's rows are summarised once: counts, a sketch of the different values and, for numeric
columns, a sketch of their distribution.  Summaries of any days merge, so a new day costs only
its own lines, and any range of days is profiled without reading a line again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from churnwise import schema as S

#: Registers of a value sketch as a power of two: a standard error of 0.8% in the number of values.
VALUE_BITS = 14
#: Size of a distribution sketch: ranks are off by less than 0.5%.
RANK_ITEMS = 800
SUMMARY = "day date, column string, rows long, missing long, distinct binary, ranks binary"


def day_of(time: str):
    """The UTC date of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def summarise(rows: DataFrame) -> DataFrame:
    """One summary per day and raw column of ``rows(day, <the raw columns>)``."""
    cells = F.array(*[
        F.struct(
            F.lit(field.name).alias("column"), F.col(field.name).cast("string").alias("value"),
            F.lit(None).cast("double").alias("number") if isinstance(field.dataType, StringType)
            else F.col(field.name).cast("double").alias("number"),
        ) for field in S.RAW_SCHEMA
    ])
    return rows.select("day", F.inline(cells)).groupBy("day", "column").agg(
        F.count("*").alias("rows"), F.count_if(F.col("value").isNull()).alias("missing"),
        F.hll_sketch_agg("value", VALUE_BITS).alias("distinct"), F.kll_sketch_agg_double("number", RANK_ITEMS).alias("ranks"),
    )


def stored_summaries(spark: SparkSession, store: str) -> DataFrame:
    """All summaries kept under ``store``; none before the first day."""
    try:
        return spark.read.schema(SUMMARY).parquet(store)
    except AnalysisException:
        return spark.createDataFrame([], SUMMARY)


def add_days(rows: DataFrame, store: str) -> None:
    """Summarises the days of ``rows`` and keeps them under ``store``.  Days must be complete."""
    summarise(rows).repartition(1).write.mode("append").parquet(store)


def last_day(spark: SparkSession, store: str):
    """The latest day that is summarised, or None."""
    return stored_summaries(spark, store).agg(F.max("day")).first()[0]


def _figures(summaries: DataFrame, *keys: str) -> DataFrame:
    filled = F.col("rows") > F.col("missing")
    numeric = [f.name for f in S.RAW_SCHEMA if not isinstance(f.dataType, StringType)]
    median = F.when(F.col("column").isin(numeric) & filled, F.kll_sketch_get_quantile_double("ranks", F.lit(0.5)))
    return summaries.select(
        *keys, "column", "rows", "missing", F.hll_sketch_estimate("distinct").alias("distinct_values"), median.alias("median")
    )


def _merged(over=None) -> list:
    parts = {
        "rows": F.sum("rows"), "missing": F.sum("missing"), "distinct": F.hll_union_agg("distinct"),
        "ranks": F.kll_merge_agg_double("ranks", RANK_ITEMS),
    }
    return [(part.over(over) if over is not None else part).alias(name) for name, part in parts.items()]


def profile_to_date(summaries: DataFrame) -> DataFrame:
    """``day, column, rows, missing, distinct_values, median`` over all rows up to each day."""
    upto = Window.partitionBy("column").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    one_per_day = summaries.groupBy("day", "column").agg(*_merged())
    return _figures(one_per_day.select("day", "column", *_merged(upto)), "day")


def profile_of(summaries: DataFrame, first, last) -> DataFrame:
    """The same figures over the days from ``first`` to ``last``, one row per column."""
    days = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    return _figures(days.groupBy("column").agg(*_merged()))
