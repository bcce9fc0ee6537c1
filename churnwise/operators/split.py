"""Exact, repeatable stratified train/validation split.

Validation holds ceil(share * n) rows; train quotas per label are n_train x
the label's share rounded down, leftovers by largest remainder (ties to the
smaller label); validation takes the rest of each label.

A seeded hash of the row's content deals each label into buckets.  The first
buckets, as many as the quota holds, are validation and the last are train.  Only
the one bucket per label that the quota cuts is ranked row by row.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRAIN = "train"
VALIDATION = "validation"
BUCKETS = 4096
#: Copies of a row that are written out from one array.
CHUNK = 10_000


def split_quotas(label_counts: dict[int, int], validation_share: float = 0.2) -> dict[int, int]:
    """Validation rows per label for the exact split."""
    n = sum(label_counts.values())
    n_val = math.ceil(n * Fraction(str(validation_share)))
    n_train = n - n_val
    labels = sorted(label_counts)
    exact = {y: Fraction(n_train * label_counts[y], n) if n else Fraction(0) for y in labels}
    train = {y: math.floor(exact[y]) for y in labels}
    left = n_train - sum(train.values())
    for y in sorted(labels, key=lambda y: (-(exact[y] - train[y]), y))[:left]:
        train[y] += 1
    return {y: label_counts[y] - train[y] for y in labels}


def cut_buckets(counts: dict[int, dict[int, int]], validation_share: float) -> list[tuple[int, int, int]]:
    """Per label, the bucket that the quota cuts and how many of its rows are validation."""
    quotas = split_quotas({label: sum(buckets.values()) for label, buckets in counts.items()}, validation_share)
    cuts = []
    for label, buckets in counts.items():
        left = quotas[label]
        for bucket in range(BUCKETS):
            if left <= buckets.get(bucket, 0):
                break
            left -= buckets.get(bucket, 0)
        cuts.append((label, bucket, left))
    return cuts


def stratified_split(
    df: DataFrame, label: str = "label", seed: int = 42, validation_share: float = 0.2
) -> DataFrame:
    """Adds ``split`` ('train' / 'validation') to every row of ``df``, whose labels must
    not be NULL."""
    columns = df.columns
    hashed = df.withColumn("__h", F.xxhash64(F.lit(seed), *columns)).withColumn(
        "__bucket", F.pmod("__h", F.lit(BUCKETS)).cast("int")
    )
    counts: dict[int, dict[int, int]] = {}
    for row in hashed.groupBy(label, "__bucket").count().collect():  # at most BUCKETS rows per label
        counts.setdefault(row[0], {})[row[1]] = row[2]
    place = F.lit(None).cast("int")  # below, at or above the label's cut bucket
    wanted = F.lit(0)
    for value, bucket, rows in cut_buckets(counts, validation_share):
        place = F.when(F.col(label) == value, F.signum(F.col("__bucket") - bucket).cast("int")).otherwise(place)
        wanted = F.when(F.col(label) == value, rows).otherwise(wanted)
    dealt = hashed.withColumn("__place", place)
    whole = dealt.where("__place <> 0").select(
        *columns, F.when(F.col("__place") < 0, VALIDATION).otherwise(TRAIN).alias("split")
    )
    # Equal rows are counted first, so that many copies of one row are a single row to rank.
    cut = dealt.where("__place = 0").groupBy("__h", *columns).agg(F.count("*").alias("__n"))
    order = Window.partitionBy(label).orderBy("__h", *columns).rowsBetween(Window.unboundedPreceding, 0)
    before = F.sum("__n").over(order) - F.col("__n")
    first = F.greatest(F.lit(0), F.least(F.col("__n"), wanted - before))
    parts = cut.withColumn("__first", first).select(*columns, F.inline(F.array(
        F.struct(F.lit(VALIDATION).alias("split"), F.col("__first").alias("__k")),
        F.struct(F.lit(TRAIN).alias("split"), (F.col("__n") - F.col("__first")).alias("__k")),
    ))).where("__k > 0")
    chunks = parts.withColumn("__from", F.explode(F.sequence(F.lit(0), F.col("__k") - 1, F.lit(CHUNK))))
    copies = chunks.withColumn(
        "__copy", F.explode(F.sequence(F.lit(1), F.least(F.col("__k") - F.col("__from"), F.lit(CHUNK))))
    )
    return whole.unionByName(copies.select(*columns, "split"))
