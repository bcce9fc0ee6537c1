"""Churn rates that stored scores stand for, by isotonic regression."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.holdout import LABELLED_HOLDOUT_SQL
from churnwise.operators.ranking import numbered
from churnwise.session import stored

#: Neighbouring scores that one task pools at first.
RANGE = 100_000


def pooled(customers: np.ndarray, churners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Joins neighbours until the churn rate rises from block to block.

    Returns each entry's block, named by its first entry, and the block's rate.  Rates
    are compared as whole numbers, so no rounding decides.
    """
    blocks: list[tuple[int, int, int]] = []  # first entry, customers, churners
    for i, (n, y) in enumerate(zip(customers.tolist(), churners.tolist())):
        first = i
        while blocks and blocks[-1][2] * n >= y * blocks[-1][1]:
            first, more, churned = blocks.pop()
            n, y = n + more, y + churned
        blocks.append((first, n, y))
    starts = np.array([first for first, _, _ in blocks])
    sizes = np.diff([*starts, len(customers)])
    return np.repeat(starts, sizes), np.repeat([y / n for _, n, y in blocks], sizes)


def score_calibration(labelled: DataFrame) -> DataFrame:
    """``run_name, p, customers, churners, calibrated`` for every distinct score of each run.

    ``calibrated`` never falls as ``p`` grows and is as close to the labels as that allows.
    Violators are pooled within ranges of ``RANGE`` scores first, then each run's blocks once
    more.  Blocks have different churn rates, all of them fractions of whole numbers that add
    up to the run's customers, so a billion customers leave a few million blocks at most.
    """
    counts = labelled.groupBy("run_name", "p").agg(
        F.count("*").alias("customers"), F.sum("label").cast("bigint").alias("churners")
    )
    placed = numbered(counts, ["run_name", "p"], "place").withColumn("range", F.floor(F.col("place") / RANGE))

    def pool_range(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        block, _ = pooled(rows["customers"].to_numpy(), rows["churners"].to_numpy())
        return rows.assign(block=rows["place"].to_numpy()[block]).drop(columns=["place", "range"])

    columns = "run_name string, p double, customers long, churners long"
    ranges = stored(placed.groupBy("run_name", "range").applyInPandas(pool_range, f"{columns}, block long"), "pooled-scores")

    def pool_run(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block")
        _, rate = pooled(blocks["customers"].to_numpy(), blocks["churners"].to_numpy())
        return blocks.assign(calibrated=rate)[["block", "calibrated"]]

    blocks = ranges.groupBy("run_name", "block").agg(
        F.sum("customers").alias("customers"), F.sum("churners").alias("churners")
    )
    rates = blocks.groupBy("run_name").applyInPandas(pool_run, "block long, calibrated double")
    return ranges.join(rates, "block").select("run_name", "p", "customers", "churners", "calibrated")


#: The least, over all ends, of the mean from a start to an end; then the greatest over all starts.
SCORE_CALIBRATION_SQL = f"""
WITH holdout AS ({LABELLED_HOLDOUT_SQL}),
c AS (SELECT run_name, p, count(*) AS customers, sum(label)::BIGINT AS churners FROM holdout GROUP BY ALL),
s AS (SELECT *, row_number() OVER w AS i, sum(customers) OVER w AS n, sum(churners) OVER w AS y
      FROM c WINDOW w AS (PARTITION BY run_name ORDER BY p)),
means AS (SELECT a.run_name, a.i, b.i AS j, (b.y - a.y + a.churners)::DOUBLE / (b.n - a.n + a.customers) AS mean
          FROM s a JOIN s b ON a.run_name = b.run_name AND a.i <= b.i),
least AS (SELECT run_name, j AS i, min(mean) OVER (PARTITION BY run_name, i ORDER BY j DESC) AS low FROM means)
SELECT s.run_name, s.p, s.customers, s.churners, max(low) AS calibrated
FROM s JOIN least USING (run_name, i) GROUP BY ALL
"""
