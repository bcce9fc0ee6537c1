"""Approximate quantile cut points of the numeric model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.functions import nan_to_null


def feature_quantile_bins(featured: DataFrame, n_bins: int = 32, accuracy: int = 10_000) -> DataFrame:
    """(feature, q, value) for q = 1/n_bins .. (n_bins-1)/n_bins.

    One pass computes a bounded-memory quantile sketch per input
    (``percentile_approx``, rank error about 1/accuracy of the values); NULL
    and NaN are ignored and an input without values gives no rows.
    """
    probs = [i / n_bins for i in range(1, n_bins)]
    sketches = featured.agg(*[
        F.percentile_approx(nan_to_null(F.col(c).cast("double")), probs, accuracy).alias(c)
        for c in S.NUMERIC_INPUTS
    ])
    per_feature = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("cuts")) for c in S.NUMERIC_INPUTS
    ])
    return (
        sketches.select(F.inline(per_feature))
        .select("feature", F.posexplode("cuts").alias("i", "value"))
        .select("feature", ((F.col("i") + 1) / F.lit(float(n_bins))).alias("q"), F.col("value").cast("double"))
    )
