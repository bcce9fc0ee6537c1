"""Classification metrics over any table of (group..., label, score).

ROC AUC is computed exactly, without collecting scores anywhere and reading
its input once: rows collapse to distinct scores inside narrow, monotone
score buckets; a running sum inside each bucket and another over
the bucket totals give every score the number of negatives below it.  No
task ever holds more than one bucket of one group's distinct scores, even
when a single group (or a single score value) holds most rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import stored


def null_safe_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where NULL keys match NULL keys; keeps one copy of the keys."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in on],
                     *[c for c in right.columns if c not in on])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"__r_{c}"]) for c in on]) if on else F.lit(True)
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in on])


#: Score buckets between one power of two and the next.
SCORE_BUCKETS = 1 << 18


def score_bucket(score: Column, per_octave: int = SCORE_BUCKETS) -> Column:
    """A monotone bucket number of a score that needs no pass over the data.

    Buckets are as wide as a fixed share of the score, so they suit scores of any
    scale: probabilities, log-odds or counts."""
    size = F.least(F.abs(score), F.lit(1.7e308))
    octave = F.floor(F.log2(size))
    within = F.floor((size / F.pow(F.lit(2.0), octave) - 1) * per_octave)
    place = (octave + 1075) * per_octave + F.greatest(F.lit(0), F.least(within, F.lit(per_octave - 1))) + 1
    return F.when(size == 0, F.lit(0)).otherwise(F.signum(score).cast("long") * place).cast("long")


def exact_auc(
    scored: DataFrame,
    group_cols: list[str],
    label: str = "label",
    score: str = "p",
    error_threshold: float | None = None,
    buckets_per_octave: int = SCORE_BUCKETS,
) -> DataFrame:
    """Exact ROC AUC per group; ties count one half; NULL when a class is absent.

    Returns group columns, ``positives``, ``negatives`` and ``auc``; with
    ``error_threshold``, also ``error``, the share of rows whose prediction
    (score strictly above the threshold) differs from the label.  Rows with
    a NULL or NaN score or a NULL label must be removed by the caller.

    One linear pipeline, reading its input once:

    1. rows collapse to (group, bucket, score) -> (positives, negatives),
       combined map-side, so a score value holding most rows is one row per
       task before the shuffle;
    2. inside a (group, bucket) window, each distinct score gets the number
       of negatives below it in the bucket; buckets are monotone in the score
       and narrow at any scale, so no task holds more than one bucket of
       distinct scores (``buckets_per_octave`` sets the width; the result does
       not depend on it);
    3. per bucket, the wins ``sum(pos * (below + neg / 2))`` and the class
       counts are summed (same partitioning, no shuffle);
    4. per group, a running sum over the bucket totals
       gives the negatives in lower buckets, and
       ``u = sum(bucket wins + bucket positives * negatives below the bucket)``.

    Pair counts are exact integers (``decimal(38,0)``, kept doubled so the
    halves of ties stay whole); only the final ratio is a double.
    """
    g = list(group_cols)
    wide = "decimal(38,0)"
    s = F.col(score)
    is_pos = (F.col(label) == 1).cast("long")
    aggs = [F.sum(is_pos).alias("pos"), F.sum(1 - is_pos).alias("neg")]
    per_score = scored.select(*g, score_bucket(s, buckets_per_octave).alias("__bucket"), s.alias("__score"), label).groupBy(
        *g, "__bucket", "__score"
    ).agg(*[a for a in aggs])
    if error_threshold is None:
        wrong = F.lit(0)
    else:
        wrong = F.when(F.col("__score") > F.lit(error_threshold), F.col("neg")).otherwise(F.col("pos"))
    within = Window.partitionBy(*g, "__bucket").orderBy("__score").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(within), F.lit(0))
    ranked = per_score.select(*g, "__bucket", "pos", "neg", below.alias("below"), wrong.alias("wrong"))
    twice_wins = F.col("pos").cast(wide) * (F.lit(2) * F.col("below").cast(wide) + F.col("neg").cast(wide))
    per_bucket = ranked.groupBy(*g, "__bucket").agg(
        F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"),
        F.sum(twice_wins).alias("bwins2"), F.sum("wrong").alias("bwrong"),
    )
    return auc_of_buckets(per_bucket, g, error_threshold is not None)


def auc_of_buckets(per_bucket: DataFrame, group_cols: list[str], with_error: bool = False) -> DataFrame:
    """The result of ``exact_auc`` from its bucket totals: ``__bucket``, monotone in the score, the classes'
    counts ``bpos`` and ``bneg``, twice the wins inside the bucket, ``bwins2``, and wrong rows, ``bwrong``."""
    g, wide = list(group_cols), "decimal(38,0)"
    lower = Window.partitionBy(*g).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("neg_lower", F.coalesce(F.sum("bneg").over(lower), F.lit(0)))
    lower_wins2 = F.lit(2) * F.col("bpos").cast(wide) * F.col("neg_lower").cast(wide)
    totals = per_bucket.groupBy(*g).agg(
        F.sum("bpos").cast("bigint").alias("positives"),
        F.sum("bneg").cast("bigint").alias("negatives"),
        F.sum(F.col("bwins2") + lower_wins2).alias("u2"),
        F.sum("bwrong").cast("bigint").alias("wrong"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("u2").cast("double") / F.lit(2.0) / pairs,
    )
    out = [*g, "positives", "negatives", auc.alias("auc")]
    if with_error:
        rows = F.col("positives") + F.col("negatives")
        out.append((F.col("wrong").cast("double") / rows.cast("double")).alias("error"))
    return totals.select(*out)


def binned_auc(
    scored: DataFrame,
    group_cols: list[str],
    label: str = "label",
    score: str = "p",
    bins: int = 2048,
) -> DataFrame:
    """Approximate ROC AUC per group from ``bins`` (a power of two) equal-mass score bins.

    One pass takes the edges from a bounded-memory quantile sketch of each group's own
    scores, so the bins fit scores of any range; a second pass counts the classes
    per bin, and scores in one bin count as ties.  That bounds the error by the
    share of (positive, negative) pairs inside one bin, about 1 / bins; a score that many rows
    share is an edge of its own.  Class counts are exact.
    """
    g = list(group_cols)
    sketch = F.percentile_approx(score, [i / bins for i in range(1, bins)], 10 * bins)
    edges = stored(scored.groupBy(*g).agg(sketch.alias("__edges")), "score-edges")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(bins.bit_length() - 1))])
    # Binary search for the number of edges below the score.
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.element_at("__edges", at + step) < F.col("__score"), at + step).otherwise(at))
    is_pos = (F.col(label) == 1).cast("long")
    binned = null_safe_join(scored.select(*g, F.col(score).alias("__score"), is_pos.alias("pos")), edges, g).select(
        *g, "pos", (1 - F.col("pos")).alias("neg"), below.alias("bin")
    )
    hist = binned.groupBy(*g, "bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    lower = Window.partitionBy(*g).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("below", F.coalesce(F.sum("neg").over(lower), F.lit(0)))
    wins = F.col("pos").cast("double") * (F.col("below").cast("double") + F.col("neg").cast("double") / 2.0)
    return hist.groupBy(*g).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(wins).alias("u"),
    ).select(
        *g, "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("u") / (F.col("positives").cast("double") * F.col("negatives").cast("double"))).alias("auc"),
    )


def predicted(score: Column | str = "p", threshold: float = 0.5) -> Column:
    """1 when the score is strictly above the threshold, else 0."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def error_rate(scored: DataFrame, group_cols: list[str], label: str = "label", score: str = "p",
               threshold: float = 0.5) -> DataFrame:
    """Rows, misclassified rows and their share at the threshold, per group."""
    wrong = predicted(score, threshold) != F.col(label)
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(wrong).alias("errors")
    ).withColumn("error_rate", F.col("errors") / F.col("rows"))


def classification_report(scored: DataFrame, group_cols: list[str], label: str = "label",
                          score: str = "p", threshold: float = 0.5) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and
    weighted means, per group.  A ratio with a zero denominator is 0."""
    pred = predicted(score, threshold)
    y = F.col(label)
    counts = scored.groupBy(*group_cols).agg(
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
        F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"),
        F.count_if((y == 0) & (pred == 0)).alias("tn"),
    )

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    f1_1 = F.when(p1 + r1 > 0, 2 * p1 * r1 / (p1 + r1)).otherwise(F.lit(0.0))
    f1_0 = F.when(p0 + r0 > 0, 2 * p0 * r0 / (p0 + r0)).otherwise(F.lit(0.0))
    s1, s0 = tp + fn, tn + fp

    def row(name, precision, recall, f1, support):
        return F.struct(
            F.lit(name).alias("row"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    def wmean(a: Column, b: Column) -> Column:
        return ratio(a * s0 + b * s1, total)

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), ratio(tp + tn, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", wmean(p0, p1), wmean(r0, r1), wmean(f1_0, f1_1), total),
    )
    return counts.select(*group_cols, F.inline(rows))
