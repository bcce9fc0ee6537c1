import pytest
from pyspark.sql import functions as F

from churnwise.operators import split as SP
from churnwise.plans import training as TR
from frames import assert_same_rows, duck
from churnwise.operators.features import with_featured


def test_quotas():
    assert SP.split_quotas({0: 1489, 1: 543}) == {0: 298, 1: 109}
    assert SP.split_quotas({0: 1, 1: 1}) == {0: 0, 1: 1}
    assert SP.split_quotas({0: 5}) == {0: 1}
    assert SP.split_quotas({0: 4, 1: 6}) == {0: 1, 1: 1}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_split_summary_matches_quota_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same_rows(TR.split_summary(spark, d), duck(d), with_featured(TR.SPLIT_SUMMARY_SQL))


def test_split_is_complete_repeatable_and_partition_independent(spark, odd):
    a = TR.split_table(spark, odd)
    b = TR.split_table(spark, odd)
    featured = TR.featured_subscribers(spark, odd)
    assert a.count() == featured.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        c = TR.split_table(spark, odd)
        assert a.exceptAll(c).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_heavy_copies_are_split_exactly(spark, monkeypatch):
    monkeypatch.setattr(SP, "CHUNK", 7)
    rows = [("hot", 0, [1.0])] * 50 + [(f"c{i}", i % 2, [float(i)]) for i in range(30)]
    df = spark.createDataFrame(rows, "customerID string, label int, features array<double>")
    out = SP.stratified_split(df)
    counts = {(r.split, r.label): r["count"] for r in out.groupBy("split", "label").count().collect()}
    q = SP.split_quotas({0: 65, 1: 15})
    assert counts[("validation", 0)] == q[0] and counts[("validation", 1)] == q[1]
    assert sum(counts.values()) == 80
    assert out.where(F.col("customerID") == "hot").count() == 50


def test_export_writes_label_first_files(spark, odd, tmp_path):
    ts = TR.prepare_training_set(spark, f"{odd}/subscribers.parquet", str(tmp_path / "w"))
    from churnwise.sources.csv_io import read_label_first

    train = read_label_first(spark, ts.train_path)
    val = read_label_first(spark, ts.validation_path)
    assert len(train.columns) == 31 and train.columns[0] == "label"
    counts = {r.split: r["count"] for r in ts.table.groupBy("split").count().collect()}
    assert train.count() == counts["train"] and val.count() == counts["validation"]
    text = spark.read.text(ts.train_path).first().value
    assert len(text.split(",")) == 31 and not text.startswith("label")
    ts.table.unpersist()


def test_quantile_bins_rank_error_and_monotone(spark, odd):
    import numpy as np

    featured = TR.featured_subscribers(spark, odd)
    bins = TR.feature_quantile_bins(spark, odd).collect()
    pdf = featured.toPandas()
    by_feature = {}
    for r in bins:
        by_feature.setdefault(r.feature, []).append((r.q, r.value))
    for feature, pairs in by_feature.items():
        vals = np.sort(pdf[feature].astype(float).dropna().to_numpy())
        n = len(vals)
        pairs.sort()
        assert [v for _, v in pairs] == sorted(v for _, v in pairs)
        for q, v in pairs:
            lo = np.searchsorted(vals, v, side="left") + 1
            hi = np.searchsorted(vals, v, side="right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (feature, q, v)


def test_partition_sizing(spark):
    from churnwise.session import partitions_for

    cores = spark.sparkContext.defaultParallelism
    assert partitions_for(spark, 0) == 1
    assert partitions_for(spark, 150) == 1
    assert partitions_for(spark, 10_000) == min(cores, 5)
    assert partitions_for(spark, 10**9) == max(min(cores, 500_000), 1_000)


def test_exported_values_are_codes_and_unchanged_numbers(spark, odd, tmp_path):
    import math

    from churnwise.operators.dictionary import category_dictionary
    from churnwise import schema as S

    # One row gets a line break, a backslash and a missing number that is not NULL.
    raw = spark.read.parquet(f"{odd}/subscribers.parquet")
    first = raw.first()["customerID"]
    hit = F.col("customerID") == first
    path = str(tmp_path / "subscribers")
    raw.withColumn("PaymentMethod", F.when(hit, "Mailed\ncheck\\").otherwise(F.col("PaymentMethod"))).withColumn(
        "MonthlyCharges", F.when(hit, F.lit(float("nan"))).otherwise(F.col("MonthlyCharges"))
    ).write.parquet(path)
    ts = TR.prepare_training_set(spark, path, str(tmp_path / "w"))
    featured = TR.read_featured_csv(spark, ts.featured_path)
    assert featured.count() == raw.count()
    codes = {(r.column, r.value): r.code for r in category_dictionary(featured).collect()}
    assert ("PaymentMethod", "Mailed\ncheck\\") in codes

    def plain(value):
        return "nan" if isinstance(value, float) and math.isnan(value) else value

    def inputs(row):
        return (row["customerID"], *(
            float(codes[c, row[c] if row[c] is not None else "nan"]) if c in S.CATEGORICAL_INPUTS
            else None if row[c] is None else plain(float(row[c])) for c in S.MODEL_INPUTS
        ))

    got = sorted(((r.customerID, *map(plain, r.features)) for r in ts.table.collect()), key=str)
    assert got == sorted(map(inputs, featured.collect()), key=str)
    assert any("nan" in row for row in got if row[0] == first)
