import math
from dataclasses import replace

import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.operators import boosting, metrics
from churnwise.operators.boosting import BoostedTreesModel, HistogramBooster, XGBParams, leaf_value
from churnwise.plans import models, training
from churnwise.sources import csv_io


def _rows(spark, pairs):
    return spark.createDataFrame([(y, [float(x) if x is not None else None]) for x, y in pairs],
                                 "label int, features array<double>")


def _one_split_params(**kw):
    base = dict(max_depth=1, eta=1.0, reg_lambda=1.0, subsample=1.0, colsample_bytree=1.0,
                colsample_bylevel=1.0, num_round=1, scale_pos_weight=1.0, min_child_weight=0.0)
    base.update(kw)
    return XGBParams(**base)


def test_one_split_leaves_match_hand_arithmetic(spark):
    train = _rows(spark, [(0, 0), (0, 0), (1, 1), (1, 1)])
    model, _ = HistogramBooster(_one_split_params()).fit(train)
    tree = model.tree_list()[0]
    assert tree.feature[0] == 0
    assert tree.value[1] == pytest.approx(-2 / 3)
    assert tree.value[2] == pytest.approx(2 / 3)
    scored = {r["label"]: r["p"] for r in model.copy({model.featuresCol: "features"}).transform(train).collect()}
    assert scored[1] == pytest.approx(1 / (1 + math.exp(-2 / 3)))
    assert scored[0] == pytest.approx(1 / (1 + math.exp(2 / 3)))


def test_gamma_forbids_the_split(spark):
    train = _rows(spark, [(0, 0), (0, 0), (1, 1), (1, 1)])
    model, _ = HistogramBooster(_one_split_params(gamma=2.0)).fit(train)
    tree = model.tree_list()[0]
    assert tree.feature[0] == -1
    assert tree.value[0] == pytest.approx(0.0)


def test_min_child_weight_forbids_the_split(spark):
    train = _rows(spark, [(0, 0), (0, 0), (1, 1), (1, 1)])
    model, _ = HistogramBooster(_one_split_params(min_child_weight=0.6)).fit(train)
    assert model.tree_list()[0].feature[0] == -1


def test_alpha_shrinks_the_leaves():
    p = _one_split_params(alpha=0.5)
    # G = 1, H = 0.5: T(G) = 0.5, leaf = -0.5 / 1.5
    assert leaf_value(1.0, 0.5, p) == pytest.approx(-1 / 3)
    assert leaf_value(0.4, 0.5, p) == 0.0


def test_missing_values_go_to_the_better_side(spark):
    # the two missing rows are positives, so they belong with x = 1
    train = _rows(spark, [(0, 0), (0, 0), (1, 1), (1, 1), (None, 1), (None, 1)])
    model, _ = HistogramBooster(_one_split_params()).fit(train)
    tree = model.tree_list()[0]
    assert tree.feature[0] == 0 and tree.default_left[0] is False
    out = model.copy({model.featuresCol: "features"}).transform(train)
    assert out.where(F.col("features")[0].isNull()).agg(F.min("p")).first()[0] > 0.5


def test_same_seed_same_model(spark, odd):
    rows = spark.range(400).select(
        (F.col("id") % 3 == 0).cast("int").alias("label"),
        F.array((F.col("id") % 7).cast("double"), (F.col("id") % 3).cast("double") + F.rand(1)).alias("features"),
    )
    params = XGBParams(max_depth=3, num_round=5, early_stopping_rounds=10)
    a, _ = HistogramBooster(params).fit(rows)
    b, _ = HistogramBooster(params).fit(rows)
    assert a.getOrDefault(a.trees) == b.getOrDefault(b.trees)
    assert isinstance(a, BoostedTreesModel)


def test_early_stopping_law(spark):
    errors = [0.30, 0.25, 0.25, 0.26, 0.20]
    hist = spark.createDataFrame([(i, e) for i, e in enumerate(errors)], "round int, error double")
    row = boosting.early_stopping(hist, patience=2).first()
    assert (row["best_round"], row["stop_round"], row["trees"]) == (1, 3, 4)
    assert row["best_error"] == pytest.approx(0.25)


def test_early_stopping_without_a_stop_keeps_every_round(spark):
    hist = spark.createDataFrame([(i, 0.5 - i / 100) for i in range(6)], "round int, error double")
    row = boosting.early_stopping(hist, patience=10).first()
    assert (row["best_round"], row["stop_round"], row["trees"]) == (5, 5, 6)


def test_same_trees_however_the_subscriber_files_are_divided(spark, odd, tmp_path):
    rows = training.split_table(spark, odd).where("split = 'train'").select("label", "features")
    rows = rows.withColumns({c: F.col("features")[i] for i, c in enumerate(S.MODEL_INPUTS)})
    trees = set()
    for files in (1, 4, 7):
        path = str(tmp_path / str(files))
        csv_io.write_label_first(rows.repartition(files), path)
        model, _ = HistogramBooster(XGBParams(num_round=8)).fit(models.label_first_rows(spark, path).coalesce(files))
        trees.add(model.getOrDefault(model.trees))
    assert len(trees) == 1


def test_history_is_the_exact_auc_of_every_round_however_scores_are_cut(spark):
    rows = spark.range(900).select(
        F.when(F.col("id") % 4 == 0, "validation").otherwise("train").alias("split"),
        (F.xxhash64("id") % 3 == 0).cast("int").alias("label"),
        F.array((F.col("id") % 7).cast("double"), (F.xxhash64("id") % 50).cast("double")).alias("features"),
    )
    model, _ = HistogramBooster(XGBParams(max_depth=3, num_round=4)).fit(rows.select("label", "features"))
    trees = model.tree_list()
    for range_rows in (10, 100_000):
        found = {(r.split, r.round): (r.auc, r.error) for r in boosting.eval_history(model, rows, range_rows).collect()}
        assert len(found) == 8
        for r in range(4):
            p = boosting.sigmoid(boosting.margin(trees[:r + 1], F.col("features"), 3))
            for want in metrics.exact_auc(rows.withColumn("p", p), ["split"], error_threshold=0.5).collect():
                assert found[want.split, r] == pytest.approx((want.auc, want.error), abs=1e-12)


def test_a_round_sends_the_driver_one_child_of_each_split(spark, monkeypatch):
    rows = spark.range(500).select(
        (F.xxhash64("id") % 3 == 0).cast("int").alias("label"), F.array((F.xxhash64("id") % 50).cast("double")).alias("features")
    )
    summed, histogram = [], HistogramBooster._histogram
    monkeypatch.setattr(HistogramBooster, "_histogram", lambda self, data, grown, depth, nodes, *rest: (
        summed.append(len(nodes)) or histogram(self, data, grown, depth, nodes, *rest)))
    HistogramBooster(XGBParams(max_depth=3, num_round=1)).fit(rows)
    assert summed == [1, 1, 2]


def test_training_goes_on_to_the_trees_of_an_uninterrupted_run(spark):
    rows = spark.range(600).select(
        (F.xxhash64("id") % 3 == 0).cast("int").alias("label"),
        F.transform(F.sequence(F.lit(1), F.lit(5)), lambda i: F.when(
            F.col("id") % 11 != i, (F.xxhash64("id", i) % 20).cast("double"))).alias("features"),
    )
    params = XGBParams(max_depth=3, num_round=5, colsample_bylevel=0.5)
    whole, errors = HistogramBooster(params).fit(rows, rows)
    part, _ = HistogramBooster(replace(params, num_round=2)).fit(rows, rows)
    more, later_errors = HistogramBooster(params).fit(rows, rows, start=part)
    assert len(part.tree_list()) == 2
    assert more.getOrDefault(more.trees) == whole.getOrDefault(whole.trees)
    assert later_errors == errors[2:]


def test_rounds_between_checkpoints_build_on_the_same_blocks(spark, monkeypatch):
    rows = spark.range(600).select(
        (F.xxhash64("id") % 3 == 0).cast("int").alias("label"), F.array((F.xxhash64("id") % 50).cast("double")).alias("features")
    )
    steps, samples = [], HistogramBooster._samples
    monkeypatch.setattr(HistogramBooster, "_samples", lambda self, blocks, r: (
        steps.append(blocks.toDebugString().count(b"RDD[")) or samples(self, blocks, r)))
    params = XGBParams(max_depth=2, num_round=6, checkpoint_every=10)
    kept, errors = HistogramBooster(params).fit(rows, rows)
    assert len(set(steps[1:])) == 1
    renewed, same_errors = HistogramBooster(replace(params, checkpoint_every=2)).fit(rows, rows)
    assert renewed.getOrDefault(renewed.trees) == kept.getOrDefault(kept.trees)
    assert same_errors == errors


def test_the_driver_gets_one_sum_for_each_feature_of_a_wide_level(spark, monkeypatch):
    rows = spark.range(16_000).select(
        (F.xxhash64("id") % 3 == 0).cast("int").alias("label"),
        F.array((F.xxhash64("id") % 50).cast("double"), (F.xxhash64("id") % 7).cast("double")).alias("features"),
    )
    received, collect = [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda self: received.append(collect(self)) or received[-1])
    HistogramBooster(XGBParams(max_depth=5, num_round=1, colsample_bytree=1.0)).fit(rows)
    sums = [len(found) for found in received if isinstance(found[0], tuple)]
    assert len(sums) == 5
    assert sums[0] == 2 * 8 and sums[-1] == 2
