"""Contributions of model inputs, against going through all subsets."""

import json
import math
from dataclasses import asdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.operators import reasons
from churnwise.operators.boosting import BoostedTreesModel, Tree
from churnwise.plans import models


def random_tree(rng, depth, width):
    size = 2 ** (depth + 1) - 1
    inner = [i < size // 2 and rng.random() < 0.85 for i in range(size)]
    return Tree(
        [int(rng.integers(width)) if i else -1 for i in inner], rng.normal(size=size).tolist(),
        [bool(b) for b in rng.random(size) < 0.5], rng.normal(size=size).tolist(),
    )


def expected(tree, passed, row, known, node=0):
    """The tree's mean output when only the inputs in ``known`` are known."""
    feature = tree.feature[node]
    if feature < 0:
        return tree.value[node]
    left, right = (expected(tree, passed, row, known, 2 * node + side) for side in (1, 2))
    if feature not in known:
        share = passed[2 * node + 1] / passed[node] if passed[node] else 0.5
        return share * left + (1 - share) * right
    value = row[feature]
    return left if (tree.default_left[node] if math.isnan(value) else value <= tree.threshold[node]) else right


def test_contributions_match_full_enumeration(spark):
    rng, width = np.random.default_rng(3), 4
    trees = [random_tree(rng, 4, width) for _ in range(3)]
    rows = rng.normal(size=(200, width))
    rows[rng.random(rows.shape) < 0.1] = np.nan
    data = spark.createDataFrame([(i, [None if math.isnan(v) else float(v) for v in row]) for i, row in enumerate(rows)],
                                 "id int, inputs array<double>").repartition(3)
    model = BoostedTreesModel(trees=json.dumps([asdict(t) for t in trees]), depth=4)
    passed = reasons.node_rows(model, data)
    assert [p[0] for p in passed] == [200] * 3
    names = list("abcd")
    found = {r.id: r for r in reasons.with_reasons(model, data, data.where("id < 12"), names).collect()}
    for i in range(12):
        def worth(known):
            return sum(expected(t, p, rows[i], known) for t, p in zip(trees, passed))

        assert found[i].base == pytest.approx(worth(()))
        for j, name in enumerate(names):
            others = [k for k in range(width) if k != j]
            value = sum(
                math.factorial(n) * math.factorial(width - n - 1) / math.factorial(width) * (worth((*known, j)) - worth(known))
                for n in range(width) for known in combinations(others, n)
            )
            assert found[i].contributions[name] == pytest.approx(value, abs=1e-12)


def test_reasons_add_up_to_every_subscribers_margin(spark, odd):
    rows = models.churn_reasons(spark, odd)
    assert rows.count() == spark.read.parquet(f"{odd}/subscribers.parquet").count()
    added = F.aggregate(F.map_values("contributions"), F.col("base"), lambda a, b: a + b)
    margin = F.log(F.col("p") / (1 - F.col("p")))
    assert rows.agg(F.max(F.abs(added - margin))).first()[0] < 1e-9
    assert set(rows.first().contributions) == set(S.MODEL_INPUTS)
    run = models.trained_model(spark, odd)
    train = spark.read.parquet(run.scores_path).where("split = 'train'")
    assert rows.first().base == pytest.approx(train.agg(F.avg(margin)).first()[0])
