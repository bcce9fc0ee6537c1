"""Why a customer got its score: exact Shapley values of a model's inputs (Lundberg et al.,
"From local explanations to global understanding with explainable AI for trees", 2020).

A set of inputs is worth the margin expected when only they are known: a tree that splits on
another input follows both branches, weighted by their numbers of training rows.  A leaf
then counts in full, in part or not at all, depending only on which of its path's inputs
lead towards it.  So each leaf has a small table with every input's share for every such
pattern, and a row's values are sums of table rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.boosting import BoostedTreesModel, Tree, feature_matrix


def goes_left(tree: Tree, x: np.ndarray) -> np.ndarray:
    """Whether each row would go left at each node."""
    columns = x[:, np.maximum(tree.feature, 0)]
    return np.where(np.isnan(columns), tree.default_left, columns <= np.array(tree.threshold, float))


def node_rows(model: BoostedTreesModel, rows: DataFrame) -> list[np.ndarray]:
    """How many rows of ``rows(inputs)`` pass each node of each tree."""
    trees = model.tree_list()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passed = [np.zeros(len(tree.feature), np.int64) for tree in trees]
        for batch in filter(len, batches):
            x = feature_matrix(batch["inputs"])
            for tree, total in zip(trees, passed):
                left, feature, row = goes_left(tree, x), np.array(tree.feature), np.arange(len(x))
                node = np.zeros(len(x), np.int64)
                while len(row):
                    total += np.bincount(node, minlength=len(total))
                    inner = feature[node] >= 0
                    row, node = row[inner], node[inner]
                    node = 2 * node + 2 - left[row, node]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(trees)), [len(total) for total in passed])),
             pa.array(np.concatenate([np.arange(len(total)) for total in passed])), pa.array(np.concatenate(passed))],
            ["tree", "node", "rows"],
        )

    found = [np.zeros(len(tree.feature), np.int64) for tree in trees]
    if trees:
        counts = rows.select("inputs").mapInArrow(count, "tree long, node long, rows long")
        for row in counts.groupBy("tree", "node").agg(F.sum("rows").alias("rows")).collect():  # one row per node
            found[row["tree"]][row["node"]] = row["rows"]
    return found


class Leaf:
    """A leaf with the inputs on its path and their shares for every pattern of known inputs."""

    def __init__(self, value: float, steps: list[tuple[int, int, bool, float]]):
        """``steps`` lead to the leaf: node, input, whether left, share of the node's rows."""
        self.inputs = sorted({feature for _, feature, _, _ in steps})
        self.turns = [[(node, left) for node, f, left, _ in steps if f == feature] for feature in self.inputs]
        unknown = np.array([math.prod(s for _, f, _, s in steps if f == feature) for feature in self.inputs])
        self.expected = value * float(np.prod(unknown))
        size = len(self.inputs)
        # Bit i of a pattern: the row's value of input i leads here.
        known = (np.arange(1 << size)[:, None] >> np.arange(size) & 1).astype(float)
        orders = [math.factorial(k) * math.factorial(size - 1 - k) / math.factorial(size) for k in range(size)]
        self.table = np.zeros((1 << size, size))
        for i in range(size):
            ways = np.zeros((1 << size, size))  # sums of products by the number of other inputs that are known
            ways[:, 0] = 1.0
            for j in range(size):
                if j != i:
                    more = ways * unknown[j]
                    more[:, 1:] += ways[:, :-1] * known[:, j:j + 1]
                    ways = more
            self.table[:, i] = value * (known[:, i] - unknown[i]) * (ways @ orders)


def leaves(tree: Tree, rows: np.ndarray) -> list[Leaf]:
    """The tree's leaves; ``rows`` are the numbers of training rows by node."""
    found, open_nodes = [], [(0, [])]
    while open_nodes:
        node, steps = open_nodes.pop()
        feature = tree.feature[node]
        if feature < 0:
            found.append(Leaf(tree.value[node], steps))
            continue
        for child, left in ((2 * node + 1, True), (2 * node + 2, False)):
            share = rows[child] / rows[node] if rows[node] else 0.5
            open_nodes.append((child, [*steps, (node, feature, left, share)]))
    return found


def contributions(trees: list[Tree], forest: list[list[Leaf]], x: np.ndarray) -> np.ndarray:
    """What each input adds to each row's margin."""
    total = np.zeros(x.shape)
    for tree, own in zip(trees, forest):
        left = goes_left(tree, x).T.copy()
        right = ~left
        for leaf in own:
            pattern = np.zeros(len(x), np.int64)
            for bit, turns in enumerate(leaf.turns):
                leads_here = np.logical_and.reduce([(left if is_left else right)[node] for node, is_left in turns])
                pattern |= leads_here.astype(np.int64) << bit
            if leaf.inputs:
                total[:, leaf.inputs] += leaf.table[pattern]
    return total


def with_reasons(model: BoostedTreesModel, train: DataFrame, rows: DataFrame, names: list[str]) -> DataFrame:
    """``rows`` with ``base``, the mean margin of the training rows, and ``contributions``, what each
    of the inputs ``names`` adds to it.  Both tables have a column ``inputs``."""
    trees, counts = model.tree_list(), node_rows(model, train)
    base = sum(leaf.expected for tree, passed in zip(trees, counts) for leaf in leaves(tree, passed))
    built: dict[str, list[list[Leaf]]] = {}

    @F.arrow_udf("array<double>")
    def explain(inputs: pa.Array) -> pa.Array:
        if not len(inputs):
            return pa.array([], pa.list_(pa.float64()))
        if "forest" not in built:  # once per task
            built["forest"] = [leaves(tree, passed) for tree, passed in zip(trees, counts)]
        values = contributions(trees, built["forest"], feature_matrix(inputs))
        return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))

    named = F.map_from_arrays(F.array(*map(F.lit, names)), explain("inputs"))
    return rows.withColumn("base", F.lit(float(base))).withColumn("contributions", named)
