"""Second-order gradient boosting with L1/L2 penalties, minimum split gain,
minimum child weight, row sampling and per-tree / per-level column sampling
(Chen and Guestrin, "XGBoost: A Scalable Tree Boosting System", KDD 2016),
written as Spark jobs.

* Features are binned once at the quantiles of a bounded sample; each row keeps
  its bin numbers as one byte per feature (0: missing).  Rows are kept in blocks of some
  thousands, an array per column, in an RDD: a training runs hundreds of short jobs, and
  planning each as a query would take longer than its work.
  The rows that a tree samples are picked once, with their gradients; its levels read only those.
* Each tree grows level by level.  Every task sums the gradients
  ``g = w (p - y)`` and Hessians ``h = w p (1 - p)`` of its rows per node, feature
  and bin with NumPy; Spark adds up the tasks' sums.  Of two children only the lighter
  one is summed; the other has what is left of the parent.  Only that histogram --
  bounded by nodes x features x bins, never by rows -- reaches the driver,
  which picks the splits.
* Leaves score ``-eta T(G) / (H + lambda)`` with
  ``T(G) = sign(G) max(|G| - alpha, 0)``; a split needs the children's
  ``T(G)^2 / (H + lambda)`` to beat the parent's by more than ``gamma`` and
  ``H >= min_child_weight`` on both sides; missing values go to the better
  side.
* Blocks are written anew, with the margins of all trees so far, only every few rounds, with a
  reliable ``checkpoint()``.  In between, the outputs of the latest trees are added when a tree's
  sample is picked, so a lost executor recomputes at most a few rounds.
* Rows are sampled by a hash of their content and the round, and gradients are added
  up as whole numbers, so the same rows and seed give the same trees however the
  table is divided into files and partitions.
* Validation error is tracked each round for early stopping; the model keeps
  every tree built up to the stop.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from churnwise.operators import metrics
from churnwise.session import checkpoint_root, partitions_for

log = logging.getLogger("churnwise")

#: Rows from which the bins' cut points are taken at most.
CUT_ROWS = 50_000
#: Gradients are rounded to whole multiples of 1 / STEPS.  Whole numbers add up to the same
#: total in any order, so the trees do not depend on how the rows are divided.
STEPS = 1 << 26
#: Nodes' sums, each task's counted, that the driver adds up itself; more are added up by a shuffle first.
FEW_SUMS = 16
#: Rows that one task keeps at most.  A few tasks beyond one for each core would double the time
#: of every tree level, so tasks grow first.
TASK_ROWS = 4_000_000
#: How Spark keeps rows between the jobs of a training.
KEPT = StorageLevel.MEMORY_AND_DISK_DESER
#: Scores that one task sorts, about, where the history of a model is computed.
RANGE_ROWS = 200_000


@dataclass
class XGBParams:
    """The twelve hyperparameters, with the default training settings."""

    max_depth: int = 6
    eta: float = 0.1
    subsample: float = 0.8
    colsample_bytree: float = 0.8
    colsample_bylevel: float = 1.0
    num_round: int = 100
    reg_lambda: float = 1.0
    alpha: float = 0.0
    min_child_weight: float = 1.0
    gamma: float = 0.0
    scale_pos_weight: float = 2.77
    early_stopping_rounds: int = 10
    seed: int = 42
    max_bins: int = 64
    checkpoint_every: int = 10

    NAMES = {"lambda": "reg_lambda"}

    @classmethod
    def from_map(cls, values: dict[str, str], **extra) -> "XGBParams":
        """From hyperparameter names as in the run register (``lambda`` etc.)."""
        p = cls(**extra)
        for k, v in values.items():
            attr = cls.NAMES.get(k, k)
            if not hasattr(p, attr):
                raise ValueError(f"unknown hyperparameter {k}")
            cur = getattr(p, attr)
            setattr(p, attr, int(float(v)) if isinstance(cur, int) else float(v))
        return p

    def as_map(self) -> dict[str, str]:
        d = {k: v for k, v in asdict(self).items() if k not in ("seed", "max_bins", "checkpoint_every")}
        d["lambda"] = d.pop("reg_lambda")
        return {k: repr(v) if isinstance(v, float) else str(v) for k, v in d.items()}


@dataclass
class Tree:
    """A tree in heap order (children of n are 2n+1, 2n+2); a node is a leaf
    when ``feature`` is -1.  Rows go left when x <= threshold, and missing
    values go left when ``default_left``."""

    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    default_left: list[bool] = field(default_factory=list)
    value: list[float] = field(default_factory=list)


class Forest:
    """Trees as arrays, for scoring many rows at a time."""

    def __init__(self, trees: list[Tree], depth: int):
        self.trees = [
            (np.array(t.feature), np.array(t.threshold, float), np.array(t.default_left), np.array(t.value)) for t in trees
        ]
        self.depth = depth

    def outputs(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Each tree's output for every row of ``x``, one tree after another."""
        row, missing = np.arange(len(x)), np.isnan(x)
        for feature, threshold, default_left, value in self.trees:
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                split = feature[node]
                column = np.maximum(split, 0)
                left = np.where(missing[row, column], default_left[node], x[row, column] <= threshold[node])
                node = np.where(split < 0, node, 2 * node + 2 - left)
            yield value[node]


def margin(trees: list[Tree], x: Column, depth: int) -> Column:
    """Sum of the trees' outputs for the feature array ``x``: the log-odds."""

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        total = np.zeros(len(features))
        if len(features):
            for output in Forest(trees, depth).outputs(feature_matrix(features)):
                total += output
        return pa.array(total)

    return score(x)


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


class BoostedTreesModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted ensemble: ``featuresCol`` (array<double>) -> ``p``."""

    trees = Param(Params._dummy(), "trees", "JSON list of trees", typeConverter=TypeConverters.toString)
    cuts = Param(Params._dummy(), "cuts", "JSON bin cut points per feature", typeConverter=TypeConverters.toString)
    depth = Param(Params._dummy(), "depth", "maximum tree depth", typeConverter=TypeConverters.toInt)
    featuresCol = Param(Params._dummy(), "featuresCol", "input array column", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "probability column", typeConverter=TypeConverters.toString)

    def __init__(self, trees: str = "[]", cuts: str = "[]", depth: int = 1,
                 featuresCol: str = "inputs", outputCol: str = "p"):
        super().__init__()
        self._setDefault(trees="[]", cuts="[]", depth=1, featuresCol="inputs", outputCol="p")
        self._set(trees=trees, cuts=cuts, depth=depth, featuresCol=featuresCol, outputCol=outputCol)

    def tree_list(self) -> list[Tree]:
        return [Tree(**t) for t in json.loads(self.getOrDefault(self.trees))]

    def margin(self, x: Column) -> Column:
        return margin(self.tree_list(), x, self.getOrDefault(self.depth))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        x = F.col(self.getOrDefault(self.featuresCol))
        return dataset.withColumn(self.getOrDefault(self.outputCol), sigmoid(self.margin(x)))


def sampled_features(rows: DataFrame, sample_rows: int = CUT_ROWS) -> np.ndarray:
    """Features of at most about ``sample_rows`` rows, picked by a hash of their content."""
    share = min(1.0, sample_rows / max(rows.count(), 1))
    picked = F.pmod(F.xxhash64("label", "features"), F.lit(1_000_000)) < int(share * 1_000_000)
    return np.array(
        [r["features"] for r in rows.where(picked).select("features").collect()], dtype=float
    )


def quantile_cuts(rows: DataFrame, max_bins: int, sample_rows: int = CUT_ROWS) -> list[list[float]]:
    """Distinct quantiles of every feature (missing values left out), from at most about
    ``sample_rows`` rows that a hash of their content picks."""
    sample = sampled_features(rows, sample_rows)
    probabilities = np.arange(1, max_bins) / max_bins
    cuts = []
    for column in sample.T:
        known = column[~np.isnan(column)]
        cuts.append(np.unique(np.quantile(known, probabilities, method="lower")).tolist() if len(known) else [])
    return cuts


def bin_codes(x: np.ndarray, cuts: list[list[float]]) -> np.ndarray:
    """One byte per value: 0 if missing, else one more than the number of cut points
    strictly below it (so x <= cuts[t] is code <= t + 1)."""
    codes = np.empty(x.shape, np.uint8)
    for j, points in enumerate(cuts):
        codes[:, j] = np.where(np.isnan(x[:, j]), 0, 1 + np.searchsorted(points, x[:, j]))
    return codes


def feature_matrix(column: pa.ListArray) -> np.ndarray:
    """An Arrow column of equally long double arrays as a matrix, NULL as NaN; it must have rows."""
    return np.asarray(column.flatten().to_numpy(zero_copy_only=False), dtype=float).reshape(len(column), -1)


def _score(G: np.ndarray, H: np.ndarray, p: XGBParams) -> np.ndarray:
    t = np.sign(G) * np.maximum(np.abs(G) - p.alpha, 0.0)
    return t * t / (H + p.reg_lambda)


def leaf_value(G: float, H: float, p: XGBParams) -> float:
    t = math.copysign(max(abs(G) - p.alpha, 0.0), G)
    return -p.eta * t / (H + p.reg_lambda)


def node_totals(hist: np.ndarray, features: list[int]) -> np.ndarray:
    """(G, H) per node: every row sits in exactly one bin of every feature,
    so any aggregated feature's bins add up to the node's totals."""
    return hist[:, features[0], :, :].sum(axis=1)


def best_splits(hist: np.ndarray, features: list[int], p: XGBParams):
    """hist[node, feature, bin, (g, h)] with bin 0 the missing bin, bins 1..
    the value bins.  Returns per node (gain, feature, bin, default_left) of
    the best admissible split, or None."""
    miss = hist[:, :, 0, :]
    vals = hist[:, :, 1:, :]
    total = node_totals(hist, features)
    cum = np.cumsum(vals, axis=2)
    G, H = total[:, 0][:, None, None], total[:, 1][:, None, None]
    parent = _score(total[:, 0], total[:, 1], p)[:, None, None]
    best = np.full(hist.shape[0], -np.inf)
    choice = [None] * hist.shape[0]
    for missing_left in (True, False):
        GL = cum[..., 0] + (miss[:, :, None, 0] if missing_left else 0.0)
        HL = cum[..., 1] + (miss[:, :, None, 1] if missing_left else 0.0)
        GR, HR = G - GL, H - HL
        gain = _score(GL, HL, p) + _score(GR, HR, p) - parent
        ok = (HL >= p.min_child_weight) & (HR >= p.min_child_weight) & (gain > p.gamma)
        allowed = np.zeros(hist.shape[1], dtype=bool)
        allowed[features] = True
        ok &= allowed[None, :, None]
        gain = np.where(ok, gain, -np.inf)
        flat = gain.reshape(gain.shape[0], -1)
        idx = flat.argmax(axis=1)
        for n in range(gain.shape[0]):
            g = flat[n, idx[n]]
            if g > best[n]:
                best[n] = g
                f, b = divmod(int(idx[n]), gain.shape[2])
                choice[n] = (float(g), f, b, missing_left)
    return choice, total


@dataclass
class GrowingTree:
    """A tree whose splits are still bin codes, with each open or closed node's sums."""

    tree: Tree
    code: np.ndarray                        # rows with a code up to this go left
    sums: dict[int, tuple[float, float]]    # G and H by node

    def walk(self, depth: int) -> Callable[[np.ndarray], np.ndarray]:
        """A function from bin codes, one line per feature, to the heap index of every row's node after
        ``depth`` levels."""
        feature, node, code = np.array(self.tree.feature), np.arange(len(self.code))[:, None], np.arange(256)
        left = np.where(code == 0, np.array(self.tree.default_left)[:, None], code <= self.code[:, None])
        following = np.where(feature[:, None] < 0, node, 2 * node + 2 - left).ravel()
        line = np.maximum(feature, 0)

        def nodes(codes: np.ndarray) -> np.ndarray:
            rows = codes.shape[1]
            at, row, flat = np.zeros(rows, np.int64), np.arange(rows), codes.ravel()
            for _ in range(depth):
                at = following.take(256 * at + flat.take(rows * line.take(at) + row))
            return at

        return nodes


class Block(NamedTuple):
    """Some thousand rows, an array per column; bin codes have one line per feature."""

    y: np.ndarray
    rid: np.ndarray
    is_val: np.ndarray
    codes: np.ndarray
    margin: np.ndarray


class Sample(NamedTuple):
    """The rows of a block that a tree samples, with their gradients in steps; also how many of the block's
    validation rows are in the wrong class before that tree, and how many there are."""

    codes: np.ndarray
    g: np.ndarray
    h: np.ndarray
    wrong: int
    checked: int


class HistogramBooster:
    """Trains a BoostedTreesModel on (label, features array<double>) rows."""

    def __init__(self, params: XGBParams):
        self.p = params
        self.tasks = 1

    def _sampled(self, block: Block, r: int) -> Sample:
        """What tree ``r`` takes of a block."""
        p, (y, rid, is_val, codes, margin) = self.p, block
        salt = np.uint64((p.seed * 1_000_003 + r) * 0x9E3779B97F4A7C15 % 2**64)
        draw = (rid ^ salt) * np.uint64(0xBF58476D1CE4E5B9)
        draw = (draw ^ (draw >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        used = np.flatnonzero((draw <= np.uint64(min(int(p.subsample * 2**64), 2**64 - 1))) & ~is_val)
        positive, chance = y[used], 1 / (1 + np.exp(-margin[used]))
        weight = np.where(positive, p.scale_pos_weight, 1.0)
        g, h = (np.rint(STEPS * weight * part) for part in (chance - positive, chance * (1 - chance)))
        wrong = ((margin > 0) != y) & is_val
        return Sample(codes.take(used, axis=1), g, h, int(wrong.sum()), int(is_val.sum()))

    def _samples(self, blocks: RDD[Block], r: int) -> RDD[Sample]:
        """What tree ``r`` takes of all blocks, kept for its levels."""
        return blocks.map(lambda block: self._sampled(block, r)).persist(KEPT)

    def _prepare(self, rows: DataFrame, cuts: list[list[float]], trees: list[Tree]) -> RDD[Block]:
        """Blocks of rows with their margins under ``trees``."""
        depth = max(self.p.max_depth, 1)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            forest = Forest(trees, depth)
            for batch in filter(len, batches):
                x = feature_matrix(batch["features"])
                margin = np.zeros(len(x))
                for output in forest.outputs(x):
                    margin = margin + output
                flags = [batch[name].to_numpy(zero_copy_only=False) for name in ("y", "is_val")]
                columns = Block(flags[0], batch["rid"].to_numpy(), flags[1], np.ascontiguousarray(bin_codes(x, cuts).T), margin)
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], Block._fields)

        def unpack(row: Row) -> Block:
            y, rid, is_val, codes, margin = map(np.frombuffer, row, (bool, np.uint64, bool, np.uint8, float))
            return Block(y, rid, is_val, codes.reshape(-1, len(y)), margin)

        packed = rows.mapInArrow(encode, ", ".join(f"{name} binary" for name in Block._fields))
        return packed.repartition(self.tasks).rdd.map(unpack).persist(KEPT)

    def fit(self, train: DataFrame, validation: DataFrame | None = None,
            start: BoostedTreesModel | None = None) -> tuple[BoostedTreesModel, list[float | None]]:
        """Returns the model and, per round, the validation error (None without
        validation rows).  Stops once that error has not improved for
        ``early_stopping_rounds`` rounds and keeps every tree built.

        ``start`` is a model that fewer rounds gave for the same rows and settings.  Training goes on
        after its last tree, to the trees of an uninterrupted run; only new rounds count for stopping."""
        p = self.p
        checkpoint_root(train.sparkSession)
        trees = start.tree_list() if start else []
        cuts = json.loads(start.getOrDefault(start.cuts)) if start else quantile_cuts(train, p.max_bins)

        def part(rows: DataFrame, is_validation: bool) -> DataFrame:
            return rows.select(
                F.coalesce(F.col("label") == 1, F.lit(False)).alias("y"), F.xxhash64("label", "features").alias("rid"),
                F.lit(is_validation).alias("is_val"), "features",
            )

        rows = part(train, False)
        if validation is not None:
            rows = rows.unionByName(part(validation, True))
        self.tasks = partitions_for(train.sparkSession, rows.count(), most_per_partition=TASK_ROWS)
        blocks, recent = self._prepare(rows, cuts, trees), []
        samples = self._samples(blocks, len(trees))
        rng = np.random.default_rng(p.seed)
        for tree in trees:
            self._draw_again(tree, len(cuts), rng)
        history: list[float | None] = []
        best_err, best_round = math.inf, len(trees) - 1
        for r in range(len(trees), p.num_round):
            recent.append(self._grow(samples, cuts, rng))
            trees.append(recent[-1].tree)
            used, moved = [samples], self._moved(blocks, recent)
            if (r + 1) % p.checkpoint_every == 0:
                moved.persist(KEPT).checkpoint()
                used.append(blocks)
                blocks, recent = moved, []
            samples = self._samples(moved, r + 1)
            err = self._error(samples)
            for rows_before in used:
                rows_before.unpersist()
            history.append(err)
            if err is not None:
                if err < best_err:
                    best_err, best_round = err, r
                if r - best_round >= p.early_stopping_rounds:
                    log.info("boosting stops at round %d (best %d, error %.4f)", r, best_round, best_err)
                    break
        samples.unpersist()
        blocks.unpersist()
        model = BoostedTreesModel(
            trees=json.dumps([asdict(t) for t in trees]), cuts=json.dumps(cuts), depth=max(p.max_depth, 1)
        )
        return model, history

    def _moved(self, blocks: RDD[Block], grown: list[GrowingTree]) -> RDD[Block]:
        """The blocks with the outputs of further trees added to every margin."""
        depth = self.p.max_depth

        def add(part: Iterator[Block]) -> Iterator[Block]:
            outputs = [(np.array(tree.tree.value), tree.walk(depth)) for tree in grown]
            for block in part:
                margin = block.margin
                for value, nodes in outputs:
                    margin = margin + value[nodes(block.codes)]
                yield block._replace(margin=margin)

        return blocks.mapPartitions(add)

    @staticmethod
    def _error(samples: RDD[Sample]) -> float | None:
        """The validation error at 0.5 before the samples' tree (None without validation rows)."""
        counts = samples.map(lambda sample: np.array([sample.wrong, sample.checked]))
        wrong, checked = counts.fold(np.zeros(2, np.int64), np.add).tolist()
        return wrong / checked if checked else None

    def _histogram(self, data: RDD[Sample], grown: GrowingTree, depth: int, nodes: list[int], features: list[int],
                   cuts: list[list[float]]) -> np.ndarray:
        """Sums of (g, h), in steps, by node, feature and bin code over the sampled rows."""
        bins = [len(points) + 2 for points in cuts]
        place = np.full(len(grown.tree.feature), -1)
        place[nodes] = np.arange(len(nodes))

        def sums(samples: Iterator[Sample]) -> Iterator[tuple[int, np.ndarray]]:
            total = {feature: np.zeros((2, len(nodes) * bins[feature]), np.int64) for feature in features}
            find = grown.walk(depth)
            for sample in samples:
                node = place[find(sample.codes)]
                used = np.flatnonzero(node >= 0)
                node, gradients = node[used], (sample.g[used], sample.h[used])
                for feature, added in total.items():
                    cell = node * bins[feature] + sample.codes[feature].take(used)
                    for side, values in enumerate(gradients):
                        added[side] += np.bincount(cell, values, added.shape[1]).astype(np.int64)
            yield from total.items()

        by_feature = data.mapPartitions(sums)
        if self.tasks * len(nodes) > FEW_SUMS:
            by_feature = by_feature.reduceByKey(np.add, max(1, self.tasks // FEW_SUMS))
        histogram = np.zeros((len(nodes), len(cuts), max(bins, default=2), 2), np.int64)
        for feature, added in by_feature.collect():
            histogram[:, feature, :bins[feature]] += added.reshape(2, len(nodes), -1).transpose(1, 2, 0)
        return histogram

    @staticmethod
    def _drawn(features: Sequence[int], share: float, rng: np.random.Generator) -> list[int]:
        """A random share of the features, one at least."""
        return sorted(rng.choice(features, size=max(1, int(round(share * len(features)))), replace=False).tolist())

    def _draw_again(self, tree: Tree, width: int, rng: np.random.Generator) -> None:
        """Takes the draws that growing ``tree`` took."""
        features = self._drawn(range(width), self.p.colsample_bytree, rng)
        for depth in range(max(self.p.max_depth, 1)):
            above = tree.feature[2 ** (depth - 1) - 1:2**depth - 1] if depth else [0]
            if max(above) < 0:
                break
            self._drawn(features, self.p.colsample_bylevel, rng)

    def _grow(self, data: RDD[Sample], cuts: list[list[float]], rng: np.random.Generator) -> GrowingTree:
        p, width = self.p, len(cuts)
        size = 2 ** (p.max_depth + 1) - 1
        tree = Tree([-1] * size, [0.0] * size, [True] * size, [0.0] * size)
        grown = GrowingTree(tree, np.zeros(size, np.int64), {})
        tree_features = self._drawn(range(width), p.colsample_bytree, rng)
        open_nodes, lighter, parents = [0], [0], None
        for depth in range(max(p.max_depth, 1)):
            if not open_nodes:
                break
            features = self._drawn(tree_features, p.colsample_bylevel, rng)
            steps = self._histogram(data, grown, depth, lighter, tree_features, cuts)
            if parents is not None:  # each pair of children shares out its parent's sums
                is_left = np.array([node % 2 == 1 for node in lighter])[:, None, None, None]
                rest = parents - steps
                steps = np.stack([np.where(is_left, steps, rest), np.where(is_left, rest, steps)], axis=1)
                steps = steps.reshape(len(open_nodes), *parents.shape[1:])
            histogram = steps / STEPS
            choices, totals = best_splits(histogram, features, p)
            children, lighter, split = [], [], []
            for i, node in enumerate(open_nodes):
                grown.sums[node] = tuple(totals[i])
                if choices[i] is None or p.max_depth == 0:
                    continue
                _, feature, code, missing_left = choices[i]
                left = histogram[i, feature, 1:code + 2].sum(axis=0) + histogram[i, feature, 0] * missing_left
                grown.sums[2 * node + 1], grown.sums[2 * node + 2] = tuple(left), tuple(totals[i] - left)
                tree.feature[node], tree.default_left[node] = feature, missing_left
                tree.threshold[node] = float(cuts[feature][code]) if code < len(cuts[feature]) else math.inf
                grown.code[node] = code + 1
                children += [2 * node + 1, 2 * node + 2]
                lighter.append(2 * node + 1 if 2 * left[1] <= totals[i][1] else 2 * node + 2)
                split.append(i)
            open_nodes, parents = children, steps[split]
        for node, (gradient, hessian) in grown.sums.items():
            if tree.feature[node] < 0:
                tree.value[node] = leaf_value(gradient, hessian, p)
        return grown


def round_scores(model: BoostedTreesModel, rows: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """The scores of ``rows(split, label, features)`` under the model's first ``round + 1`` trees, for every
    round.  Each row holds many scores of one range between ``edges[round]``: the distinct scores in
    order, and how many rows of either class have them."""
    trees, depth = model.tree_list(), model.getOrDefault(model.depth)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest(trees, depth)
        for batch in filter(len, batches):
            splits, label = np.array(batch["split"].to_pylist()), batch["label"].to_numpy() == 1
            margin = np.zeros(batch.num_rows)
            for r, output in enumerate(forest.outputs(feature_matrix(batch["features"]))):
                margin = margin + output
                found = []
                for split in np.unique(splits):
                    here = splits == split
                    scores, at = np.unique(1 / (1 + np.exp(-margin[here])), return_inverse=True)
                    counts = [np.bincount(at[label[here] == side], minlength=len(scores)) for side in (True, False)]
                    ends = [0, *np.searchsorted(scores, edges[r]), len(scores)]
                    found += [
                        (str(split), r, k, *[column[start:end].tobytes() for column in (scores, *counts)])
                        for k, (start, end) in enumerate(zip(ends, ends[1:])) if start < end
                    ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*found), (
                        pa.string(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                    ["split", "round", "__bucket", "scores", "pos", "neg"],
                )

    return rows.select("split", F.col("label").cast("int"), "features").mapInArrow(
        add_up, "split string, round int, __bucket long, scores binary, pos binary, neg binary"
    )


def _range_totals(pieces: pa.Table) -> pa.Table:
    """One range's class counts, doubled wins (pairs in which the positive row scores higher, ties
    half) and rows that a threshold of 0.5 puts in the wrong class."""
    scores, pos, neg = (
        np.frombuffer(b"".join(pieces[name].to_pylist()), kind)
        for name, kind in (("scores", np.float64), ("pos", np.int64), ("neg", np.int64))
    )
    order = np.argsort(scores)
    scores, pos, neg = scores[order], pos[order], neg[order]
    first = np.flatnonzero(np.r_[True, scores[1:] != scores[:-1]])
    scores, pos, neg = scores[first], np.add.reduceat(pos, first), np.add.reduceat(neg, first)
    wins = pos * (2 * (np.cumsum(neg) - neg) + neg)
    return pa.table({
        "split": pieces["split"][:1], "round": pieces["round"][:1], "__bucket": pieces["__bucket"][:1],
        "bpos": [int(pos.sum())], "bneg": [int(neg.sum())], "bwins2": [int(wins.sum())],
        "bwrong": [int(np.where(scores > 0.5, neg, pos).sum())],
    })


def eval_history(model: BoostedTreesModel, rows: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Per split and round: exact ROC AUC and error at 0.5, unweighted.

    The scores of every round are cut into ranges of about ``range_rows`` rows at quantiles of a sample.
    A range is sorted by one task, and the ranges' totals add up to the result wherever the cuts lie."""
    ranges = math.ceil(rows.count() / range_rows)
    margin, edges = 0.0, []
    sample = sampled_features(rows)
    for output in Forest(model.tree_list(), model.getOrDefault(model.depth)).outputs(sample) if len(sample) else ():
        margin = margin + output
        edges.append(np.unique(np.quantile(1 / (1 + np.exp(-margin)), np.arange(1, ranges) / ranges)))
    totals = round_scores(model, rows, edges or [np.empty(0)] * len(model.tree_list())).groupBy(
        "split", "round", "__bucket"
    ).applyInArrow(_range_totals, "split string, round int, __bucket long, bpos long, bneg long, bwins2 long, bwrong long")
    return metrics.auc_of_buckets(totals, ["split", "round"], with_error=True).select("split", "round", "auc", "error")


def early_stopping(validation_history: DataFrame, patience: int = 10) -> DataFrame:
    """``best_round, stop_round, trees, best_error`` from the error per round.

    best(r) is the earliest round with the lowest error in rounds 0..r; the
    stop round is the first r with r - best(r) = patience, else the last
    round.  The window spans the rounds of one run (bounded by num_round).
    """
    w = Window.orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    best = F.min(F.struct("error", "round")).over(w).getField("round")
    h = validation_history.select("round", "error", best.alias("best"))
    hit = F.when(F.col("round") - F.col("best") == patience, F.col("round"))
    stop = h.agg(F.coalesce(F.min(hit), F.max("round")).alias("stop_round"))
    seen = h.join(F.broadcast(stop), F.col("round") <= F.col("stop_round")).groupBy("stop_round").agg(
        F.min(F.struct("error", "round")).alias("b")
    )
    return seen.select(
        F.col("b.round").cast("int").alias("best_round"), F.col("stop_round").cast("int"),
        (F.col("stop_round") + 1).cast("int").alias("trees"), F.col("b.error").alias("best_error"),
    )
