"""A document quality classifier on statistics of the text alone.

Random Fourier features approximate a Gaussian kernel over the statistics, so
one set of normal equations, summed over partitions, fits a non-linear ridge
regression.  Isotonic calibration turns its output into a probability.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tables import matches, small_batches, stored

STATISTICS = [
    "log_chars", "upper", "digits", "symbols", "spaces", "word_length", "distinct_words", "top_word",
    "repeated_neighbours", "capital_words", "symbol_ends", "line_length", "repeated_lines", "compressed",
]
#: Labelled documents that training uses at most, picked by a hash of their id.
TRAINING_ROWS = 300_000
FEATURES = 200
RIDGE = 1e-4
CALIBRATION_BINS = 400
#: Tasks whose sums of the normal equations are added up.
SUMMING_TASKS = 8

LOWER, UPPER = string.ascii_lowercase.encode(), string.ascii_uppercase.encode()
SYMBOLS = "".join(c for c in string.punctuation if c not in ".,;:'\"-?()").encode()
SYMBOL_END = re.compile(r"[#$%&*!|=<>@^~_\\/+](?=\s|$)")
CAPITALS = re.compile(r"\b[^\W\d_a-z]{2,}\b")


def statistics(text: str) -> list[float]:
    """The values of ``STATISTICS`` for a text; an empty one gives zeros."""
    if not text:
        return [0.0] * len(STATISTICS)
    raw, words, lines = text.encode(), text.split(), text.split("\n")
    size, n = len(raw), max(len(words), 1)

    def share(chars: bytes) -> float:
        return 1 - len(raw.translate(None, chars)) / size

    counts = Counter(words)
    return [
        math.log1p(size), share(UPPER), share(b"0123456789"), share(SYMBOLS), share(b" \t\r\n"),
        math.log1p(len(text) / n), len(counts) / n, max(counts.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n, len(CAPITALS.findall(text)) / n,
        len(SYMBOL_END.findall(text)) / n, math.log1p(size / len(lines)),
        1 - len(set(lines)) / len(lines), len(zlib.compress(raw, 1)) / size,
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x``, the text's statistics, for every row of ``docs``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [statistics(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "x"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, x array<double>")


class QualityModel(NamedTuple):
    """Everything a task needs to score statistics; a few thousand numbers."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features of a Gaussian kernel, and a constant.  The random
        frequencies come from a fixed seed, so every task draws the same ones."""
        random = np.random.default_rng(11)
        width = math.sqrt(x.shape[1])
        frequencies = random.normal(0, 1 / width, (x.shape[1], FEATURES))
        phases = random.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((x - self.centre) / self.scale, -6, 6)
        waves = np.cos(scaled @ frequencies + phases) * math.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(x))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.knots, self.chances)


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _normal_equations(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Sums of z z' and z y over all rows.  Each task sends its own sums only."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.features(_rows(batch))
            total += z.T @ np.column_stack([z, batch["label"].to_numpy(zero_copy_only=False)])
        cells = np.arange(total.size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel())], ["cell", "part"])

    parts = rows.repartition(SUMMING_TASKS).mapInArrow(sums, "cell int, part double")
    cells = parts.groupBy("cell").agg(F.sum("part").alias("total")).toPandas().sort_values("cell")
    total = cells["total"].to_numpy().reshape(FEATURES + 1, FEATURES + 2)
    return total[:, :-1], total[:, -1]


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence (pool adjacent violators)."""
    blocks: list[list[float]] = []  # mean, weight, length
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            mean, weight, length = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + mean * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += length
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _with_raw(rows: DataFrame, model: QualityModel) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(model.raw(_rows(batch))), batch["label"]], ["raw", "label"]
            )

    return rows.select("x", "label").mapInArrow(score, "raw double, label double")


def train(measured: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits the classifier to ``labels(doc_id, label)`` and the documents' statistics.

    At most ``TRAINING_ROWS`` labelled documents are used.  A third of them, picked
    by a hash of the id, calibrates and does not fit.  NULL labels are ignored.
    Without any labels, or with one class only, every score is that class's share.
    """
    known = labels.where("label is not null").select(F.col("doc_id"), F.col("label").cast("double"))
    share = TRAINING_ROWS / max(known.count(), 1)
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(3_000_000))
    sample = stored(
        measured.join(known.where(bucket < int(min(share, 1) * 3_000_000)), "doc_id")
        .select("x", "label", (F.pmod(bucket, F.lit(3)) == 0).alias("calibrates")),
        "training",
    )
    columns = [F.col("x")[i] for i in range(len(STATISTICS))]
    summary = sample.agg(
        F.count("*"), F.avg("label"), *[f(c) for f in (F.avg, F.stddev_pop) for c in columns]
    ).first()
    rows, mean = summary[0], summary[1]
    centre, scale = np.array(summary[2:], float).reshape(2, -1) if rows else np.zeros((2, len(columns)))
    blank = QualityModel(
        centre, np.maximum(scale, 1e-6), np.zeros(FEATURES + 1), np.array([0.0]),
        np.array([0.5 if mean is None else mean]),
    )
    if mean in (None, 0.0, 1.0):
        return blank
    fit, calibrate = sample.where("not calibrates"), sample.where("calibrates")
    square, target = _normal_equations(fit.select("x", "label"), blank)
    ridge = RIDGE * square[-1, -1] * np.eye(len(target))
    model = blank._replace(weights=np.linalg.solve(square + ridge, target))
    bins = (
        _with_raw(calibrate, model)
        .groupBy(F.floor(F.col("raw") * (CALIBRATION_BINS / 2)).alias("bin"))
        .agg(F.avg("raw").alias("raw"), F.avg("label").alias("label"), F.count("*").alias("n"))
        .toPandas().sort_values("raw")
    )
    if bins.empty:
        return model._replace(knots=np.array([0.0, 1.0]), chances=np.array([0.0, 1.0]))
    chances = isotonic(bins["label"].to_numpy(), bins["n"].to_numpy(float))
    return model._replace(knots=bins["raw"].to_numpy(), chances=chances)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 is likelier) for every row of
    ``docs(doc_id, text)``, learnt from ``labels(doc_id, label)``.

    Only the text's own statistics enter a score.  NULL texts score as empty ones.
    Repeated rows get equal scores.  Other columns are ignored.
    """
    measured = stored(document_statistics(docs), "statistics")
    model = train(measured, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score(_rows(batch)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return measured.mapInArrow(score, f"doc_id {kind}, score double")


def of_quality(docs: DataFrame, labels: DataFrame, least_score: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score at least ``least_score``."""
    good = quality_scores(docs, labels).where(F.col("score") >= least_score).select("doc_id").distinct()
    return docs.join(good, matches(docs, good, "doc_id"), "left_semi")
