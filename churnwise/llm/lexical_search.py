"""Ranked search for many queries at once, over trees of the documents' query terms.

Each task gathers documents, keeps only the terms that some query asks for, most
frequent first, and files them in an FP-tree: documents that begin alike share a path.
A node knows the highest count of every term below it and the smallest length
allowance, so it bounds all scores below.  Each query walks the tree depth first, best
bound first, and leaves out what cannot reach its ten best.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.tables import ascii_lower, small_batches, stored

#: Maximal runs of ASCII letters and digits and of all other characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents in a tree, and in a node that is not divided further.
TREE_DOCS, LEAF_DOCS = 16_384, 64
#: Queries that are searched together, and the terms that they may have.
TOGETHER, TERMS_TOGETHER = 5_000, 1_000_000
#: A NULL id comes after all others.
_NO_ID = 2**63 - 1


def saturation(count: np.ndarray, allowance: np.ndarray | int) -> np.ndarray:
    """What a term's occurrences are worth: more each time, but never over a million."""
    return 1_000_000_000 * count // (1000 * count + 8 * allowance)


@dataclass
class Node:
    """Documents ``first`` to ``end`` of a tree, which share a path."""

    first: int
    end: int
    children: list["Node"] = field(default_factory=list)
    # The children's terms one after another, each with the most that it adds to a score.
    terms: np.ndarray | None = None
    most: np.ndarray | None = None
    starts: np.ndarray | None = None


class DocumentTree:
    """An FP-tree over documents, given as parallel lists of their terms' numbers and counts.
    Terms are numbered by falling frequency."""

    def __init__(self, ids: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray], allowances: np.ndarray):
        spelled = []
        for i, own in enumerate(terms):
            order = np.argsort(own)
            terms[i], counts[i] = own[order], counts[i][order]
            spelled.append(terms[i].astype(">u4").tobytes())
        order = sorted(range(len(ids)), key=spelled.__getitem__)
        self.ids, self.allowances = ids[order], allowances[order]
        self.sizes = np.array([len(terms[i]) for i in order])
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        self.terms = np.concatenate([terms[i] for i in order])
        self.counts = np.concatenate([counts[i] for i in order])
        self.gains = saturation(self.counts, np.repeat(self.allowances, self.sizes))
        self.highest = np.zeros(int(self.terms.max()) + 1, np.int64)
        self.root = Node(0, len(order))
        growing = [(self.root, 0)]
        while growing:
            growing += self._divide(*growing.pop())

    def _divide(self, node: Node, depth: int) -> list[tuple[Node, int]]:
        """Gives a large node children where its documents' paths part, at ``depth`` terms or
        later.  Copies of one another stay together."""
        first, end = node.first, node.end
        while end - first > LEAF_DOCS and self.sizes[first:end].max() > depth:
            at = np.minimum(self.offsets[first:end] + depth, len(self.terms) - 1)
            following = np.where(self.sizes[first:end] > depth, self.terms[at], -1)
            edges = first + 1 + np.flatnonzero(np.diff(following))
            depth += 1
            if len(edges):
                bounds = [first, *edges.tolist(), end]
                node.children = [Node(*both) for both in zip(bounds, bounds[1:])]
                self._summarise(node)
                return [(child, depth) for child in node.children]
        return []

    def _summarise(self, node: Node) -> None:
        """Notes the most that each term can add below each child: from its highest count and
        the smallest allowance there."""
        terms, most = [], []
        for child in node.children:
            inside = slice(self.offsets[child.first], self.offsets[child.end])
            np.maximum.at(self.highest, self.terms[inside], self.counts[inside])
            own = np.flatnonzero(self.highest)
            terms.append(own)
            most.append(saturation(self.highest[own], int(self.allowances[child.first:child.end].min())))
            self.highest[own] = 0
        node.terms, node.most = np.concatenate(terms), np.concatenate(most)
        node.starts = np.concatenate([[0], np.cumsum([len(own) for own in terms])])

    def search(self, weights: np.ndarray, best: "Best") -> None:
        """Offers ``best`` all documents that may belong to it.  ``weights`` has every term's
        weight for the query, zero for other terms."""
        waiting = [(math.inf, self.root)]
        while waiting:
            bound, node = waiting.pop()
            if bound < best.least:
                continue
            if node.children:
                bounds = _sums(weights[node.terms] * node.most, node.starts)
                for child in np.argsort(bounds, kind="stable"):
                    if bounds[child] > 0 and bounds[child] >= best.least:
                        waiting.append((bounds[child], node.children[child]))
                continue
            inside = slice(self.offsets[node.first], self.offsets[node.end])
            offsets = self.offsets[node.first:node.end + 1] - self.offsets[node.first]
            scores = _sums(weights[self.terms[inside]] * self.gains[inside], offsets)
            best.offer(scores, self.ids[node.first:node.end])


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums between neighbouring edges."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[edges])


class Best:
    """The highest scores seen so far; of equal ones, those of the smaller ids."""

    def __init__(self, size: int):
        self.size, self.least = size, 1
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            order = np.lexsort((ids, -scores))[:self.size]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.size:
                self.least = int(self.scores[-1])


def term_vectors(docs: DataFrame, numbers: dict[str, int]) -> DataFrame:
    """``doc_id, length, terms, counts``: how many terms each text has, repeats included, and how
    often those in ``numbers`` occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, number = re.compile(TERM).findall, numbers.get
        for batch in small_batches(batches):
            found = [split(text.as_py() or "") for text in batch["text"]]
            counted = [Counter(map(number, terms)) for terms in found]
            for terms in counted:
                terms.pop(None, None)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(terms) for terms in found], pa.int64()),
                pa.array([list(terms) for terms in counted], pa.list_(pa.int32())),
                pa.array([list(terms.values()) for terms in counted], pa.list_(pa.int32())),
            ], ["doc_id", "length", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), ascii_lower(F.col("text")).alias("text")).mapInArrow(
        count, "doc_id long, length long, terms array<int>, counts array<int>"
    )


def _blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """``(item_id, terms)`` of the queries, so many at a time as are searched together."""
    texts = queries.groupBy("item_id").agg(F.array_join(F.collect_set("text"), " ").alias("text"))
    block, terms = [], 0
    for row in texts.select("item_id", ascii_lower(F.col("text")).alias("text")).toLocalIterator():
        block.append((row["item_id"], set(re.findall(TERM, row["text"] or ""))))
        terms += len(block[-1][1])
        if len(block) == TOGETHER or terms > TERMS_TOGETHER:
            yield block
            block, terms = [], 0
    yield block


def _search_block(docs: DataFrame, items: list[tuple], most: int) -> DataFrame:
    """``item, doc_id, score``: every task's best documents for the queries of one block."""
    numbers = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in items))))}
    vectors = stored(term_vectors(docs, numbers), "term-vectors")
    filled, length = vectors.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    holders = np.zeros(len(numbers), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    place = np.empty(len(numbers), np.int64)
    place[np.argsort(-holders, kind="stable")] = np.arange(len(numbers))
    weights = np.zeros(len(numbers), np.int64)
    weights[place] = [math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in holders.tolist()]
    wanted = [place[[numbers[term] for term in terms]] for _, terms in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(most) for _ in wanted]
        ids, terms, counts, lengths = [], [], [], []

        def search_held() -> None:
            allowances = 100 - 90 + 90 * np.array(lengths, np.int64) * filled // length
            tree = DocumentTree(np.array(ids, np.int64), terms[:], counts[:], allowances)
            asked = np.zeros(len(weights), np.int64)
            for own, found in zip(wanted, best):
                asked[own] = weights[own]
                tree.search(asked, found)
                asked[own] = 0
            for held in (ids, terms, counts, lengths):
                held.clear()

        for batch in small_batches(batches):
            columns = (batch["doc_id"].fill_null(_NO_ID).to_pylist(), batch["terms"], batch["counts"], batch["length"].to_pylist())
            for doc_id, own, times, size in zip(*columns):
                if len(own):  # others score nothing
                    ids.append(doc_id)
                    terms.append(place[own.values.to_numpy()])
                    counts.append(times.values.to_numpy().astype(np.int64))
                    lengths.append(size)
            if len(ids) >= TREE_DOCS:
                search_held()
        if ids:
            search_held()
        for item, found in enumerate(best):
            if len(found.ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found.ids), item, np.int32)), pa.array(found.ids), pa.array(found.scores)],
                    ["item", "doc_id", "score"],
                )

    return vectors.mapInArrow(search, "item int, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents of ``docs(doc_id, text)`` for every row of ``queries(item_id, text)``.

    Returns ``item_id, rank, doc_id, score``, rank 1 the highest score; equal scores go by
    ``doc_id``, NULL last.  A document scores for every different term that it shares with the
    query: rare terms weigh more, repeats add less each time, and long documents need more of
    them.  Without a shared term it isn't listed.  NULL and empty texts have no terms.

    Rows that share an ``item_id`` are one query with all their terms.  Repeated documents are
    listed as often as they occur.  Queries are searched in blocks of bounded size.
    """
    kind = queries.schema["item_id"].dataType.simpleString()
    found = []
    for block in _blocks(queries):
        names = docs.sparkSession.createDataFrame(
            [(i, item) for i, (item, _) in enumerate(block)], f"item int, item_id {kind}"
        )
        if any(terms for _, terms in block):
            best = _search_block(docs, block, most)
        else:
            best = docs.sparkSession.createDataFrame([], "item int, doc_id long, score long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        found.append(ranked.join(F.broadcast(names), "item").select(
            "item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"
        ))
    return reduce(DataFrame.unionByName, found)
