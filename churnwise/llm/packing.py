"""Packs documents into training sequences that all have the same mixture of sources.

Every source is a queue of tokens.  For each sequence, deficit round-robin credits a
queue with its share of the tokens; the queue gives what its credit covers in whole
slices, and what is left over counts for the next sequence.  What a queue has given
after any number of sequences follows from the totals alone, so every task starts with
the credit that earlier tasks left.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tables import small_batches, stored
from churnwise.llm.word_tokens import word_tokenizer
from churnwise.operators.ranking import with_total_before

#: Sources with a queue of their own, those with most documents; the others share the last queue.
QUEUES = 100
#: Documents that are tokenized together.
TOGETHER = 2_000


class Mixture:
    """How the queues' tokens follow one another.

    ``tokens`` are the queues' totals and ``weights`` what a queue is credited in proportion to.
    As long as no queue is empty, each stretch of ``length`` tokens holds every queue's
    share, give or take a slice.  All numbers are whole or exact fractions, so that any two
    tasks agree.
    """

    def __init__(self, tokens: list[int], weights: list[int], length: int, slice_tokens: int):
        self.tokens, self.weights = tokens, weights
        self.length, self.slice = length, slice_tokens
        # A queue is empty once every queue was credited this much per unit of weight.
        ends = sorted((Fraction(t, w), i) for i, (t, w) in enumerate(zip(tokens, weights)) if t)
        done, active = 0, sum(weights[i] for _, i in ends)
        self.phases = []  # credit at the end, tokens given by then, and before it: tokens done, weight left
        for end, i in ends:
            self.phases.append((end, done + active * end, done, active))
            done, active = done + tokens[i], active - weights[i]
        self.given = lru_cache(maxsize=4096)(self._given)

    def _given(self, sequences: int) -> tuple[int, ...]:
        """Tokens that every queue has given after so many rounds of ``length`` tokens."""
        budget = sequences * self.length
        for _, total, done, active in self.phases:
            if budget < total:
                credit = Fraction(budget - done, active)
                owed = [w * credit.numerator // credit.denominator for w in self.weights]
                return tuple(t if o >= t else o - o % self.slice for o, t in zip(owed, self.tokens))
        return tuple(self.tokens)

    def round_of(self, queue: int, at: int) -> int:
        """The round in which a queue gives its token number ``at``."""
        end = min(at - at % self.slice + self.slice, self.tokens[queue])
        credit = Fraction(end, self.weights[queue])
        for last, _, done, active in self.phases:
            if credit <= last:
                return -(-(done + active * credit) // self.length) - 1
        raise ValueError("the queue has no such token")

    def pieces(self, queue: int, at: int, tokens: int) -> Iterator[tuple[int, int, int]]:
        """Where ``tokens`` tokens of a queue from number ``at`` on lie: start in the document,
        length and place among all tokens.  No piece crosses the edge of a sequence."""
        start = 0
        while start < tokens:
            turn = self.round_of(queue, at + start)
            before, after = self.given(turn), self.given(turn + 1)
            place = sum(before) + sum(after[:queue]) - sum(before[:queue]) + at + start - before[queue]
            end = min(tokens, after[queue] - at)
            while start < end:
                length = min(end - start, self.length - place % self.length)
                yield start, length, place
                start, place = start + length, place + length


def _queues(docs: DataFrame) -> list:
    """The sources that get queues of their own."""
    most = docs.groupBy("source").count().orderBy(F.desc("count"), "source").limit(QUEUES - 1)
    return [row["source"] for row in most.collect()]


def _queue_number(sources: list) -> Column:
    """A source's place in ``sources``, or the number behind the last place."""
    number = F.when(F.lit(False), 0)
    for place, source in enumerate(sources):
        number = number.when(F.col("source").eqNullSafe(source), place)
    return number.otherwise(len(sources))


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id, queue, part, before, tokens, ids`` of ``docs(doc_id, queue, text)``.

    ``ids`` are little-endian unsigned numbers of 32 bits, ``end_id`` last.  ``before`` counts
    the queue's tokens in earlier documents of the same partition ``part``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(tokenizer_file), np.array([end_id], "<u4").tobytes()
        given = np.zeros(QUEUES, np.int64)
        for batch in small_batches(batches, TOGETHER):
            ids = [text + end for text in tokenizer.encode(batch["text"]).to_pylist()]
            sizes, before = np.array([len(i) // 4 for i in ids]), np.zeros(len(ids), np.int64)
            queues = batch["queue"].to_numpy()
            for queue in np.unique(queues):
                own = np.flatnonzero(queues == queue)
                totals = np.cumsum(sizes[own])
                before[own] = given[queue] + totals - sizes[own]
                given[queue] += totals[-1]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["queue"], batch["part"], pa.array(before), pa.array(sizes), pa.array(ids, pa.binary())],
                ["doc_id", "queue", "part", "before", "tokens", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "queue", F.spark_partition_id().alias("part"), "text").mapInArrow(
        encode, f"doc_id {kind}, queue int, part int, before long, tokens long, ids binary"
    )


def pack(docs: DataFrame, tokenizer_file: str, length: int = 4096, slice_tokens: int = 512, end_id: int = 2,
         preference: Mapping[str | None, float] | None = None) -> DataFrame:
    """Packs every row of ``docs(doc_id, source, text)`` into sequences of ``length`` tokens.

    Returns a row per piece of a document: ``doc_id, start, length, ids, doc_tokens, sequence_id,
    offset``.  ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers, ready for
    ``numpy.frombuffer``.  Sequences have no gaps; only the last one may be shorter.

    Each sequence takes from every source in proportion to its tokens, give or take
    ``slice_tokens``.  ``preference`` multiplies the shares of the named sources, which are then
    used up sooner.  A NULL source is one like any other; NULL and empty texts consist of
    ``end_id``.  Repeated rows are packed as often as they occur.  The tokenizer must drop white
    space and end its words with a mark (see ``word_tokens``).
    """
    sources = _queues(docs)
    queued = docs.withColumn("queue", _queue_number(sources).cast("int"))
    ids = stored(tokenized(queued, tokenizer_file, end_id), "token-ids")
    parts = stored(ids.groupBy("queue", "part").agg(F.sum("tokens").alias("part_tokens")), "part-tokens")
    totals = {row["queue"]: row["total"] for row in parts.groupBy("queue").agg(F.sum("part_tokens").alias("total")).collect()}
    tokens = [totals.get(queue, 0) for queue in range(len(sources) + 1)]
    liked = [round(1000 * (preference or {}).get(source, 1)) for source in sources] + [1000]
    mixture = tokens, [max(1, share * total) for share, total in zip(liked, tokens)], length, slice_tokens
    # A written table of a number per partition and queue: small enough to be broadcast on most clusters.
    first = stored(with_total_before(parts, ["queue"], "part", "part_tokens", "first"), "first-tokens")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = Mixture(*mixture)
        for batch in small_batches(batches):
            rows, starts, lengths, places, pieces = [], [], [], [], []
            columns = zip(*(batch[c].to_pylist() for c in ("queue", "at", "tokens", "ids")))
            for row, (queue, at, total, spelled) in enumerate(columns):
                for start, size, place in order.pieces(queue, at, total):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(size)
                    places.append(place)
                    pieces.append(spelled[4 * start:4 * (start + size)])
            sequence, offset = np.divmod(np.array(places, np.int64), length)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                pa.array(pieces, pa.binary()), batch["tokens"].take(pa.array(rows, pa.int64())),
                pa.array(sequence), pa.array(offset),
            ], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    placed = ids.join(first, ["queue", "part"]).select(
        "doc_id", "queue", (F.col("first") + F.col("before")).alias("at"), "tokens", "ids"
    )
    return placed.mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
