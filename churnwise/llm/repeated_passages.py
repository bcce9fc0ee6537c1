"""Removing passages that occur more than once in a corpus, byte by byte exact.

A window of ``WINDOW`` bytes is repeated if the same bytes start anywhere else.
Every window contains an anchor: the ``ANCHOR`` bytes with the smallest hash in it.
Equal windows have equal anchors, so windows need comparing only around equal
anchors.  The run of windows that share an anchor is a segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.rolling import Prefixes
from churnwise.llm.suffix_sort import Aligned, repeated_windows
from churnwise.llm.tables import small, small_batches, stored

WINDOW = 200
ANCHOR = 64
#: Windows of a long text that are looked at together.
BLOCK = 1 << 19
PLACE_BITS = np.uint64(20)
#: Different segments around one anchor that one task sorts.  The windows of larger
#: groups are counted by a shuffle instead, which finds the same.
LARGEST_GROUP = 10_000
#: Rows that may be broadcast to join the texts; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

DOCUMENT = ["doc_id", "text_hash"]


def identified(docs: DataFrame) -> DataFrame:
    """Documents by id and text; rows that repeat both are told apart by nothing."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))


def segments(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """The segments of a text in blocks: first window, number of windows, place of
    the anchor, the anchor's hash and the hash of all the segment's bytes."""
    for begin in range(0, len(text) - WINDOW + 1, BLOCK):
        block = text[begin:begin + BLOCK + WINDOW - 1]
        codes = Prefixes(block).stretches(ANCHOR)
        least = (codes >> PLACE_BITS << PLACE_BITS) | np.arange(len(codes), dtype=np.uint64)
        width, wanted = 1, WINDOW - ANCHOR + 1  # of the sliding minimum; doubles until it is wide enough
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchors = (least & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        count = np.diff(first, append=len(anchors))
        places = anchors[first]
        contents = b"".join([
            xxhash.xxh64_digest(block[a:a + n + WINDOW - 1]) for a, n in zip(first.tolist(), count.tolist())
        ])
        yield (
            first + begin, count, places + begin, codes[places].view(np.int64),
            np.frombuffer(contents, np.int64),
        )


def scan_segments(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, start, windows, anchor_at, anchor, content`` for every
    segment.  ``anchor_at`` counts from the segment's start."""
    names = [*DOCUMENT, "start", "windows", "anchor_at", "anchor", "content"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows, parts = [], []
            for i, text in enumerate(batch["text"]):
                for part in segments(text.as_buffer().to_pybytes()):
                    rows.append(np.full(len(part[0]), i))
                    parts.append(part)
            if parts:
                start, windows, at, anchor, content = map(np.concatenate, zip(*parts))
                row = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(row), batch["text_hash"].take(row), pa.array(start),
                    pa.array(windows.astype(np.int32)), pa.array((at - start).astype(np.int32)),
                    pa.array(anchor), pa.array(content),
                ], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        scan,
        f"doc_id {kind}, text_hash long, start long, windows int, anchor_at int, anchor long, content long",
    )


def _cut_out(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` segments with their bytes."""
    same = docs["doc_id"].eqNullSafe(wanted["doc_id"]) & (docs["text_hash"] == wanted["text_hash"])
    rows = docs.join(small(wanted, BROADCAST_ROWS), same).select(wanted["*"], docs["text"].cast("binary").alias("text"))
    return rows.withColumn("text", F.substring("text", F.col("start").cast("int") + 1, F.col("windows") + WINDOW - 1))


def _sort_groups(cut: DataFrame) -> DataFrame:
    """Repeated stretches among the different segments of each anchor."""
    kind = cut.schema["doc_id"].dataType.simpleString()

    def sort(group: pa.Table) -> pa.Table:
        rows = group.select([*DOCUMENT, "start", "anchor_at", "text"]).to_pydict()
        found = repeated_windows([Aligned(*t) for t in zip(rows["text"], rows["anchor_at"])], WINDOW)
        index = [i for i, spans in enumerate(found) for _ in spans]
        starts = np.array(rows["start"])[index] if index else np.empty(0, np.int64)
        edges = np.array([span for spans in found for span in spans], np.int64).reshape(-1, 2)
        chosen = group.select(DOCUMENT).take(pa.array(index, pa.int64()))
        return chosen.append_column("start", pa.array(starts + edges[:, 0])).append_column(
            "end", pa.array(starts + edges[:, 1])
        )

    return cut.groupBy("anchor").applyInArrow(sort, f"doc_id {kind}, text_hash long, start long, end long")


def _count_windows(cut: DataFrame) -> DataFrame:
    """The same for groups of any size: windows are told apart by two hashes and their
    place, and counted with sums that combine before the shuffle."""
    each = cut.select(
        "anchor", *DOCUMENT, "start", "anchor_at", "text", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("nth")
    )
    window = F.substring("text", F.col("nth") + 1, WINDOW)
    each = each.select(
        *DOCUMENT, (F.col("start") + F.col("nth")).alias("start"),
        F.struct("anchor", (F.col("anchor_at") - F.col("nth")).alias("before"), F.xxhash64(window).alias("code")).alias("window"),
    )
    again = each.groupBy("window").count().where("count > 1").select("window")
    return each.join(again, "window").select(*DOCUMENT, "start", (F.col("start") + WINDOW).alias("end"))


def repeated_stretches(docs: DataFrame, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """``doc_id, text_hash, start, end`` (bytes) of stretches of ``docs`` that consist of
    repeated windows; they may overlap.

    Segments that occur twice as a whole are repeated throughout, which counts
    settle.  What is left are the edges of repeated passages: different segments
    around the same anchor, whose suffixes are sorted.
    """
    scanned = stored(scan_segments(docs), "segments")
    anchors = scanned.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("content") == F.max("content")).alias("alike")
    ).where("n > 1").select("anchor", "alike")
    shared = stored(scanned.join(anchors, "anchor"), "shared-segments")
    whole = [F.col("start"), (F.col("start") + F.col("windows") + WINDOW - 1).alias("end")]
    throughout = shared.where("alike").select(*DOCUMENT, *whole)
    mixed = shared.where("not alike")
    one = F.min(F.struct(*DOCUMENT, "start", "windows", "anchor_at"))
    contents = stored(
        mixed.groupBy("anchor", "content").agg(F.count("*").alias("copies"), one.alias("one")), "contents"
    )
    copied = contents.where("copies > 1").select("anchor", "content")
    copies = mixed.join(copied, ["anchor", "content"]).select(*DOCUMENT, *whole)
    sizes = contents.groupBy("anchor").agg((F.count("*") > largest_group).alias("large"))
    wanted = stored(contents.join(sizes, "anchor").select("anchor", "large", "one.*"), "edges")
    cut = stored(_cut_out(docs, wanted), "edge-texts")
    found = throughout.union(copies).union(_sort_groups(cut.where("not large")))
    if not wanted.where("large").isEmpty():
        found = found.union(_count_windows(cut.where("large")))
    return found


def _merged(spans: Column) -> Column:
    """Sorted spans joined where they touch or overlap."""

    @F.pandas_udf("array<struct<start:long,end:long>>")
    def merge(lists):
        merged = []
        for rows in lists:
            spans = []
            for start, end in sorted((row["start"], row["end"]) for row in rows):
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], end)
                else:
                    spans.append({"start": start, "end": end})
            merged.append(spans)
        return type(lists)(merged, dtype=object)

    return merge(spans)


def without_repeats(docs: DataFrame, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, n_bytes, n_removed, n_spans,
    kept`` (bytes).

    Removes every byte that lies in a window of ``WINDOW`` bytes which also starts
    anywhere else in the table, the same document included.  Windows are judged on
    the input, so the first occurrence goes like all others.  Matches never cross
    documents.  NULL texts are empty.  Rows that repeat each other are copies, so
    both lose what they share.  Other columns are ignored.
    """
    texts = identified(docs)
    spans = stored(
        repeated_stretches(texts, largest_group).groupBy(*DOCUMENT)
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        .select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), _merged(F.col("spans")).alias("spans")),
        "spans",
    )
    few = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    joined = texts.join(F.broadcast(spans) if few <= BROADCAST_ROWS else spans, same, "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, removed, counts, kept = [], [], [], []
            for value, spans in zip(batch["text"], batch["spans"].to_pylist()):
                text, spans = value.as_buffer().to_pybytes(), spans or []
                edges = [0, *(edge for span in spans for edge in (span["start"], span["end"])), len(text)]
                kept.append(b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])]))
                sizes.append(len(text))
                removed.append(len(text) - len(kept[-1]))
                counts.append(len(spans))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(v, pa.int64()) for v in (sizes, removed, counts)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "spans").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
