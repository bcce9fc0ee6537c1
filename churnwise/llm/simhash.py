"""SimHash near-duplicate detection.

Fingerprints are looked up by segments first; those that share enough of them with
another are filed under their neighbours and linked.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.components import connected_components
from churnwise.llm.tables import matches, stored

#: Shingles whose bits are counted at once.
BLOCK = 1 << 16


def _signed(code: int) -> int:
    return code - (1 << 64) if code >> 63 else code


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """SimHash of a text as a signed 64-bit number.

    Words are separated by ASCII white space and A-Z is lower-cased.  A bit is
    set if over half of the shingles' XXH64 values have it.  A text with fewer
    words than a shingle counts as one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_digest
    count, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for at in range(0, count, BLOCK):
        upto = min(at + BLOCK, count)
        codes = b"".join(
            [digest(line[a:b - 1], seed) for a, b in zip(starts[at:upto], starts[at + size:upto + size])]
        )
        bits = np.unpackbits(np.frombuffer(codes, np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``code``, the signed fingerprint of each document's text."""

    @F.pandas_udf("long")
    def codes(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return docs.select("doc_id", codes("text").alias("code"))


def ball_masks(radius: int) -> list[int]:
    """XOR masks of all codes at most ``radius`` bits away."""
    bits = [1 << bit for bit in range(64)]
    return [
        _signed(sum(flipped))
        for flips in range(radius + 1)
        for flipped in combinations(bits, flips)
    ]


def segment_masks(max_bits: int) -> list[int]:
    """Masks that keep all but ``max_bits`` of a code's ``2 * max_bits + 1`` segments."""
    count = 2 * max_bits + 1
    edges = [64 * i // count for i in range(count + 1)]
    segments = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    return [_signed(sum(kept)) for kept in combinations(segments, max_bits + 1)]


def close_codes(codes: DataFrame, max_bits: int) -> DataFrame:
    """Those of the distinct fingerprints ``code`` that can have another within ``max_bits``.

    Two such codes differ in at most ``max_bits`` segments and agree in the others, so
    they share a key under one of the masks.  Over half of the bits are in every key:
    few other codes share one by chance.  Codes under a key are counted, never paired,
    so the work stays in proportion to their number in dense groups too.
    """
    masks = F.explode(F.array(*map(F.lit, segment_masks(max_bits)))).alias("mask")
    keys = codes.select("code", masks).select("code", F.col("code").bitwiseAND(F.col("mask")).alias("key"))
    sharing = F.count("*").over(Window.partitionBy("key"))
    return keys.select("code", sharing.alias("sharing")).where("sharing > 1").select("code").distinct()


def fingerprint_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``(u, v)`` that connect all distinct fingerprints ``code`` at most
    ``max_bits`` (an even number) apart.

    Two codes within ``max_bits`` of each other always share a code within half
    that distance of both.  So every code that shares segments with another is filed
    in the index under each member of its small Hamming ball, and codes that meet in
    a slot are linked to the smallest one there after a check of the full distance.
    A slot can hold no more codes than a ball has members (65 for two bits), however
    dense a group of near copies is, so neither slots nor links grow with the square
    of a group.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be an even number of bits")
    slots = close_codes(codes, max_bits).select(
        "code", F.explode(F.array(*map(F.lit, ball_masks(max_bits // 2)))).alias("mask")
    ).select("code", F.col("code").bitwiseXOR(F.col("mask")).alias("slot"))
    met = (
        slots.repartition("slot").groupBy("slot")
        .agg(F.collect_list("code").alias("codes")).where(F.size("codes") > 1)
    )
    pairs = met.select(F.array_min("codes").alias("v"), F.explode("codes").alias("u"))
    return pairs.where(
        (F.col("u") != F.col("v")) & (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits)
    ).select("u", "v").distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id``, ``fingerprint``
    (16 hex digits) and ``component_id``, the smallest ``doc_id`` reachable over
    links of at most ``max_bits`` differing bits.

    NULL and blank texts have fingerprint zero and link like any other.  A NULL
    ``doc_id`` is kept, and names a component only if it has no other id.
    Repeated rows give repeated, equal results.  Other columns are ignored.
    """
    prints = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("code"), max_bits))
    placed = distinct.join(roots, distinct.code == roots.node, "left").select(
        "code", "first_id", F.coalesce("root", "code").alias("root")
    )
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(named, "root").select("code", "component_id")
    return prints.join(groups, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group, the one
    with the smallest ``doc_id``, is kept.

    Documents are judged by their id: different texts under one id stay or go
    together, and of rows that repeat id and text one stays.
    """
    groups = simhash_groups(docs, shingle_words, max_bits)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    kept = docs.join(first, matches(docs, first, "doc_id"), "left_semi")
    return kept.withColumn("hash of text", F.xxhash64("text")).dropDuplicates(["doc_id", "hash of text"]).drop("hash of text")
