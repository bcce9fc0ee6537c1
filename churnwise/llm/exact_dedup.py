"""Exact deduplication of texts by grouping.

The groups are kept in files that an extendible-hash directory deals out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnwise.llm.tables import ascii_lower, matches, stored
from churnwise.session import new_work_dir

#: Texts that one bucket file should hold at most.
BUCKET_TEXTS = 200_000
#: Directory entries grow to 2**this; buckets beyond simply hold more texts.
DEEPEST = 12


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text to compare (A-Z lower-cased, NULL as empty) and its
    index key."""
    texts = docs.select("doc_id", ascii_lower(F.coalesce("text", F.lit(""))).alias("body"))
    return texts.select("doc_id", "body", F.xxhash64("body").alias("key"))


def _slot(bits: int):
    """A key's entry in a directory of ``2**bits`` entries: its leading bits."""
    return F.shiftrightunsigned(F.col("key"), 64 - bits).cast("int") if bits else F.lit(0)


def bucket_directory(texts_by_slot: dict[int, int], bucket_texts: int) -> list[int]:
    """The directory as a list: entry ``i`` names the bucket (by its first entry)
    of all keys whose leading bits are ``i``.

    Starts with one bucket.  While a bucket holds over ``bucket_texts`` texts it
    is split by its keys' next bit, and the directory doubles when that bucket
    is already as deep as the directory.  ``texts_by_slot`` counts the texts per
    entry of the deepest directory allowed.
    """
    counts = [texts_by_slot.get(slot, 0) for slot in range(1 << DEEPEST)]
    depth, directory = 0, [(0, 0)]  # the bucket's leading bits and how many they are
    while True:
        def held(bucket: tuple[int, int]) -> int:
            prefix, bits = bucket
            width = DEEPEST - bits
            return sum(counts[prefix << width:(prefix + 1) << width])

        full = {b for b in set(directory) if b[1] < DEEPEST and held(b) > bucket_texts}
        if not full:
            return [prefix << (depth - bits) for prefix, bits in directory]
        if any(bits == depth for _, bits in full):
            directory = [bucket for bucket in directory for _ in range(2)]
            depth += 1
        directory = [
            (slot >> (depth - bits - 1), bits + 1) if (prefix, bits) in full else (prefix, bits)
            for slot, (prefix, bits) in enumerate(directory)
        ]


def build_index(docs: DataFrame, bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """The index of all distinct texts, kept as files with one folder per bucket:
    ``bucket, key, digest, keep_id, group_size``.

    Grouping by key and text compares the bytes of texts whose keys collide;
    each stays a link of its own in the key's chain, told apart by its SHA-256.
    Copies are combined before the shuffle, so a text that fills a third of the
    table moves once per task, not once per row.
    """
    spark = docs.sparkSession
    texts = keyed(docs).groupBy("key", "body").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    links = stored(
        texts.select("key", F.sha2("body", 256).alias("digest"), "keep_id", "group_size"), "links"
    )
    filled = links.groupBy(_slot(DEEPEST).alias("slot")).count()  # at most 2**DEEPEST rows
    directory = bucket_directory({row[0]: row[1] for row in filled.collect()}, bucket_texts)
    bits = len(directory).bit_length() - 1
    buckets = F.array(*map(F.lit, directory))
    path = new_work_dir(spark, "text-index")
    (
        links.withColumn("bucket", F.get(buckets, _slot(bits)))
        .repartitionByRange("bucket", "key")
        .write.partitionBy("bucket").parquet(path)
    )
    return spark.read.schema(StructType([*links.schema]).add("bucket", "integer")).parquet(path)


def exact_groups(docs: DataFrame, bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they are identical after lower-casing A-Z; NULL counts as
    empty.  Of equal texts the row with the largest ``doc_id`` stays.  A row that
    repeats both id and text is the same document: it counts in ``group_size``
    and is returned once.  A NULL ``doc_id`` stays only where it has no rival.
    Other columns are ignored.
    """
    index = build_index(docs, bucket_texts)
    rows = keyed(docs).select("doc_id", "key", F.sha2("body", 256).alias("digest")).distinct()
    return rows.join(index, ["key", "digest"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is kept by ``exact_groups``, each once."""
    kept = exact_groups(docs).where("kept").select("doc_id", "text_sha256")
    digest = F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256)
    rows = docs.select(*[docs[c] for c in docs.columns], digest.alias("text_sha256 of row"))
    same = matches(rows, kept, "doc_id") & (rows["text_sha256 of row"] == kept["text_sha256"])
    return (
        rows.join(kept, same, "left_semi")
        .dropDuplicates(["doc_id", "text_sha256 of row"]).drop("text_sha256 of row")
    )
