"""Finding and removing passages of a benchmark in training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.tables import ascii_lower, matches, small, stored

#: Digits, letters and everything beyond ASCII, once A-Z is lower-cased.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Windows that are broadcast to every task; larger sets are joined by a shuffle.
BROADCAST_WINDOWS = 500_000


def words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0))


def anchors(length: int) -> tuple[int, int]:
    """How many words an anchor has, and how far apart anchors start, so that every
    window of ``length`` words contains exactly one whole anchor."""
    size = max(length // 2, 1)
    return size, length - size + 1


def benchmark_windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct windows of ``items(item_id, text)``: ``hash, length, window`` (the
    words) and ``item_ids``.  An item with fewer words than ``size`` is one window."""
    split = items.select("item_id", words("text").alias("w")).where("size(w) > 0")
    length = F.least(F.size("w"), F.lit(size))
    each = split.select(
        "item_id", length.alias("length"),
        F.explode(F.sequence(F.lit(1), F.size("w") - length + 1)).alias("at"), "w",
    ).select("item_id", "length", F.slice("w", F.col("at"), F.col("length")).alias("window"))
    return each.groupBy("length", "window").agg(F.collect_set("item_id").alias("item_ids")).withColumn(
        "hash", F.xxhash64("window")
    )


def find_windows(docs: DataFrame, items: DataFrame, size: int = 13) -> DataFrame:
    """Every place in ``docs`` where a window of the benchmark occurs: the document's
    ``doc_id`` and ``text_hash``, the place ``at`` (in words, from 0), ``length``
    and ``item_ids``.

    Documents are read once.  A word run at every eighth place (for windows of 13)
    is looked up in a hash set of the runs that benchmark windows contain; no window
    can lie between two such places.  Around each hit all windows are looked up
    in the hash set of whole windows and compared word by word.
    """
    windows = stored(benchmark_windows(items, size), "windows")
    # At most ``size`` lengths: the full one, and those of items that are shorter.
    lengths = [row[0] for row in windows.select("length").distinct().collect()]
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words("text").alias("w"))
    found = None
    for length in lengths:
        run, step = anchors(length)
        wanted = windows.where(F.col("length") == length)
        runs = wanted.select(
            F.explode(F.expr(f"transform(sequence(1, {step}), i -> xxhash64(slice(window, i, {run})))")).alias("run")
        ).distinct()
        places = F.expr(
            f"if(size(w) < {length}, array(), transform(sequence(0, size(w) - {run}, {step}), "
            f"i -> xxhash64(slice(w, i + 1, {run}))))"
        )
        near = (
            texts.select("doc_id", "text_hash", "w", F.posexplode(places).alias("nth", "run"))
            .join(small(runs, BROADCAST_WINDOWS), "run")
            .select("doc_id", "text_hash", "w", F.explode(F.sequence(
                F.greatest(F.col("nth") * step - step + 1, F.lit(0)),
                F.least(F.col("nth") * step, F.size("w") - length),
            )).alias("at"))
            .select("doc_id", "text_hash", "at", F.slice("w", F.col("at") + 1, length).alias("words"))
        )
        hits = near.withColumn("hash", F.xxhash64("words")).join(
            small(wanted, BROADCAST_WINDOWS), "hash"
        ).where("words = window").select("doc_id", "text_hash", "at", "length", "item_ids")
        found = hits if found is None else found.union(hits)
    if found is None:
        nothing = texts.crossJoin(windows.limit(0))
        return nothing.select("doc_id", "text_hash", F.lit(0).alias("at"), "length", "item_ids")
    return found


def contamination(docs: DataFrame, items: DataFrame, size: int = 13, least_share: float = 0.05) -> DataFrame:
    """One row per document: ``doc_id, text_hash, n_words, n_hit, spans, items,
    contaminated``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased.  A word is hit if any occurrence of a benchmark window covers
    it.  ``spans`` lists the runs of hit words as ``start`` and ``end`` (in words,
    from 0, end exclusive), and ``items`` the ids of the items found, sorted as
    strings.  A document is contaminated if it has hits and these make up at
    least ``least_share`` of its words.

    NULL and empty texts have no words and are clean; an empty benchmark finds
    nothing.  Rows that repeat both id and text give equal results.  Other columns
    are ignored.
    """
    found = stored(find_windows(docs, items, size), "passages")
    document = ["doc_id", "text_hash"]
    places = found.groupBy(*document, "at").agg((F.col("at") + F.max("length")).alias("to"))
    earlier = Window.partitionBy(*document).orderBy("at")
    reached = F.max("to").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    runs = (
        places.withColumn("opens", F.coalesce(reached < F.col("at"), F.lit(True)).cast("int"))
        .withColumn("run", F.sum("opens").over(earlier))
        .groupBy(*document, "run").agg(F.min("at").alias("start"), F.max("to").alias("end"))
        .groupBy(*document).agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )
    named = found.select(*document, F.explode(F.col("item_ids").cast("array<string>")).alias("item")).groupBy(*document).agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    hits = runs.join(named, matches(runs, named, *document)).select(
        runs["doc_id"], runs["text_hash"], "n_hit", "spans", "items"
    )
    counted = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(ANY_CASE_WORD)), F.lit(0)).cast("long").alias("n_words"),
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return counted.join(hits, matches(counted, hits, *document), "left").select(
        counted["doc_id"], counted["text_hash"], "n_words", n_hit.alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"), F.coalesce("items", F.array()).alias("items"),
        ((n_hit > 0) & (n_hit / F.greatest("n_words", F.lit(1)) >= least_share)).alias("contaminated"),
    )


def _same_document() -> Column:
    """Whether a row of documents is one that ``contamination`` reported."""
    return F.col("doc_id").eqNullSafe(F.col("found id")) & (F.xxhash64("text") == F.col("found hash"))


def without_contaminated(docs: DataFrame, items: DataFrame, size: int = 13, least_share: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that are not contaminated."""
    found = contamination(docs, items, size, least_share).where("contaminated").select(
        F.col("doc_id").alias("found id"), F.col("text_hash").alias("found hash")
    )
    return docs.join(found, _same_document(), "left_anti")


def without_passages(docs: DataFrame, items: DataFrame, size: int = 13) -> DataFrame:
    """``docs`` with every hit word, and what separates it from the next word, cut
    out of ``text``.  All rows stay; a text without hits stays as it is."""
    found = contamination(docs, items, size).where("n_hit > 0").select(
        F.col("doc_id").alias("found id"), F.col("text_hash").alias("found hash"), F.col("spans").alias("found spans")
    ).distinct()
    gaps = F.split("text", ANY_CASE_WORD, -1)
    pieces = F.zip_with(
        F.regexp_extract_all("text", F.lit(ANY_CASE_WORD), F.lit(0)), F.slice(gaps, 2, F.size(gaps)),
        lambda word, gap: F.concat(word, gap),
    )
    hit = F.flatten(F.transform("found spans", lambda span: F.sequence(span["start"], span["end"] - 1)))
    left = F.array_except(F.sequence(F.lit(0), F.size(gaps) - 2), hit)
    clean = F.transform(left, lambda i: F.get(pieces, i))
    cut = F.when(F.col("found spans").isNull(), F.col("text")).otherwise(
        F.concat(F.get(gaps, F.lit(0)), F.array_join(clean, ""))
    )
    return docs.join(found, _same_document(), "left").withColumn("text", cut).select(*docs.columns)
