"""Dropping boilerplate lines by the templates that they follow.

Words with a digit are variable fields.  Lines that are equal but for their fields
follow the same template.  Further fields are found with a tree of fixed depth, which
sorts lines by their number of words and their leading words: within a leaf, words
that few documents share are fields too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tables import small, stored

#: Leading words by which the tree branches below the word count.
DEPTH = 3
FIELD = "*"
#: Recurring leaves, templates and lines that are broadcast; more are joined by a shuffle.
BROADCAST_LEAVES, BROADCAST_LINES = 1_000_000, 500_000


def parsed_lines(docs: DataFrame) -> DataFrame:
    """``doc, nth, wording, size, leaf, shape`` for every line that is not blank.

    ``shape`` is the line with fields in place of words with a digit, and ``wording``
    tells shapes apart.  A line of such words only has no wording but its own.  Lines
    no longer than the tree is deep have no leaf: they could not differ within it.
    """
    lines = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"),
        F.posexplode(F.split("text", "\n")).alias("nth", "line"),
    ).where(F.col("line").rlike(r"\S"))
    plain = lines.select("doc", "nth", F.trim(F.regexp_replace("line", r"\s{2,}|[^\S ]", " ")).alias("plain"))
    masked = F.regexp_replace("plain", "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", F.lit(FIELD))
    shaped = plain.select(
        "doc", "nth", "plain", F.when(F.col("plain").rlike("[0-9]"), masked).otherwise(F.col("plain")).alias("shape")
    )
    own = F.when(F.col("shape").rlike(r"[^* ]"), F.col("shape")).otherwise(F.col("plain"))
    sized = shaped.select(
        "doc", "nth", "shape", F.xxhash64(own).alias("wording"),
        (F.length("shape") - F.length(F.replace("shape", F.lit(" "), F.lit(""))) + 1).alias("size"),
    )
    deep = F.col("size") > DEPTH
    return sized.select(
        "doc", "nth", "wording", "size",
        F.when(deep, F.xxhash64("size", F.substring_index("shape", " ", DEPTH))).alias("leaf"),
        F.when(deep, F.col("shape")).alias("shape"),
    )


def _templates(lines: DataFrame, fixed_documents: int, least_fixed: float) -> DataFrame:
    """``wording, template`` where enough words of the wording are fixed in its leaf."""
    # A leaf with fewer lines has no word that so many documents share.
    leaves = lines.where("leaf is not null").groupBy("leaf").count().where(F.col("count") >= fixed_documents)
    leaves = small(stored(leaves.select("leaf"), "leaves"), BROADCAST_LEAVES)
    shapes = lines.join(leaves, "leaf").select(F.xxhash64("doc").alias("doc"), "wording", "leaf", "size", "shape")

    def placed(rows: DataFrame, *columns: str) -> DataFrame:
        each = rows.select(*columns, "leaf", F.posexplode(F.split("shape", " ")).alias("place", "word"))
        return each.select(*columns, F.xxhash64("leaf", "place", "word").alias("token"), (F.col("word") != FIELD).alias("worded"))

    shared = placed(shapes, "doc").select("token", "doc").distinct().groupBy("token").count()
    fixed = shared.where(F.col("count") >= fixed_documents).select("token")
    found = (
        placed(shapes.drop("doc").distinct(), "wording", "size").join(fixed, "token").groupBy("wording", "size")
        .agg(F.sort_array(F.collect_list("token")).alias("fixed"), F.max("worded").alias("worded"))
    )
    n_fixed = F.size("fixed")
    enough = (n_fixed >= F.lit(least_fixed) * F.col("size")) | (F.col("worded") & (n_fixed >= F.col("size") - 1))
    return found.where(enough).select("wording", F.xxhash64("fixed").alias("template"))


def recurring_lines(docs: DataFrame, fixed_documents: int = 10, least_fixed: float = 0.8) -> DataFrame:
    """``doc, nth, template`` for every line whose template two documents share.

    Lines that are equal but for words with a digit follow one template.  So do lines
    of a leaf that have the same fixed words: those that at least ``fixed_documents``
    documents have in the same place.  All words but one must be fixed, or a share of
    ``least_fixed``.

    Everything is counted with sums that combine before each shuffle, so a line that
    a third of all documents share is no burden for a single task.
    """
    lines = stored(parsed_lines(docs), "lines")
    doc = F.xxhash64("doc")
    wordings = lines.groupBy("wording").agg(F.min(doc).alias("first"), F.max(doc).alias("last"))
    named = wordings.join(_templates(lines, fixed_documents, least_fixed), "wording", "left").select(
        "wording", F.coalesce("template", "wording").alias("template"), "first", "last"
    )
    named = stored(named, "wordings")
    recurring = named.groupBy("template").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    recurring = stored(recurring.where("first != last").select("template"), "templates")
    followed = stored(named.select("wording", "template").join(small(recurring, BROADCAST_LINES), "template"), "followed")
    return lines.select("doc", "nth", "wording").join(small(followed, BROADCAST_LINES), "wording").drop("wording")


def without_boilerplate(docs: DataFrame, fixed_documents: int = 10) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, n_lines, n_dropped,
    text``, the text without lines that follow a template of two documents or more.

    Blank lines stay.  NULL texts are empty and have no lines.  Rows that repeat id
    and text count as one document and give equal results.  Copies under different
    ids are different documents that share all their lines, so drop copies first.
    Other columns are ignored.
    """
    dropped = recurring_lines(docs, fixed_documents).groupBy("doc").agg(F.collect_set("nth").alias("dropped"))
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    whole = docs.select(
        "doc_id", F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"), "text"
    )
    marked = whole.join(dropped, whole["doc"].eqNullSafe(dropped["doc"]), "left").select(
        "doc_id", lines.alias("lines"), F.col("text").isNull().alias("missing"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
    )
    kept = F.expr("transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i])")
    return marked.select(
        "doc_id", F.when(F.col("missing"), 0).otherwise(F.size("lines")).cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"), F.array_join(kept, "\n").alias("text"),
    )
