"""A Merkle tree over a dataset: one root that vouches for every document.

Each document is a leaf of its source's tree, in the order of ``doc_id``; the
sources' roots are the leaves of one last tree.  Every ``FAN_OUT`` neighbouring
nodes are hashed into one.

Leaves find their places without a sort.  Every source has a bitmap of its ids,
kept as 64-bit words of which only those with a bit exist, and a directory of
running bit counts beside it.  An id's place is the directory's count plus the
number of lower bits in its word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tables import matches, stored
from churnwise.operators.ranking import numbered, with_total_before

FAN_OUT = 16
#: What makes up a leaf, in this order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_TREE = "source"


def leaf_digest(*columns: str) -> Column:
    """SHA-256 over all values: ``-`` for NULL, else the length in UTF-8 bytes, a colon and the value."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]), 256)


def _lower_bits(place: Column) -> Column:
    """A mask of the bits below ``place``."""
    return F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), place))


def placed(leaves: DataFrame) -> DataFrame:
    """Adds ``place``, the rank of ``doc_id`` among its source's ids, to a written table of
    different ids."""
    bit = F.coalesce(F.col("doc_id").bitwiseAND(F.lit(63)), F.lit(0)).cast("int")
    marked = leaves.withColumn("word", F.shiftright("doc_id", 6)).withColumn("bit", bit)
    words = marked.groupBy("source", "word").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("bits")
    )
    bitmaps = stored(words.withColumn("ids", F.bit_count("bits")), "id-bitmaps")
    directory = with_total_before(bitmaps, ["source"], "word", "ids", "before")
    lower = F.bit_count(directory["bits"].bitwiseAND(_lower_bits(marked["bit"])))
    return marked.join(directory, matches(marked, directory, "source", "word")).select(
        *[marked[c] for c in leaves.columns], (directory["before"] + lower).alias("place")
    )


@dataclass
class Manifest:
    """The trees of a dataset, as written tables.

    A level has a row ``source, place, slots, digest`` per run: the digests in its slots and
    what they were hashed into.  Levels are listed from the leaves up; the last one
    holds one run per tree.
    """

    leaves: DataFrame        # source, doc_id, leaf, place
    levels: list[DataFrame]
    sources: DataFrame       # source, place, digest: every source's root
    top: list[DataFrame]     # levels of the tree over the sources' roots; its source is NULL
    root: str | None         # NULL for an empty dataset


def _run(place: Column) -> Column:
    return F.floor(place / FAN_OUT)


def _slot(place: Column) -> Column:
    return F.pmod(place, F.lit(FAN_OUT)).cast("int")


def _alone(run: Column, slots: Column) -> Column:
    """Whether a run holds its tree's only node: a first run with one slot taken."""
    return (run == 0) & (F.size(slots) == 1)


def _levels(nodes: DataFrame, name: str) -> list[DataFrame]:
    """Hashes runs of ``FAN_OUT`` neighbours of ``nodes(source, place, digest)``, level by level.

    Every node has a slot of its own in its run's array, so nothing is sorted.  A tree's only
    node stays as it is until the largest tree is done.
    """
    levels = []
    while not levels or levels[-1].agg(F.max("place")).first()[0]:
        keyed = F.map_from_entries(F.collect_list(F.struct(_slot(F.col("place")), "digest")))
        runs = nodes.groupBy("source", _run(F.col("place")).alias("place")).agg(keyed.alias("at")).withColumn(
            "slots", F.transform(F.sequence(F.lit(0), F.size("at") - 1), lambda slot: F.element_at("at", slot))
        )
        hashed = F.sha2(F.array_join("slots", ""), 256)
        digest = F.when(_alone(F.col("place"), F.col("slots")), F.col("slots")[0]).otherwise(hashed)
        levels.append(stored(runs.select("source", "place", "slots", digest.alias("digest")), name))
        nodes = levels[-1]
    return levels


def build(docs: DataFrame) -> Manifest:
    """The manifest of ``docs``, whose columns ``LEAF_COLUMNS`` count; others are ignored.

    NULL is a source of its own, before all others, and a NULL ``doc_id`` comes before
    all others of its source.  Ids should differ within a source: rows that share source and
    id share one leaf, whose digest is the least of theirs.
    """
    digests = docs.select("source", "doc_id", leaf_digest(*LEAF_COLUMNS).alias("leaf"))
    leaves = stored(digests.groupBy("source", "doc_id").agg(F.min("leaf").alias("leaf")), "leaves")
    leaves = stored(placed(leaves), "placed-leaves")
    levels = _levels(leaves.select("source", "place", F.col("leaf").alias("digest")), "level")
    sources = stored(numbered(levels[-1].select("source", "digest"), ["source"], "place"), "sources")
    top = _levels(sources.select(F.lit(None).cast("string").alias("source"), "place", "digest"), "top-level")
    root = top[-1].first()
    return Manifest(leaves, levels, sources, top, root and root["digest"])


def _steps(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``source, place, slots, subroot, steps`` for every run of the lowest level.

    ``steps`` has the digests left and right of the way from the run's own digest up, level by
    level, and goes on with those that ``above(source, subroot, steps)`` has for the tree.
    """
    found = None
    for level in reversed(levels):
        if found is None:
            runs = level.join(above, matches(level, above, "source"))
            found = runs.select(*[level[c] for c in ("source", "place", "slots")], "subroot", "steps")
            continue
        runs = level.select("source", "place", "slots", _run(F.col("place")).alias("run"))
        upper = found.withColumnRenamed("place", "run")
        own = _step(upper["run"], upper["slots"], runs["place"])
        found = runs.join(upper, matches(runs, upper, "source", "run")).select(
            *[runs[c] for c in ("source", "place", "slots")], "subroot", F.concat(own, "steps").alias("steps")
        )
    return found


def _step(run: Column, slots: Column, place: Column) -> Column:
    """The digests before and behind a node in its run, as one step; none where it is alone."""
    slot = _slot(place)
    step = F.struct(
        F.array_join(F.slice(slots, F.lit(1), slot), "").alias("left"),
        F.array_join(F.slice(slots, slot + 2, F.lit(FAN_OUT)), "").alias("right"),
    )
    return F.filter(F.array(step), lambda _: ~_alone(run, slots))


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Checks ``docs`` as they are now against the manifest, one row per document.

    Returns ``doc_id, leaf, subroot, root, proof_sha256`` as they were when the manifest was
    built, ``folded_root``, which the present document gives together with the proof, and
    ``verified``.  ``proof_sha256`` is the digest of the whole proof: all digests beside the
    way to the root, from the leaf up and from left to right.  A document that the
    manifest does not know has NULLs and is not verified.
    """
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    root = docs.sparkSession.createDataFrame([(None, None)], "source string, subroot string").withColumn("steps", nothing)
    top = _steps(manifest.top, root).withColumnRenamed("place", "run").drop("source", "subroot")
    sources = manifest.sources.withColumn("run", _run(F.col("place")))
    above = sources.join(top, "run").select(
        "source", F.col("digest").alias("subroot"),
        F.concat(_step(F.col("run"), F.col("slots"), F.col("place")), "steps").alias("steps"),
    )
    runs = _steps(manifest.levels, above).withColumnRenamed("place", "run")

    now = docs.select("source", "doc_id", leaf_digest(*LEAF_COLUMNS).alias("now"))
    known = manifest.leaves
    found = now.join(known, matches(now, known, "source", "doc_id"), "left").select(
        now["source"], now["doc_id"], "now", "leaf", "place", _run(F.col("place")).alias("run")
    )
    steps = F.concat(_step(found["run"], runs["slots"], F.col("place")), "steps")
    proofs = found.join(runs, matches(found, runs, "source", "run"), "left").select(
        "doc_id", "now", "leaf", "subroot", steps.alias("steps")
    )
    proof = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    folded = F.aggregate(
        "steps", F.col("now"), lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256)
    )
    known_root = F.when(F.col("leaf").isNotNull(), F.lit(manifest.root))
    return proofs.select(
        "doc_id", "leaf", "subroot", known_root.alias("root"), F.sha2(proof, 256).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
