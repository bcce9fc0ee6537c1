"""The Merkle manifest against a plain tree built from lists."""

import hashlib
import random

from pyspark.sql import functions as F

from churnwise.llm import merkle_manifest

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, place long, slots string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    fields = [row[0], row[2], row[3], row[4], row[1]]
    return sha(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def climb(nodes):
    """The root over ``nodes`` and every node's siblings, level by level."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for start in range(0, len(nodes), 16):
            run = nodes[start:start + 16]
            for slot in range(len(run)):
                for i in members[start + slot]:
                    proofs[i] += run[:slot] + run[slot + 1:]
        members = [sum(members[i:i + 16], []) for i in range(0, len(members), 16)]
        nodes = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def build_by_hand(rows):
    sources = sorted({r[2] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r for r in rows if r[2] == source), key=lambda r: (r[0] is not None, r[0] or 0))
        trees[source] = own, *climb([leaf(r) for r in own])
    root, above = climb([trees[s][1] for s in sources])
    return root, {
        (s, r[0]): (leaf(r), trees[s][1], sha(*proof, *above[i]))
        for i, s in enumerate(sources) for r, proof in zip(trees[s][0], trees[s][2])
    }


def documents():
    rng = random.Random(3)
    sizes = {"one": 1, None: 17, "": 16, "hot": 700, "é": 257} | {f"s{i}": 2 for i in range(20)}
    rows = []
    for source, size in sizes.items():
        ids = rng.sample(range(-100, 900), size - 1) + [rng.randrange(2**40, 2**62)]
        rows += [(i, rng.choice(["Text", "", None, "ñ" * 999]), source, rng.choice(["en", None]), i % 7, 1, "x") for i in ids]
    return rows + [(None, "no id", "hot", None, None, None, None)]


def test_every_proof_matches_a_plain_tree_and_finds_changes(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    root, wanted = build_by_hand(rows)
    manifest = merkle_manifest.build(docs)
    assert manifest.root == root
    changed = F.col("n_chars") == 3
    now = docs.withColumn("text", F.when(changed, F.lower("text")).otherwise(F.col("text")))
    found = merkle_manifest.verify(manifest, now).collect()
    assert sorted(r[1:5] for r in found) == sorted((l, s, root, p) for l, s, p in wanted.values())
    untouched = {leaf(r) for r in rows if not (r[4] == 3 and r[1] == "Text")}
    for row in found:
        assert row.verified == (row.folded_root == root) == (row.leaf in untouched)


def test_small_odd_and_empty_datasets(spark):
    one = spark.createDataFrame([(1, "A", None, "en", 1, 0, "")], SCHEMA)
    manifest = merkle_manifest.build(one)
    row = merkle_manifest.verify(manifest, one).first()
    assert (row.leaf, row.subroot, row.root, row.verified) == (manifest.root,) * 3 + (True,)
    assert row.proof_sha256 == sha("")
    unknown = merkle_manifest.verify(manifest, one.withColumn("doc_id", F.lit(2).cast("long"))).first()
    assert (unknown.root, unknown.verified) == (None, False)
    none = merkle_manifest.build(one.limit(0))
    assert none.root is None and merkle_manifest.verify(none, one.limit(0)).count() == 0


def test_rows_that_share_an_id_share_a_leaf(spark):
    rows = [(1, "a", "s", "en", 1, 0, ""), (1, "a", "s", "en", 1, 0, ""), (1, "b", "s", "en", 1, 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = merkle_manifest.verify(merkle_manifest.build(docs), docs).collect()
    least = min(leaf(r) for r in rows)
    assert [r.verified for r in found].count(True) == sum(leaf(r) == least for r in rows)
    assert len(found) == 3
