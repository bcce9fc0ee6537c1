"""Ranked search against scoring every document."""

import math
import random
import re

import pytest

from churnwise.llm import lexical_search

SCHEMA = "doc_id long, text string, terms string, score long"


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))


def slow_search(docs, items, most=10):
    split = [(i, terms_of(text)) for i, text in docs]
    filled = [terms for _, terms in split if terms]
    total, held = sum(map(len, filled)), [set(terms) for terms in filled]
    found = []
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in terms_of(text)}
        weights = {t: math.floor(1000 * math.log((2 * len(filled) + 2) / (2 * sum(t in h for h in held) + 1))) for t in wanted}
        scores = []
        for doc_id, terms in split:
            m = 100 - 90 + 90 * len(terms) * len(filled) // max(total, 1)
            score = sum(w * (10**9 * terms.count(t) // (1000 * terms.count(t) + 8 * m)) for t, w in weights.items())
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, missing, doc_id) in enumerate(sorted(scores)[:most], 1):
            found.append((item, rank, None if missing else doc_id, -score))
    return found


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


@pytest.fixture()
def small_trees(monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF_DOCS", 4)
    monkeypatch.setattr(lexical_search, "TREE_DOCS", 150)


def test_same_ranking_as_scoring_every_document(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["Été", "ñ9", "A-B", "C_d"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randrange(40)))) for i in range(900)]
    docs += [(2000 + i, docs[5][1]) for i in range(100)] + [(None, "w1 w1 w50"), (3000, None), (3001, ""), (3002, "w7 " * 20_000)]
    docs += [(4000, "w3 w59 w58")] * 3
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(25)] + [(90, None), (91, "unseen"), (None, "w1"), (3, "w2 ñ9")]
    table = spark.createDataFrame([(i, t, "", 0) for i, t in docs], SCHEMA).repartition(3)
    queries = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, item int")
    assert ordered(lexical_search.best_documents(table, queries).collect()) == ordered(slow_search(docs, items))


def test_trees_leave_nothing_out(small_trees):
    import numpy as np

    rng = np.random.default_rng(4)
    terms = [np.flatnonzero(rng.random(40) < 0.9 / (1 + np.arange(40) / 3)) for _ in range(600)]
    terms = [own if len(own) else np.array([0]) for own in terms]
    counts = [rng.integers(1, 5, len(own)) for own in terms]
    allowances = rng.integers(10, 300, len(terms))
    tree = lexical_search.DocumentTree(np.arange(600), terms[:], counts[:], allowances)
    assert tree.root.children
    for _ in range(50):
        weights = rng.integers(0, 9000, 40) * (rng.random(40) < 0.2)
        scores = [int((weights[t] * lexical_search.saturation(c, m)).sum()) for t, c, m in zip(terms, counts, allowances)]
        best = lexical_search.Best(10)
        tree.search(weights, best)
        wanted = sorted((-s, i) for i, s in enumerate(scores) if s > 0)[:10]
        assert list(zip((-best.scores).tolist(), best.ids.tolist())) == wanted


def test_empty_tables_and_many_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b", "", 0), (2, "a", "", 0)], SCHEMA)
    queries = spark.createDataFrame([(i, "a") for i in range(5)], "item_id long, text string")
    assert lexical_search.best_documents(docs.limit(0), queries).count() == 0
    assert lexical_search.best_documents(docs, queries.limit(0)).count() == 0
    whole = ordered(lexical_search.best_documents(docs, queries).collect())
    monkeypatch.setattr(lexical_search, "TOGETHER", 2)
    assert ordered(lexical_search.best_documents(docs, queries).collect()) == whole
    assert len(whole) == 10
