"""Packed sequences: nothing lost, no gaps, and the mixture of sources."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnwise.llm import packing
from churnwise.llm.word_tokens import WordTokenizer

ODD = [
    None, "", " ", "word " * 9000, "It's DON'T foo). bar,,, 's a\tb\x1cc\r\n12.5", "<|endoftext|> x<|ENDOFTEXT|>.",
    "İstanbul ΣΑΣ ß ﬁ ½ Ⅷ ٣٤ é", "x" * 5000,
]


@pytest.fixture(scope="module")
def tokenizer_file(tokenizers):
    return os.path.join(tokenizers, "word_bpe_49k.json")


def by_hand(path, texts):
    return [e.ids + [2] for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, queue string, ids int")


def test_remembered_words_give_the_tokenizers_own_ids(tokenizer_file):
    import pyarrow as pa

    found = WordTokenizer(tokenizer_file).encode(pa.array(ODD + ODD)).to_pylist()
    assert [np.frombuffer(f, "<u4").tolist() + [2] for f in found] == by_hand(tokenizer_file, ODD + ODD)


def test_every_token_lies_in_one_piece_and_sequences_have_no_gaps(spark, tokenizer_file):
    rng = random.Random(1)
    texts = ODD + ["one two three " * rng.randrange(300) for _ in range(200)]
    rows = [(i, text, rng.choice(["a", "a", "b", None]), "", 0) for i, text in enumerate(texts)]
    pieces = packing.pack(documents(spark, rows).repartition(5), tokenizer_file, length=512, slice_tokens=32).collect()
    texts_found, sequences = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        texts_found[p.doc_id][p.start] = ids
        sequences[p.sequence_id][p.offset] = p.length
    for i, ids in enumerate(by_hand(tokenizer_file, texts)):
        found = sum((part for _, part in sorted(texts_found[i].items())), [])
        assert found == ids and sum(map(len, texts_found[i].values())) == len(ids)
    assert sorted(sequences) == list(range(len(sequences)))
    for number, parts in sequences.items():
        at = 0
        for offset, size in sorted(parts.items()):
            assert offset == at
            at += size
        assert at == 512 or number == len(sequences) - 1


@pytest.mark.parametrize("preference", [{}, {"rare": 5}])
def test_each_sequence_has_the_wanted_shares(spark, tokenizer_file, preference):
    sizes = {"hot": 600, "mid": 250, "rare": 50}
    rows = [(i, "one two three four " * 20, source, "", 0) for source, n in sizes.items() for i in range(n)]
    docs = documents(spark, [(i, *row[1:]) for i, row in enumerate(rows)])
    source = {i: row[2] for i, row in enumerate(rows)}
    mix = defaultdict(Counter)
    for p in packing.pack(docs.repartition(7), tokenizer_file, 1024, 16, preference=preference).collect():
        mix[p.sequence_id][source[p.doc_id]] += p.length
    weights = {s: n * preference.get(s, 1) for s, n in sizes.items()}
    full = range(int(len(mix) * 0.2)) if preference else range(len(mix) - 1)
    for number in full:
        for name, weight in weights.items():
            assert abs(mix[number][name] - 1024 * weight / sum(weights.values())) <= 3 * 16, (number, mix[number])


def test_an_empty_table_and_repeated_rows(spark, tokenizer_file):
    docs = documents(spark, [(7, "a b", "s", "", 0)] * 3)
    assert packing.pack(docs.limit(0), tokenizer_file).count() == 0
    rows = packing.pack(docs, tokenizer_file).collect()
    assert sorted((r.doc_id, r.start, r.length, r.offset) for r in rows) == [(7, 0, 3, 0), (7, 0, 3, 3), (7, 0, 3, 6)]
