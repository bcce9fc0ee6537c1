"""Exact copies, near copies and repeated passages, against brute force."""

import hashlib
import random
from collections import Counter

import xxhash

from churnwise.llm import exact_dedup, repeated_passages, simhash
from churnwise.llm.components import connected_components
from churnwise.llm.suffix_sort import Aligned, repeated_windows

ODD = [
    (1, "Same text"), (2, "sAME TEXT"), (3, None), (4, ""), (5, "É"), (6, "é"), (2, "sAME TEXT"),
    (7, "x" * 50_000), (8, "X" * 50_000), (None, "only here"), (None, "Same text"),
]


def ascii_lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_exact_groups_match_brute_force_on_odd_rows(documents):
    found = {(r.doc_id, r.text_sha256): r for r in exact_dedup.exact_groups(documents(ODD)).collect()}
    assert len(found) == len(set((i, ascii_lower(t)) for i, t in ODD))
    for doc_id, text in ODD:
        same = [i for i, other in ODD if ascii_lower(other) == ascii_lower(text)]
        row = found[doc_id, hashlib.sha256(ascii_lower(text).encode()).hexdigest()]
        keep = max((i for i in same if i is not None), default=None)
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(same), doc_id == keep)


def test_a_kept_text_stays_once_with_all_its_columns(documents):
    kept = exact_dedup.without_copies(documents(ODD))
    assert kept.columns == documents(ODD).columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 4, 5, 6, 8]
    assert exact_dedup.without_copies(documents(ODD).limit(0)).count() == 0


def test_overfull_buckets_split_and_the_directory_doubles():
    deepest = 1 << exact_dedup.DEEPEST
    assert exact_dedup.bucket_directory({0: 5, deepest - 1: 5}, 10) == [0]
    assert exact_dedup.bucket_directory({0: 5, deepest - 1: 6}, 10) == [0, 1]
    # The first half is full, its first quarter too; the second half stays one bucket.
    assert exact_dedup.bucket_directory({0: 8, deepest // 4: 8, deepest - 1: 3}, 10) == [0, 1, 2, 2]


def test_small_buckets_change_nothing(documents):
    texts = {i: f"text {i % 40}" for i in range(200)}
    rows = [sorted(map(tuple, exact_dedup.exact_groups(documents(texts), n).collect())) for n in (3, 1000)]
    assert rows[0] == rows[1]


def slow_fingerprint(text, size=3):
    words = ascii_lower(text).split()
    shingles = [" ".join(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    codes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(c >> bit & 1 for c in codes) > len(codes))


def test_fingerprints_match_their_definition():
    for text in ("", None, " \t\n", "one", "One two", "a b c d e f a b c", "è" * 9, "w " * 70_000):
        assert simhash.fingerprint(text, 3) & (1 << 64) - 1 == slow_fingerprint(text)


def test_links_connect_exactly_the_codes_within_two_bits(spark):
    chance = random.Random(1)
    codes = {chance.getrandbits(63) for _ in range(30)}
    for code in list(codes):
        for _ in range(6):
            code ^= 1 << chance.randrange(63)
            code ^= chance.choice([0, 1 << chance.randrange(63)])
            codes.add(code)
    root = {c: c for c in codes}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    for a in codes:
        for b in codes:
            if (a ^ b).bit_count() <= 2 and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    table = spark.createDataFrame([(c,) for c in codes], "code long")
    found = dict(map(tuple, connected_components(simhash.fingerprint_links(table, 2)).collect()))
    assert {c: found.get(c, c) for c in codes} == {c: find(c) for c in codes}


def test_only_codes_that_share_segments_are_compared(spark):
    chance = random.Random(4)
    apart = [chance.getrandbits(63) for _ in range(300)]
    for max_bits in (0, 2, 4):
        near = {code ^ sum(1 << bit for bit in chance.sample(range(63), max_bits)) for code in apart[:100]}
        codes = {*apart, *near}
        table = spark.createDataFrame([(c,) for c in codes], "code long")
        found = {row.code for row in simhash.close_codes(table, max_bits).collect()}
        linked = near | {*apart[:100]} if max_bits else set()
        assert linked <= found and len(found - linked) < 5


def test_one_document_of_each_near_group_stays(documents):
    words = [f"w{i}" for i in range(2000)]
    texts = [(3, " ".join(words)), (1, " ".join(words + ["more"])), (2, None), (5, ""), (9, "quite different"), (9, "quite different")]
    groups = {r.doc_id: r.component_id for r in simhash.simhash_groups(documents(texts), 3, 4).collect()}
    assert groups == {3: 1, 1: 1, 2: 2, 5: 2, 9: 9}
    kept = simhash.without_near_copies(documents(texts), 3, 4)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 9]
    assert simhash.simhash_groups(documents(texts).limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "u long, v long")
    found = dict(map(tuple, connected_components(edges).collect()))
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def brute_repeats(texts, window):
    starts = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    kept = []
    for text in texts:
        covered = set()
        for i in range(len(text) - window + 1):
            if starts[text[i:i + window]] > 1:
                covered.update(range(i, i + window))
        kept.append((len(covered), bytes(b for i, b in enumerate(text) if i not in covered)))
    return kept


def test_repeated_bytes_go_and_all_others_stay(documents):
    chance = random.Random(2)

    def noise(size):
        return "".join(chance.choice("abcdefgh é") for _ in range(size))

    shared, other = noise(400), noise(150)
    texts = [
        noise(300) + shared + noise(250), shared[100:] + noise(90), noise(50) + shared[:199], other + noise(300) + other,
        "ab" * 300, noise(700), None, "", noise(300) + shared[:230] + noise(200) + shared[150:], noise(120),
    ]
    texts += [texts[0], "x" * 199, "y" * 200, "z" * 201]
    expected = brute_repeats([(t or "").encode() for t in texts], repeated_passages.WINDOW)
    for largest_group in (repeated_passages.LARGEST_GROUP, 1):  # both ways to look at groups
        rows = repeated_passages.without_repeats(documents(list(enumerate(texts))), largest_group).collect()
        assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in rows} == dict(enumerate(expected))
    assert repeated_passages.without_repeats(documents({})).count() == 0


def test_sorted_suffixes_find_every_repeated_window():
    chance = random.Random(3)
    window, anchor = 8, "xyz"
    for _ in range(300):
        texts = {
            ("".join(chance.choices("ab", k=left)) + anchor + "".join(chance.choices("ab", k=chance.randrange(8))), left)
            for left in chance.choices(range(6), k=7)
        }
        texts = [Aligned(text.encode(), at) for text, at in texts]
        for text, spans in zip(texts, repeated_windows(texts, window)):
            expected = set()
            for start in range(text.anchor + 1):
                piece, before = text.text[start:start + window], text.anchor - start
                twins = [o for o in texts if o is not text and o.anchor >= before]
                if len(piece) == window and any(o.text[o.anchor - before:][:window] == piece for o in twins):
                    expected.update(range(start, start + window))
            assert {i for a, b in spans for i in range(a, b)} == expected
