"""Decontamination, boilerplate lines, personal data, quality and addresses."""

import math
import random
import re
from collections import Counter

from churnwise.llm import decontamination, line_templates, personal_data, quality, url_filter


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def test_hits_match_brute_force_for_items_of_all_lengths(documents, spark):
    chance = random.Random(4)

    def prose(n):
        return " ".join(chance.choice(["the", "a", "dog", "É", "runs", "x9", "so"]) for _ in range(n))

    items = [(i, prose(n)) for i, n in enumerate([30, 14, 13, 12, 5, 2, 0, 40])] + [(50, None), (51, "!?"), (3, "dog")]
    texts = {i: prose(chance.randrange(200)) for i in range(40)}
    texts |= {100: prose(20) + ", " + items[0][1].upper() + "." + prose(3), 101: items[7][1][7:], 102: None, 103: "", 104: "..."}
    windows = {}
    for item, text in items:
        split = words(text)
        size = min(13, len(split))
        for at in range(len(split) - size + 1 if size else 0):
            windows.setdefault(tuple(split[at:at + size]), set()).add(str(item))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination(documents(texts), benchmark).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        split, hit, names = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(split) - size + 1):
                if tuple(split[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    names |= windows[tuple(split[at:at + size])]
        row = found[doc_id]
        assert (row.n_words, row.n_hit, row["items"]) == (len(split), len(hit), sorted(names))
        assert {i for a, b in row.spans for i in range(a, b)} == hit
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(split))


def test_passages_are_cut_and_contaminated_documents_dropped(documents, spark):
    passage = " ".join(f"q{i}" for i in range(20))
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    texts = {1: f"Before, {passage.upper()}! After.", 2: "Nothing here.", 3: None, 4: f"{passage} " + "long " * 500}
    cut = {r.doc_id: r.text for r in decontamination.without_passages(documents(texts), items).collect()}
    assert cut == {1: "Before, After.", 2: "Nothing here.", 3: None, 4: "long " * 500}
    kept = decontamination.without_contaminated(documents(texts), items)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    assert decontamination.without_contaminated(documents(texts), items.limit(0)).count() == 4
    assert decontamination.contamination(documents(texts).limit(0), items).count() == 0


def test_lines_of_recurring_templates_go(documents):
    texts = {i: f"Own words of document number {'abcdefghijkl'[i]} here\nPage {i} of 12 in total\n\nShort" for i in range(12)}
    texts |= {20: None, 21: "", 22: "Page x of many in total\nA line of its own kind"}
    rows = {r.doc_id: r for r in line_templates.without_boilerplate(documents(texts)).collect()}
    assert (rows[3].text, rows[3].n_lines, rows[3].n_dropped) == ("", 4, 3)
    assert rows[22].text == texts[22] and rows[22].n_dropped == 0
    assert (rows[20].n_lines, rows[20].text, rows[21].text) == (0, "", "")
    assert line_templates.without_boilerplate(documents({})).count() == 0


def test_lines_that_two_documents_share_go(documents):
    long = " ".join(f"{a}{b}" for a in "abcdefgh" for b in "klmnopqr")
    texts = {1: f"{long}\nOne of a kind", 2: f"Other words\n  {long.replace(' ', '  ')}\r", 3: f"{long} more\nTwice here\nTwice here"}
    rows = {r.doc_id: r.text for r in line_templates.without_boilerplate(documents(texts)).collect()}
    assert rows == {1: "One of a kind", 2: "Other words", 3: texts[3]}


def test_short_lines_have_templates_too(documents):
    names = "Ann Ben Cem Dora Eli Fay Gus Hal Ida Jon Kim Lea".split()
    texts = {i: f"All rights reserved.\nPage {i}\nPosted by user {name}\n{i}\n{name}" for i, name in enumerate(names)}
    texts |= {20: "Posted by nobody else\n7 8\n* * *", 21: "8 7\n7"}
    rows = {r.doc_id: r.text for r in line_templates.without_boilerplate(documents(texts)).collect()}
    # A number alone is no template: only the same number is the same line.
    assert rows == {i: f"{i}\n{name}" for i, name in enumerate(names)} | {7: "Hal", 20: texts[20], 21: "8 7"}


def test_exact_spans_match_plain_patterns():
    # Invented strings that resemble personal data.
    chance = random.Random(5)
    parts = ["a", "@", ".", "1", "25", "300", "-", " ", "+", "(", ")", "_", "é", "4111111111111111", "b.c", "@d.e"]
    for _ in range(3000):
        text = "".join(chance.choices(parts, k=chance.randrange(25)))
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        addresses = [
            m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))
        ]
        found = personal_data.exact_spans(text)
        assert (found["email"], found["ip"]) == (emails, addresses)


def test_credentials_are_learnt_from_agreeing_labelers(documents):
    # All credentials and numbers here are made up for the test.
    chance = random.Random(6)
    keys = ["".join(chance.choices("0123456789abcdef", k=40)) for _ in range(30)]
    texts = {i: f'so token = "{key}" and' for i, key in enumerate(keys)}
    texts |= {i: f"the internationalization_of_{i} is" for i in range(60, 90)}
    texts |= {50: "internationalization_of_2", 51: None, 52: "", 53: "mail a.b@c.de or 1.2.3.4, +1 (212) 555-0100"}
    rows = {r.doc_id: r for r in personal_data.find_personal_data(documents(texts)).collect()}
    assert rows[3].spans == ["secret:12:52"] and rows[3].exact == []
    assert rows[50].spans == rows[51].spans == rows[52].spans == []
    assert rows[53].exact == ["email:5:13", "ip:17:24", "phone:26:43"] == rows[53].spans
    assert (rows[53].n_email, rows[53].n_ip, rows[53].n_card, rows[53].n_phone) == (1, 1, 0, 1)
    assert personal_data.find_personal_data(documents({})).count() == 0


def test_letters_and_digits_may_change_late_in_a_credential():
    # A made-up key.
    key = "f" * 250 + "1a2b3c"
    late, early = (personal_data.candidates(f"token={k}", [])[0] for k in (key, key[200:]))
    assert (late["votes"], late["traits"]) == (early["votes"], early["traits"])


def test_quality_is_learnt_and_holds_on_other_documents(documents, spark):
    chance = random.Random(7)

    def text(good):
        chosen = ["".join(chance.choices("aeinrst", k=chance.randrange(2, 9))) for _ in range(chance.randrange(20, 200))]
        return " ".join(chosen if good else [w.upper() + chance.choice(["$$$", "!!", "***"]) for w in chosen])

    texts = {i: text(i % 4 > 0) for i in range(1200)} | {5000: None, 5001: ""}
    labels = spark.createDataFrame(
        [(i, int(i % 4 > 0)) for i in range(600)] + [(5000, None)], "doc_id long, label int"
    )
    scores = {r.doc_id: r.score for r in quality.quality_scores(documents(texts), labels).collect()}
    right = sum((scores[i] >= 0.7) == (i % 4 > 0) for i in range(600, 1200))
    assert right >= 590
    assert scores[5000] == scores[5001] and all(0 <= s <= 1 for s in scores.values())
    one_class = quality.quality_scores(documents(texts), labels.where("label = 1"))
    assert {r.score for r in one_class.collect()} == {1.0}
    assert {r.score for r in quality.quality_scores(documents(texts), labels.limit(0)).collect()} == {0.5}
    assert quality.quality_scores(documents({}), labels).count() == 0


def test_isotonic_pools_violators():
    import numpy as np

    assert quality.isotonic(np.array([0.0, 1.0, 0.0, 1.0]), np.ones(4)).tolist() == [0.0, 0.5, 0.5, 1.0]


def test_addresses_are_split_and_judged(spark):
    rules = [url_filter.Rule("allow", "good.org", "/"), url_filter.Rule("block", "good.org", "/bad/")]
    urls = [
        "https://Sub.GOOD.org/bad/1?x=/", "http://good.org/fine#/bad/", "http://notgood.org/bad/", None, "", "no scheme/bad/",
        "http://good.org", "http://cheapcasino.net/en/1", "http://cheap-casino.net/en/2", "http://sun.net/en/3", "a://b://c/d",
    ]
    urls += [f"http://moon.net/en/{i}" for i in range(30)]
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, topics string")
    texts = spark.createDataFrame([("cheap sun " * 50,), (None,)], "text string")
    rows = {r.page_id: r[1:] for r in url_filter.judge_urls(pages, rules, texts).collect()}
    assert rows[0] == ("sub.good.org", "/bad/1", "good.org/bad/", "block")
    assert rows[1] == ("good.org", "/fine", "good.org/", "allow")
    assert rows[2][:3] == ("notgood.org", "/bad/", None)
    assert rows[3] == rows[4] == rows[5] == ("", "", None, "allow")
    assert rows[6][:3] == ("good.org", "", None) and rows[10][:2] == ("b:", "//c/d")
    assert rows[7][3] == rows[8][3] == "block" and rows[9][3] == "allow"


def test_repeated_path_words_and_hosts_without_letters_count(spark):
    urls = ["http://sun.net/win", "http://sun.net/win/win/win/win"]
    urls += [f"http://cheap-casino.net/win/{i}" for i in range(10)] + [f"http://moon.net/en/{i}" for i in range(60)]
    urls += [f"http://moon.net/win/{i}" for i in range(5)]
    texts = spark.createDataFrame([("cheap sun moon net " * 50,)], "text string")

    def verdicts(urls):
        pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
        rows = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, [], texts).collect()}
        return rows[0], rows[1]

    assert verdicts(urls) == ("allow", "block")
    assert verdicts(urls + [f"http://10.0.0.{i}/win/" for i in range(200)]) == ("allow", "allow")


def test_names_written_as_one_are_split():
    known = {(0, 5): -3.0, (5, 11): -4.0, (0, 11): -20.0}
    assert url_filter.best_split("cheapcasino", known, 1e6) == ["cheap", "casino"]
    assert url_filter.best_split("", {}, 1e6) == []


def slow_verdicts(urls, rules):
    """Naive Bayes by counting, for addresses whose host names are single words."""
    def words(url):
        return re.findall(r"[a-z]+", url.partition("://")[2])

    def rule_for(url):
        host, _, path = url.partition("://")[2].partition("/")
        fitting = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and ("/" + path).startswith(r.path)]
        return max(fitting, key=lambda r: len(r.host + r.path)).verdict if fitting else None

    counts, pages = {"allow": Counter(), "block": Counter()}, Counter()
    for url in urls:
        counts[rule_for(url) or "allow"].update(words(url))
        pages[rule_for(url) or "allow"] += 1
    known = set(counts["allow"]) | set(counts["block"])
    size = {c: sum(counts[c].values()) + len(known) + 1 for c in counts}
    found = []
    for url in urls:
        odds = math.log((pages["block"] + 1) / (pages["allow"] + 1)) + sum(
            math.log((counts["block"][w] + 1) / size["block"]) - math.log((counts["allow"][w] + 1) / size["allow"])
            for w in words(url) if w in known
        )
        found.append(rule_for(url) or ("block" if odds > 0 else "allow"))
    return found


def test_rules_teach_the_verdict_on_other_addresses(spark):
    rng = random.Random(7)
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "com", "/shop/"), url_filter.Rule("allow", "com", "/docs/")]
    topics = {"org": ["history", "science", "news"], "com": ["shop", "shop", "deals", "cheap", "history"], "net": ["cheap", "deals", "science", "news"]}
    urls = []
    for _ in range(600):
        end = rng.choice(list(topics))
        first, second = rng.choices(topics[end], k=2)
        urls.append(f"http://{rng.choice(['sun', 'moon', 'sea'])}.{end}/{first}/{second}")
    pages = spark.createDataFrame([*enumerate(urls), (-1, None), (-2, "no address"), (0, urls[0])], "page_id long, url string")
    texts = spark.createDataFrame([("sun moon sea org com net " * 50,)], "text string")
    found = [(r.page_id, r.verdict) for r in url_filter.judge_urls(pages, rules, texts).collect()]
    verdicts = slow_verdicts([*urls, urls[0]], rules)[:-1]
    assert sorted(found) == sorted([*enumerate(verdicts), (-1, "allow"), (-2, "allow"), (0, verdicts[0])])
    assert {"allow", "block"} == {v for v, u in zip(verdicts, urls) if re.search(r"\.com/(cheap|deals|history)/", u)}
    assert url_filter.judge_urls(pages.limit(0), rules, texts).count() == 0


def slow_digit_runs(text, first, between, plus):
    """Leftmost longest runs that start and end in a digit, by reading one character at a time."""
    found, at = [], 0
    while at < len(text):
        start = at + plus
        if (plus and text[at] != "+") or start >= len(text) or text[start] not in "0123456789":
            at += 1
            continue
        end = start + 1
        for i in range(start + 1, len(text)):
            if text[i] in "0123456789":
                if first or i > start + 1:
                    end = i + 1
            elif text[i] not in between or (first and text[i - 1] in between):
                break
        if end > start + 1:
            found.append((at, end))
        at = end
    return found


def test_cards_and_phones_match_reading_by_character():
    # made-up digits, most of which are no numbers at all
    rng = random.Random(12)
    for _ in range(4000):
        text = "".join(rng.choices("0123456789 -+().x", [9] * 10 + [6, 4, 3, 1, 1, 1, 1], k=rng.randrange(60)))
        found = personal_data.exact_spans(text)
        digits = {span: re.sub("[^0-9]", "", text[slice(*span)]) for span in
                  slow_digit_runs(text, True, " -", 0) + slow_digit_runs(text, False, " ().-", 1)}
        cards = [s for s in slow_digit_runs(text, True, " -", 0) if 16 <= len(digits[s]) <= 19 and sum(
            int(d) if i % 2 == 0 else (2 * int(d)) // 10 + (2 * int(d)) % 10 for i, d in enumerate(digits[s][::-1])) % 10 == 0]
        assert found["card"] == cards, text
        assert found["phone"] == [s for s in slow_digit_runs(text, False, " ().-", 1) if 8 <= len(digits[s]) <= 15], text


def test_known_prefixes_tell_keys_from_identifiers_of_the_same_shape(documents):
    # made-up keys, half of them announced, and identifiers of the same letters
    rng = random.Random(9)
    letters = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz23456789"
    texts = {}
    for i in range(600):
        mixed = "".join(rng.choices(letters, k=23)) + "7"
        if i % 3 == 0:
            mixed = rng.choice(["ghp_", "glpat-", "xoxb-", "AKIA", "AIza"]) + mixed
        texts[i] = ("my key: " if i % 6 == 0 else "see page ") + mixed + " for more"
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(texts)).collect() if r.spans}
    assert set(found) == set(range(0, 600, 3))
    assert all(spans == [f"secret:{texts[i].index(': ') + 2 if i % 6 == 0 else 9}:{len(texts[i]) - 9}"] for i, spans in found.items())
