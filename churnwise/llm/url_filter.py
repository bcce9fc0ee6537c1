"""Judging web addresses by rules and, where none fits, by the words in them.

Host names are often several words written as one.  The most likely split under
a unigram model recovers them, and a multinomial naive Bayes model scores the
words of host and path.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tables import UPPER, stored

#: Words of sites that do not belong in training text: gambling, medicine sellers,
#: adult content, spam and advertising.  Pages of hosts with one of them are examples to block.
UNWANTED_WORDS = (
    "ads", "adult", "bets", "bingo", "casino", "escort", "gambling", "jackpot", "pills", "poker", "porn",
    "slots", "spam", "viagra", "xxx",
)
#: No part of a host name is longer.
LONGEST_WORD = 63
#: Occurrences by which each unwanted word counts as known in the unigram model.
ASSUMED_COUNT = 50


class Rule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path (up to ``?`` or ``#``).
    Both are empty for NULL and for an address without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 1)
    return F.translate(host, UPPER, UPPER.lower()), F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 2)


def judged_by(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct ``(rule, verdict)``, or NULL."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        judged = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fitting = F.when(fits, judged).otherwise(fitting)
    return fitting


def _letters(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))


def _topics(path: Column) -> Column:
    """The words of a path as one text, each as often as it occurs."""
    return F.array_join(_letters(path), " ")


def _topic_words() -> Column:
    return F.filter(F.split("topics", " "), lambda word: word != "")


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in the column ``text``, markup left out."""
    plain = F.regexp_replace("text", "<[^<>]*+>", " ")
    seen = texts.select(F.explode(_letters(plain)).alias("word"))
    seen = seen.where(F.length("word") <= LONGEST_WORD).groupBy("word").count()
    assumed = texts.sparkSession.createDataFrame(
        [(word, ASSUMED_COUNT) for word in UNWANTED_WORDS], "word string, count long"
    )
    return seen.union(assumed).groupBy("word").agg(F.sum("count").alias("count"))


def best_split(name: str, known: dict[tuple[int, int], float], total: float) -> list[str]:
    """The most likely split of ``name`` (Viterbi).  ``known`` has the log probability
    of the known words in it by start and end; others are unlikelier with every letter."""
    best, via = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = (
            (best[start] + known.get((start, end), -math.log(total) - 2.3 * (end - start)), start)
            for start in range(max(0, end - LONGEST_WORD), end)
        )
        score, start = max(options)
        best.append(score)
        via.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[via[end]:end])
        end = via[end]
    return words[::-1]


def segmented(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``name`` and its ``words`` for the distinct values of ``names(name)``.

    Every stretch of up to ``LONGEST_WORD`` letters of a name is looked up in
    ``counts`` by a join, so the vocabulary may be of any size.
    """
    total = float(counts.agg(F.sum("count")).first()[0])
    distinct = names.distinct()
    stretches = (
        distinct.select("name", F.explode(F.sequence(F.lit(1), F.greatest(F.length("name"), F.lit(1)))).alias("start"))
        .select("name", "start", F.explode(F.sequence(F.lit(1), F.lit(LONGEST_WORD))).alias("length"))
        .where(F.col("start") + F.col("length") <= F.length("name") + 1)
        .withColumn("word", F.col("name").substr(F.col("start"), F.col("length")))
    )
    known = stretches.join(counts, "word").groupBy("name").agg(
        F.collect_list(F.struct("start", "length", "count")).alias("known")
    )

    @F.pandas_udf("array<string>")
    def split(name: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([
            best_split(n, {
                (w["start"] - 1, w["start"] - 1 + w["length"]): math.log(w["count"] / total)
                for w in (found if found is not None else ())
            }, total)
            for n, found in zip(name, known)
        ], dtype=object)

    return distinct.join(known, "name", "left").select("name", split("name", "known").alias("words"))


def judge_urls(pages: DataFrame, rules: list[Rule], texts: DataFrame) -> DataFrame:
    """One row per row of ``pages(page_id, url)``: ``page_id, host, path, rule,
    verdict``.

    The longest fitting rule decides.  Where none fits, naive Bayes does.  Its examples to block are
    the pages that a rule blocks and those of hosts with one of ``UNWANTED_WORDS``.  All others are
    examples to allow: those that a rule allows, and the rest, of which most are worth keeping.
    The words in ``texts(text)`` say how host names are split.

    A NULL or malformed address has an empty host and path and is allowed unless a
    rule says otherwise.  Repeated rows give repeated results.  Other columns are
    ignored.
    """
    host, path = split_url(F.col("url"))
    places = stored(pages.select("page_id", host.alias("host"), path.alias("path")), "places")
    by_rule = judged_by(rules, F.col("host"), F.col("path"))
    parts = (
        places.groupBy("host", "path").count()
        .select("host", _topics(F.col("path")).alias("topics"), by_rule["verdict"].alias("known"), "count")
        .groupBy("host", "topics", "known").agg(F.sum("count").alias("pages"))
    )
    parts = stored(parts, "addresses")
    names = parts.select("host").distinct().select("host", F.posexplode(_letters(F.col("host"))).alias("nth", "name"))
    split = segmented(names.select("name"), stored(word_counts(texts), "words"))
    hosts = stored(
        names.join(split, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words")), "hosts"
    )
    unwanted = F.coalesce(F.arrays_overlap("words", F.array(*map(F.lit, UNWANTED_WORDS))), F.lit(False))
    known = F.coalesce("known", F.when(unwanted, "block").otherwise("allow"))
    # Hosts without letters, such as IP addresses, have no words but are examples too.
    examples = parts.where("host != ''").join(hosts, "host", "left").select(
        F.concat(F.coalesce("words", F.array().cast("array<string>")), _topic_words()).alias("words"),
        "pages", (known == "block").cast("int").alias("bad"),
    )
    totals = examples.agg(F.sum("pages"), F.sum(F.col("pages") * F.col("bad"))).first()
    n_pages, n_bad = totals[0] or 0, totals[1] or 0
    by_word = examples.select(F.explode("words").alias("word"), "pages", "bad").groupBy("word").agg(
        F.sum(F.col("pages") * F.col("bad")).alias("bad"),
        F.sum(F.col("pages") * (1 - F.col("bad"))).alias("good"),
    )
    by_word = stored(by_word, "word-classes")
    sums = by_word.agg(F.sum("bad"), F.sum("good"), F.count("*")).first()
    bad_words, good_words = (sums[0] or 0) + sums[2] + 1, (sums[1] or 0) + sums[2] + 1
    odds = by_word.select(
        "word", (F.log((F.col("bad") + 1) / bad_words) - F.log((F.col("good") + 1) / good_words)).alias("odds")
    )

    def scored(keys: DataFrame, key: str) -> DataFrame:
        return keys.select(key, F.explode("words").alias("word")).join(odds, "word").groupBy(key).agg(
            F.sum("odds").alias(f"{key} odds")
        )

    # Written, so that their size is known and small ones are broadcast.
    by_host = stored(scored(hosts, "host"), "host-odds")
    topics = parts.select("topics").distinct().select("topics", _topic_words().alias("words"))
    by_topics = stored(scored(topics, "topics"), "topic-odds")
    prior = math.log((n_bad + 1) / (n_pages - n_bad + 1))
    judged = places.withColumn("topics", _topics(F.col("path"))).join(by_host, "host", "left").join(by_topics, "topics", "left")
    total = prior + F.coalesce("host odds", F.lit(0.0)) + F.coalesce("topics odds", F.lit(0.0))
    judged = judged.select("page_id", "host", "path", by_rule.alias("by_rule"), total.alias("total"))
    bad = (F.col("total") > 0) & (F.concat("host", "path") != "")
    return judged.select(
        "page_id", "host", "path", F.col("by_rule.rule").alias("rule"),
        F.coalesce("by_rule.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
    )
