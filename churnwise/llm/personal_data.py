"""Personal data and credentials in documents.

Emails, IP addresses, card numbers and international phone numbers follow exact
rules (``exact_spans``).  Credentials and local phone numbers have no exact rule.
Their candidates are judged by weak labelers whose reliabilities are estimated
from how they agree over the whole corpus, and a classifier trained on the
outcome decides.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tables import small_batches, stored

KINDS = ["email", "ip", "card", "phone"]

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Candidate spans of the kinds that have no exact rule.
SECRET = re.compile(r"[A-Za-z0-9_]{16,}+|(?<![A-Za-z0-9_-])(?:glpat|xox[a-z])-[A-Za-z0-9_-]{10,}+")
LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{2,4}[)]?[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])")
#: Strings that well-known services put in front of their keys.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "glpat-", "sk_live_", "xoxb-", "xoxp-")
#: How area codes begin: a trunk zero, or a North American code with its exchange.
AREA_CODE = re.compile(r"\(?0[1-9]|\(?[2-9][0-8][0-9]\)?[ .-][2-9][0-9]{2}[ .-]")
#: Words that announce a credential or a phone number.
SECRET_CUES = re.compile(r"(?i)(?:key|token|secret|password|passwd|pwd|bearer|credential)[\s:=\"']{0,6}$")
PHONE_CUES = re.compile(r"(?i)\b(?:phone|tel|telephone|mobile|cell|call|fax|contact)\b[^0-9\n]{0,12}$")
CONTEXT_CHARS = 30

NO, YES, ABSTAIN = 0, 1, 2
LABELERS = 3
#: How often each labeler is assumed to say YES to false and to true spans before any is seen.
#: Most keys have no known prefix, but hardly anything else has one.
ASSUMED_RATES = {"secret": ((0.2, 0.02, 0.2), (0.8, 0.4, 0.8)), "local_phone": ((0.2, 0.2, 0.2), (0.8, 0.8, 0.8))}
#: What the classifier sees of a span, one bit each.
TRAITS = 7
CANDIDATE = pa.struct([
    ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("votes", pa.int32()), ("traits", pa.int32()),
])


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Runs from one @ to the next, so no text is scanned twice."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def exact_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of each of ``KINDS`` in code points: leftmost, not overlapping within a
    kind.  Addresses with parts over 255, card numbers that are not 16 to 19
    digits or fail Luhn, and phones without 8 to 15 digits are dropped."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    found["email"] = list(_emails(text))
    for match in IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found["ip"].append(match.span())
    for match in CARD.finditer(text):
        digits = _digits(match[0]) if match.end() - match.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found["card"].append(match.span())
    if "+" in text:
        found["phone"] = [m.span() for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _label_secret(span: str, before: str) -> tuple[list[int], int]:
    """Votes of the shape, gazetteer and context labelers, and the span's traits."""
    hexadecimal = re.fullmatch("[0-9a-f]+|[0-9A-F]+", span) is not None
    capitals = re.fullmatch("[0-9A-Z]+", span) is not None
    changes = sum(1 for _ in islice(re.finditer("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])", span), 3))
    prefixed, announced = span.startswith(KEY_PREFIXES), SECRET_CUES.search(before) is not None
    plain_key = (hexadecimal or capitals) and changes >= 3  # often stands without an announcement
    votes = [
        YES if changes >= 3 else ABSTAIN if prefixed else NO,
        YES if prefixed else NO,
        YES if announced else ABSTAIN if plain_key or prefixed else NO,
    ]
    return votes, hexadecimal | capitals << 1 | changes << 2 | (len(span) >= 32) << 4 | prefixed << 5 | announced << 6


def _label_phone(span: str, before: str) -> tuple[list[int], int]:
    grouped = re.fullmatch(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}", span) is not None
    area, announced = AREA_CODE.match(span) is not None, PHONE_CUES.search(before) is not None
    votes = [YES if grouped else NO, YES if area else ABSTAIN, YES if announced else NO]
    shape = grouped | span.startswith("(") << 1 | min(len(_digits(span)) - 7, 3) << 2 | ("." in span) << 4
    return votes, shape | area << 5 | announced << 6


def candidates(text: str, taken: list[tuple[int, int]]) -> list[dict]:
    """Spans that may be credentials or local phone numbers, outside those ``taken``,
    each with its labelers' votes (base 3) and traits (bits)."""
    found, taken = [], sorted(taken)
    reach = list(accumulate((end for _, end in taken), max))
    for kind, pattern, label in (("secret", SECRET, _label_secret), ("local_phone", LOCAL_PHONE, _label_phone)):
        for match in pattern.finditer(text):
            start, end = match.span()
            if kind == "secret" and not (re.search("[0-9]", match[0]) and re.search("[A-Za-z]", match[0])):
                continue
            before = bisect_left(taken, (end,))  # spans that start earlier than this one ends
            if before and reach[before - 1] > start:
                continue
            votes, traits = label(match[0], text[max(0, start - CONTEXT_CHARS):start])
            code = sum(vote * 3**i for i, vote in enumerate(votes))
            found.append({"kind": kind, "start": start, "end": end, "votes": code, "traits": int(traits)})
    return found


def scan(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the exact spans as ``kind:start:end`` in
    order, their number by kind, and the candidates."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            exact, counts, maybe = [], [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                spans = exact_spans(text)
                exact.append([f"{kind}:{a}:{b}" for kind in KINDS for a, b in spans[kind]])
                counts.append([len(spans[kind]) for kind in KINDS])
                maybe.append(candidates(text, [span for kind in KINDS for span in spans[kind]]))
            columns = [batch["doc_id"], pa.array(exact, pa.list_(pa.string()))]
            columns += [pa.array(n, pa.int64()) for n in zip(*counts)]
            columns.append(pa.array(maybe, pa.list_(CANDIDATE)))
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", "exact", *(f"n_{kind}" for kind in KINDS), "candidates"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        read,
        f"doc_id {kind}, exact array<string>, n_email long, n_ip long, n_card long, n_phone long, "
        "candidates array<struct<kind:string,start:int,end:int,votes:int,traits:int>>",
    )


def vote_posteriors(votes: np.ndarray, weights: np.ndarray, assumed: tuple, rounds: int = 100) -> np.ndarray:
    """Probability that each vote pattern marks a true span.

    Expectation-maximisation over patterns (rows of ``votes``) that occur
    ``weights`` times.  Every labeler has a rate of YES on true and on false spans;
    they start as ``assumed``, and pseudo-counts keep them so where the corpus
    says little.  Abstentions carry no evidence.
    """
    said, yes = votes != ABSTAIN, votes == YES
    rates, prior = np.array(assumed), 0.5
    for _ in range(rounds):
        log = np.stack([
            (np.where(yes, np.log(rate), np.log(1 - rate)) * said).sum(axis=1) for rate in rates
        ])
        log += np.log([[1 - prior], [prior]])
        true = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
        mass = np.stack([1 - true, true]) * weights
        rates = (mass @ (yes & said) + 10 * np.array(assumed)) / (mass @ said + 10)
        prior = (mass[1].sum() + 5) / (weights.sum() + 10)
    return true


def _trait_features(traits: np.ndarray) -> np.ndarray:
    bits = (traits[:, None] >> np.arange(TRAITS)) & 1
    return np.column_stack([np.ones(len(traits)), bits])


def train_classifier(traits: np.ndarray, truth: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logistic regression from a span's traits to its probable truth (Newton steps
    with a small ridge)."""
    x, beta = _trait_features(traits), np.zeros(TRAITS + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weights * (truth - p)) - beta
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + np.eye(TRAITS + 1)
        beta = beta + np.linalg.solve(curve, slope)
    return beta


def accepted_traits(scanned: DataFrame) -> dict[str, list[int]]:
    """By kind, the traits of candidates that the trained classifier accepts.

    The corpus enters as counts of (kind, votes, traits), of which there are at
    most 2 * 27 * 128.
    """
    patterns = (
        scanned.select(F.inline("candidates")).groupBy("kind", "votes", "traits").count().toPandas()
    )
    accepted = {}
    for kind, rows in patterns.groupby("kind"):
        votes = (rows["votes"].to_numpy()[:, None] // 3 ** np.arange(LABELERS)) % 3
        weights, traits = rows["count"].to_numpy(float), rows["traits"].to_numpy()
        beta = train_classifier(traits, vote_posteriors(votes, weights, ASSUMED_RATES[kind]), weights)
        known = np.unique(traits)
        accepted[kind] = known[_trait_features(known) @ beta > 0].tolist()
    return accepted


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, n_email, n_ip, n_card,
    n_phone, exact, spans``.

    ``exact`` lists the spans found by exact rules as ``kind:start:end`` (code
    points, end exclusive), by kind, then start; the numbers count these.
    ``spans`` adds those of kinds ``secret`` and ``local_phone`` that the trained
    classifier accepts.  NULL and empty texts have none.  Repeated rows give
    repeated results.  Other columns are ignored.
    """
    scanned = stored(scan(docs), "candidates")
    added = F.array().cast("array<string>")
    for kind, traits in sorted(accepted_traits(scanned).items(), reverse=True):
        if traits:
            wanted = F.filter(
                "candidates", lambda c: (c["kind"] == kind) & c["traits"].isin(traits)
            )
            added = F.concat(
                added,
                F.transform(wanted, lambda c: F.concat_ws(":", c["kind"], c["start"], c["end"])),
            )
    return scanned.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "exact", F.concat("exact", added).alias("spans")
    )
