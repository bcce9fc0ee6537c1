"""Repeated windows among aligned texts, by sorting suffixes that hashes compare.

The texts of a group all contain the same anchor.  Two texts agree on a stretch
around it; its reach to the right and to the left is found by binary search over
prefix hashes.  So a comparison of two suffixes takes a logarithmic number of
steps, and merge sort orders them all.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import cmp_to_key
from typing import NamedTuple

from churnwise.llm.rolling import BASE, MODULUS, Prefixes


class Aligned(NamedTuple):
    """A text and where the shared anchor starts in it."""

    text: bytes
    anchor: int


class SuffixSorter:
    """Sorts the texts' suffixes (from the anchor on) and their reversed prefixes."""

    def __init__(self, texts: list[Aligned]):
        self.texts = texts
        self.sums = [Prefixes(text.text).sums.tolist() for text in texts]
        longest = max(len(text.text) for text in texts)
        self.powers = [1]
        for _ in range(longest):
            self.powers.append(self.powers[-1] * BASE % MODULUS)

    def _agree(self, a: int, b: int, start_a: int, start_b: int, length: int) -> bool:
        """Whether the hashes of two stretches are equal; the earlier one's is
        multiplied up to the later one's place."""
        one = self.sums[a][start_a + length] - self.sums[a][start_a]
        two = self.sums[b][start_b + length] - self.sums[b][start_b]
        if start_a < start_b:
            one *= self.powers[start_b - start_a]
        else:
            two *= self.powers[start_a - start_b]
        return (one - two) % MODULUS == 0

    def reach(self, a: int, b: int, forward: bool) -> int:
        """How many bytes two texts have in common from the anchor on, or before it.
        Bytes confirm what the hashes say."""
        (text_a, at_a), (text_b, at_b) = self.texts[a], self.texts[b]
        low, high = 0, min(len(text_a) - at_a, len(text_b) - at_b) if forward else min(at_a, at_b)
        while low < high:
            length = (low + high + 1) // 2
            back = 0 if forward else length
            if self._agree(a, b, at_a - back, at_b - back, length):
                low = length
            else:
                high = length - 1
        back = 0 if forward else low
        one, two = text_a[at_a - back:at_a - back + low], text_b[at_b - back:at_b - back + low]
        if one != two:  # a collision: count byte by byte
            pairs = zip(one, two) if forward else zip(reversed(one), reversed(two))
            low = next(n for n, (x, y) in enumerate(pairs) if x != y)
        return low

    def order(self, forward: bool) -> list[int]:
        """The texts in order of what follows the anchor's start, or of what comes before
        it, read backwards."""

        def compare(a: int, b: int) -> int:
            common = self.reach(a, b, forward)
            codes = []
            for text, at in (self.texts[a], self.texts[b]):
                place = at + common if forward else at - 1 - common
                codes.append(text[place] if 0 <= place < len(text) else -1)
            return codes[0] - codes[1]

        return sorted(range(len(self.texts)), key=cmp_to_key(compare))


def repeated_windows(texts: list[Aligned], window: int) -> list[list[tuple[int, int]]]:
    """For each text, the stretches covered by windows around the anchor that also
    occur, in the same place relative to the anchor, in another of the texts.

    A window that starts ``l`` bytes before the anchor is repeated if another text
    agrees with at least ``l`` bytes before it and with ``window - l`` bytes from it
    on.  Texts that agree on more than ``l`` bytes before the anchor are neighbours
    in the order of reversed prefixes.  These classes are joined from large ``l`` to
    small, the smaller into the larger, and each text's furthest reach to the right
    within its class is that to a neighbour in the order of suffixes.
    """
    sorter = SuffixSorter(texts)
    count = len(texts)
    suffix_order, prefix_order = sorter.order(True), sorter.order(False)
    rank = [0] * count
    for place, text in enumerate(suffix_order):
        rank[text] = place
    reach, since = [0] * count, [text.anchor for text in texts]
    found: list[list[tuple[int, int]]] = [[] for _ in texts]

    def settle(text: int, level: int) -> None:
        """Notes the repeated windows that start over ``level`` bytes before the anchor."""
        low, high = max(level + 1, window - reach[text]), since[text]
        if reach[text] and low <= high:
            anchor = texts[text].anchor
            found[text].append((anchor - high, anchor - low + window))
        since[text] = min(since[text], level)

    members = {text: [rank[text]] for text in range(count)}  # by class, in suffix order
    belongs = list(range(count))
    joints = sorted(
        ((sorter.reach(a, b, False), a, b) for a, b in zip(prefix_order, prefix_order[1:])), reverse=True
    )
    for level, a, b in joints:
        large, small = belongs[a], belongs[b]
        if len(members[large]) < len(members[small]):
            large, small = small, large
        ranks = members[large]
        for place in members.pop(small):
            text, at = suffix_order[place], bisect_left(ranks, place)
            for near in ranks[max(at - 1, 0):at + 1]:
                other = suffix_order[near]
                common = sorter.reach(text, other, True)
                for one in (text, other):
                    if common > reach[one]:
                        settle(one, level)
                        reach[one] = common
            ranks.insert(at, place)
            belongs[text] = large
    for text in range(count):
        settle(text, -1)
    return found
