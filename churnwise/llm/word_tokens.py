"""Token ids of whole texts from a tokenizer that never joins words.

For tokenizers that drop white space, a text's ids are those of its words in a row.
Each distinct word is tokenized once per task, and texts are put together from the
remembered ids.
"""

from __future__ import annotations

import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Distinct words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Longer words are not remembered.
LONGEST_WORD = 100
#: Words tokenized in one go.
TOGETHER = 1_000
#: The mark with which the vocabulary ends its words, and the start of its special tokens.
WORD_END, SPECIAL = "</w>", "<|"


class WordTokenizer:
    """Gives the ids of a tokenizer file, as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for piece, i in vocabulary.items() if piece.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn_letters(self, words: list[str]) -> None:
        """Learns words of letters only, which are one word to the tokenizer too."""
        for start in range(0, len(words), TOGETHER):
            some = words[start:start + TOGETHER]
            ids = self._ids(" ".join(some))
            ends = 4 * (np.flatnonzero(self.ends[ids]) + 1)
            if len(ends) == len(some):
                together = ids.tobytes()
                for word, first, end in zip(some, [0, *ends[:-1].tolist()], ends.tolist()):
                    self.known[word] = together[first:end]
            else:  # some letter is written as more than one word
                self.known.update((word, self._ids(word).tobytes()) for word in some)

    def _learn(self, words: list[str]) -> None:
        """Remembers new words.  Case does not count in plain words, and signs behind a letter
        or digit are a word of their own."""
        known, cores, tails = self.known, [], []
        for word in words:
            core = word
            if SPECIAL not in word:
                if word.isascii():
                    word = word.lower()
                core = word.rstrip(string.punctuation)
                if not core or not core[-1].isalnum():
                    core = word
            cores.append(core)
            tails.append(word[len(core):])
        new = {part for part in cores if part not in known}.union(tail for tail in set(tails) if tail not in known)
        letters = [part for part in new if part.isalpha()]
        self._learn_letters(letters)
        known.update((part, self._ids(part).tobytes()) for part in new.difference(letters))
        for word, core, tail in zip(words, cores, tails):
            known[word] = known[core] + known[tail]

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of every text, as one binary value; none for NULL."""
        lines = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        words = pc.split_pattern(lines, " ")
        distinct = words.values.dictionary_encode()
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        spelled = distinct.dictionary.to_pylist()
        new = [word for word in spelled if word not in self.known]
        self._learn(new)
        ids = pa.array([self.known[word] for word in spelled], pa.large_binary())
        for word in new:
            if len(word) > LONGEST_WORD:
                del self.known[word]
        # The words' ids lie side by side, so a text's are one stretch of them.
        in_order = ids.take(distinct.indices)
        _, offsets, data = in_order.buffers()
        edges = np.frombuffer(offsets, np.int64)[words.offsets.to_numpy()]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(edges), data])


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, read once per Python worker."""
    return WordTokenizer(path)
