"""Encoding and decoding with a SentencePiece model's pieces and scores."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from churnwise.llm.tables import small_batches

SPACE = "▁"
#: What an unknown character costs below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Distinct words whose encoding a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000


class PieceCodec:
    """Finds the highest-scoring split of a text into the model's pieces.

    An Aho-Corasick automaton over all pieces reads each word once.  At every
    position its output links give the pieces that end there, and each may
    improve the best score known for that position.  Characters without a piece
    are written as byte pieces, so decoding returns every text exactly.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.byte_ids, self.spelled, pieces = [0] * 256, [b""] * model.get_piece_size(), []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.spelled[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.spelled[i] = piece.replace(SPACE, " ").encode()
                pieces.append((piece.replace(SPACE, " "), i, model.get_score(i)))
        self.pieces = ahocorasick.Automaton()
        for piece, i, score in pieces:
            self.pieces.add_word(piece, (i, len(piece), score))
        self.pieces.make_automaton()
        self.single = {piece for piece, _, _ in pieces if len(piece) == 1}
        self.unknown = min(score for _, _, score in pieces) - UNKNOWN_PENALTY
        # Words can be encoded one by one unless a piece spans the start of a word.
        spanning = any(" " in piece.lstrip(" ") for piece, _, _ in pieces)
        self.words = re.compile(r"(?s).+" if spanning else r" +[^ ]*").findall
        self.known: dict[str, bytes] = {}

    def best_path(self, text: str) -> tuple[list[int], float]:
        """Piece ids of the best split of ``text`` as it stands, and its score.
        Of equal scores the split with the longer last piece wins."""
        single, unknown = self.single, self.unknown
        best = [0.0] + [-inf] * len(text)
        via = [(1, -1)] * (len(text) + 1)  # the last piece's length and id; -1: spelled in bytes
        at = 0  # positions up to here are settled or being improved
        for last, (piece, length, score) in self.pieces.iter(text):
            end = last + 1
            if at < end:
                for missed in range(at + 1, end):  # characters in no piece
                    best[missed] = best[missed - 1] + unknown
                if text[last] not in single:
                    best[end] = best[last] + unknown
                at = end
            total = best[end - length] + score
            if total > best[end]:
                best[end], via[end] = total, (length, piece)
        for missed in range(at + 1, len(text) + 1):
            best[missed] = best[missed - 1] + unknown
        ids, at = [], len(text)
        while at:
            length, piece = via[at]
            if piece < 0:
                ids.extend([self.byte_ids[byte] for byte in reversed(text[at - 1].encode())])
            else:
                ids.append(piece)
            at -= length
        ids.reverse()
        return ids, best[-1]

    def _word(self, word: str) -> bytes:
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        ids = self.known[word] = array("i", self.best_path(word)[0]).tobytes()
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text, to which one leading space is added first."""
        if not text:
            return np.empty(0, np.int32)
        known = self.known
        return np.frombuffer(
            b"".join([known.get(word) or self._word(word) for word in self.words(" " + text)]), np.int32
        )

    def decode(self, ids) -> str:
        """The text that ``encode`` turned into ``ids``."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode(errors="replace")[1:]


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, built once per Python worker."""
    return PieceCodec(model_file)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` for every row of ``docs(doc_id, text)``.

    NULL and empty texts have no tokens.  Other columns are ignored.  The model
    file must be readable under the same path on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_file)
        for batch in small_batches(batches):
            ids = [pieces.encode(text.as_py() or "") for text in batch["text"]]
            sizes = [len(i) for i in ids]
            tokens = pa.ListArray.from_arrays(
                np.cumsum([0, *sizes], dtype=np.int32), np.concatenate(ids)
            )
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int32()), tokens],
                ["doc_id", "n_tokens", "token_ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_tokens int, token_ids array<int>"
    )


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with a column ``text``, decoded from its ``token_ids``; NULL
    ids give an empty text."""

    @F.pandas_udf("string")
    def decode(ids):
        pieces = codec(model_file)
        return ids.map(lambda tokens: "" if tokens is None else pieces.decode(tokens.tolist()))

    return encoded.withColumn("text", decode("token_ids"))
