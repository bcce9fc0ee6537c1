"""Fingerprints of formatted conversations, read back from the formatted text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from churnwise.llm.chat import parse, unescape


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation of ``format_conversations``' result: ``conv_id,
    n_turns, turns_sha256`` (role, line break, text, line break per turn),
    ``loss_chars, loss_sha256`` (all text under the loss mask, unescaped) and
    ``formatted_chars``.

    Everything is derived from the formatted text and its mask, so a comparison
    with the source turns shows whether formatting lost anything.  Blocks are
    read in the order in which they were written.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    columns = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        conv, turns, loss = None, None, None
        n_turns = loss_chars = chars = 0

        def finished(type_) -> pa.RecordBatch:
            kinds = [type_, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            return pa.RecordBatch.from_arrays(
                [pa.array(values, k) for values, k in zip(zip(*done), kinds)], names
            )

        type_ = None
        for batch in batches:
            type_ = batch["conv_id"].type
            for key, block, text, starts, ends in zip(
                *(batch[c].to_pylist() for c in ("conv_id", "block", "formatted", "loss_starts", "loss_ends"))
            ):
                if block == 0:
                    if turns:
                        done.append((conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    conv, turns, loss = key, hashlib.sha256(), hashlib.sha256()
                    n_turns = loss_chars = chars = 0
                for role, said in parse(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for start, end in zip(starts, ends):
                    learned = unescape(text[start:end])
                    loss.update(learned.encode())
                    loss_chars += len(learned)
                chars += len(text)
            if done:
                yield finished(type_)
                done = []
        if turns:
            done.append((conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            yield finished(type_)

    return formatted.select("conv_id", "block", "formatted", "loss_starts", "loss_ends").mapInArrow(
        digest, f"conv_id {kind}, {columns}"
    )
