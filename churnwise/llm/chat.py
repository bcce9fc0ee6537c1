"""Conversations as training text, with the loss on what the assistant says."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Rendered characters after which a long conversation goes on in a new block.
BLOCK_CHARS = 1_000_000

FORMATTED = (
    "conv_id {kind}, block int, formatted string, token_ids array<int>, loss_mask array<boolean>, "
    "loss_starts array<int>, loss_ends array<int>"
)


def escape(text: str) -> str:
    """Keeps marks out of a text: no ``<|`` remains.  ``unescape`` undoes it."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation."""
    turns = [turn.partition(SAYS) for turn in formatted.split(TURN)[1:]]
    return [(unescape(role), unescape(text.removesuffix(END))) for role, _, text in turns]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([TURN, SAYS, END])
    return tokenizer


def encode_block(turns: list[tuple[str, str]], tokenizer: Tokenizer, learned: str) -> dict:
    """Renders turns, encodes the result once, and masks the tokens that lie in
    the texts of role ``learned``.

    The turns' character spans and the tokens' offsets are both sorted, so two
    binary searches find each span's tokens.  Marks are tokens of their own, so no
    token reaches over the edge of a text.
    """
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{SAYS}", escape(text)
        if role == learned and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    formatted = "".join(parts)
    encoded = tokenizer.encode(formatted, add_special_tokens=False)
    offsets = np.array(encoded.offsets, np.int64).reshape(-1, 2)
    wanted = np.array(spans, np.int64).reshape(-1, 2)
    first = np.searchsorted(offsets[:, 1], wanted[:, 0], side="right")
    beyond = np.searchsorted(offsets[:, 0], wanted[:, 1], side="left")
    mask = np.zeros(len(offsets), bool)
    for a, b in zip(first, beyond):
        mask[a:b] = True
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
    return {
        "formatted": formatted, "token_ids": encoded.ids, "loss_mask": mask,
        "loss_starts": offsets[edges[:, 0], 0], "loss_ends": offsets[edges[:, 1] - 1, 1],
    }


def format_conversations(turns: DataFrame, tokenizer_file: str, learned: str = "assistant") -> DataFrame:
    """Formats ``turns(conv_id, turn, role, text)`` into rows ``conv_id, block,
    formatted, token_ids, loss_mask, loss_starts, loss_ends``.

    Turns are taken in the order of ``turn``, then role and text.  NULL roles and
    texts are empty; rows with a NULL ``conv_id`` form one conversation.  Repeated
    rows are turns of their own.  Other columns are ignored.

    ``loss_mask`` marks the tokens to learn, and ``loss_starts``/``loss_ends`` are
    the character runs that these tokens cover.  A conversation is one row unless
    it exceeds ``BLOCK_CHARS``; then it goes on in further blocks of whole turns,
    in order and in the same partition, which gives the same tokens.  So memory
    stays bounded however many turns share a ``conv_id``.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        schema = None
        conv, block, held, size = None, 0, [], 0

        def row() -> pa.RecordBatch:
            columns = {"conv_id": conv, "block": block} | encode_block(held, tokenizer, learned)
            return pa.RecordBatch.from_arrays(
                [pa.array([value], field.type) for field, value in zip(schema, columns.values())],
                schema=schema,
            )

        for batch in batches:
            schema = schema or pa.schema([
                ("conv_id", batch["conv_id"].type), ("block", pa.int32()), ("formatted", pa.string()),
                ("token_ids", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.bool_())),
                ("loss_starts", pa.list_(pa.int32())), ("loss_ends", pa.list_(pa.int32())),
            ])
            for key, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if held and (key != conv or size > BLOCK_CHARS):
                    yield row()
                    block, held, size = (block + 1 if key == conv else 0), [], 0
                conv = key
                held.append((role or "", text or ""))
                size += len(held[-1][0]) + len(held[-1][1])
        if held:
            yield row()

    ordered = (
        turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.mapInArrow(encode, FORMATTED.format(kind=kind))
