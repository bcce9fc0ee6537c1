"""Chat formatting and SentencePiece encoding, by exact round trips."""

import hashlib
import os
import random

import pytest
from churnwise.llm import chat, chat_digest, sentencepiece_codec

# Turns made up for the test; some imitate the template's own marks.
TURNS = [
    (1, 0, "user", "Hello <|says|> there"), (1, 1, "assistant", "<|end|> \\ ok\\"), (1, 2, "assistant", ""),
    (1, 3, "assistant", " Ünï 🎉 code \n"), (2, 0, "assistant", None), (3, 5, None, "x" * 3000), (3, 4, "assistant", "a <"),
    (None, 0, "assistant", "no id"), (3, 4, "assistant", "a <"), (4, 0, "user", "|> <\\| \\<|"),
]


def expected(turns):
    order = sorted(turns, key=lambda t: (t[1], t[2] or "", t[3] or ""))
    everything = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in order)
    learned = "".join(text or "" for _, _, role, text in order if role == "assistant")
    digest = [hashlib.sha256(t.encode()).hexdigest() for t in (everything, learned)]
    return len(order), digest[0], len(learned), digest[1]


@pytest.mark.parametrize("block_chars", [chat.BLOCK_CHARS, 10])
def test_turns_and_learned_text_come_back_from_the_output(spark, tokenizers, monkeypatch, block_chars):
    monkeypatch.setattr(chat, "BLOCK_CHARS", block_chars)
    turns = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id long, turn long, role string, text string, block int")
    formatted = chat.format_conversations(turns, os.path.join(tokenizers, "byte_bpe_50k.json"))
    rows = chat_digest.conversation_digests(formatted).collect()
    assert {r.conv_id: tuple(r[1:5]) for r in rows} == {
        key: expected([t for t in TURNS if t[0] == key]) for key in {t[0] for t in TURNS}
    }
    assert all(sum(r.loss_mask) <= len(r.token_ids) == len(r.loss_mask) for r in formatted.collect())
    assert chat.format_conversations(turns.limit(0), os.path.join(tokenizers, "byte_bpe_50k.json")).count() == 0


def test_escaping_hides_marks_and_is_undone():
    chance = random.Random(8)
    for _ in range(2000):
        text = "".join(chance.choices(["<", "|", "\\", ">", "a", "<|end|>"], k=8))
        assert "<|" not in chat.escape(text) and chat.unescape(chat.escape(text)) == text


@pytest.fixture(scope="module")
def codec(tokenizers):
    return sentencepiece_codec.PieceCodec(os.path.join(tokenizers, "piece_bpe_32k.model"))


def test_texts_round_trip_exactly(codec, documents, tokenizers):
    texts = [None, "", " ", "  two  spaces ", "line\nbreak\ttab", "▁ mark", "é 🎉 漢字", "x" * 30_000, "a b " * 20_000, "\0"]
    for text in texts:
        assert codec.decode(codec.encode(text or "")) == (text or "")
    model = os.path.join(tokenizers, "piece_bpe_32k.model")
    encoded = sentencepiece_codec.encode_documents(documents(list(enumerate(texts))), model)
    decoded = sentencepiece_codec.decode_documents(encoded, model).collect()
    assert {r.doc_id: r.text for r in decoded} == {i: text or "" for i, text in enumerate(texts)}
    assert all(r.n_tokens == len(r.token_ids) for r in decoded)
    assert sentencepiece_codec.encode_documents(documents({}), model).count() == 0


def test_no_split_into_pieces_scores_higher(codec):
    pieces = {piece: (i, score) for piece, (i, _, score) in ((p, codec.pieces.get(p)) for p in codec.pieces)}
    assert len(pieces) > 30_000

    def best(text):
        scores = [0.0]
        for end in range(1, len(text) + 1):
            options = [scores[s] + pieces[text[s:end]][1] for s in range(max(0, end - 20), end) if text[s:end] in pieces]
            if text[end - 1] not in pieces:
                options.append(scores[end - 1] + codec.unknown)
            scores.append(max(options))
        return scores[-1]

    chance = random.Random(9)
    for _ in range(300):
        text = "".join(chance.choices(["th", "e", "r", "ing", " ", "a", "n", "漢", "tion"], k=12))
        assert codec.best_path(text)[1] == pytest.approx(best(text))
