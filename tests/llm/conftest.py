import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from ``{id: text}`` or ``[(id, text)]``, with
    further columns whose names the operators use themselves."""

    def build(texts):
        rows = list(texts.items()) if isinstance(texts, dict) else list(texts)
        return spark.createDataFrame(
            [(i, text, "x", i, None) for i, text in rows],
            "doc_id long, text string, key string, code long, hash long",
        )

    return build
