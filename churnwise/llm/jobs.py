"""The corpus operators applied to whole tables with their production settings.

Each job takes ``(spark, tables_dir)`` and returns one DataFrame.  Tokenizer
files are read from the folder in the environment variable ``TOKENIZER_DIR``,
which must hold them on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import (
    chat,
    chat_digest,
    decontamination,
    exact_dedup,
    lexical_search,
    line_templates,
    packing,
    personal_data,
    quality,
    repeated_passages,
    sentencepiece_codec,
    simhash,
    url_filter,
)
from churnwise.session import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and returns their digests, read back from the output."""
    formatted = chat.format_conversations(turns, tokenizer_file("byte_bpe_50k.json"))
    return chat_digest.conversation_digests(formatted)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays."""
    return exact_dedup.exact_groups(read_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ by two bits or fewer."""
    return simhash.simhash_groups(read_table(spark, tables_dir, "documents"))


def encoded_and_checked(docs: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` of documents, and the SHA-256 of the text decoded
    from the ids, which equals that of the source text."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = sentencepiece_codec.decode_documents(sentencepiece_codec.encode_documents(docs, model), model)
    return decoded.select("doc_id", "n_tokens", "token_ids", F.sha2("text", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piece ids."""
    return encoded_and_checked(read_table(spark, tables_dir, "documents"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document are passages of the benchmark, and of which items."""
    found = decontamination.contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and credentials in every document."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone",
        F.sha2(F.array_join("exact", ","), 256).alias("base_sha256"),
        F.array_join("spans", ",").alias("spans"),
    )


#: Scores from which a document counts as good.
GOOD = 0.7


def held_out(doc_id: str) -> Column:
    """One document in four, picked by a checksum of its id, never trains."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels to learn quality from, without those of held-out documents."""
    labels = read_table(spark, tables_dir, "labels")
    return labels.where(~held_out("doc_id")).select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    documents = read_table(spark, tables_dir, "documents")
    scores = quality.quality_scores(documents, quality_labels(spark, tables_dir))
    return scores.select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


#: What is known of hosts and sections beforehand.
URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep, judged by their address."""
    pages = read_table(spark, tables_dir, "pages")
    return url_filter.judge_urls(pages, URL_RULES, pages.select(F.col("html").alias("text")))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines whose template recurs across documents."""
    return line_templates.without_boilerplate(read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere too."""
    kept = repeated_passages.without_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 4096 tokens."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def related_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical_search.best_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
