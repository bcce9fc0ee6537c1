"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

``run(spark, tables_dir)`` applies ``STAGES`` one after another to the table
``documents``.  Each stage reads what its predecessor wrote, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.llm import decontamination, exact_dedup, jobs, quality, sentencepiece_codec, simhash
from churnwise.llm.tables import stored
from churnwise.session import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality.of_quality(docs, jobs.quality_labels(spark, tables_dir), jobs.GOOD)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one of all documents with the same text."""
    return exact_dedup.without_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group with nearly the same fingerprint."""
    return simhash.without_near_copies(docs, shingle_words=3, max_bits=2)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that passages of the benchmark make up to a notable part."""
    return decontamination.without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encodes what is left, and decodes it again as a check."""
    return jobs.encoded_and_checked(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("SimHash near-dedup", dissimilar_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("SentencePiece encoding and decoding", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of every document that passes all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), stage.__name__)
    return docs
