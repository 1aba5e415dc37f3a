"""Prepare a training corpus: five steps from raw documents to packed sequences.

Each stage takes (spark, docs, data_dir) and works on all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsieve.llm.exact_copies import drop_copies
from mailsieve.llm.language import known_language
from mailsieve.llm.mixing import mix_documents
from mailsieve.llm.near_copies import drop_near_copies
from mailsieve.llm.packing import packed_pieces
from mailsieve.llm.stored import stored
from mailsieve.llm.tokens import vocabulary_file
from mailsieve.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language stays open."""
    return known_language(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of identical texts, keep the one with the largest doc_id."""
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of texts linked by 80 % of their five-word shingles, keep the one with the smallest doc_id."""
    return drop_near_copies(docs, words=5, percent=80)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target shares."""
    return mix_documents(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents' tokens into pieces that fill sequences of 2048."""
    return packed_pieces(docs, vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", keep_one_exact_copy),
    ("near copies", keep_one_near_copy),
    ("mix", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is a table that the next stage reads."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, data_dir)
