"""Label and batching queries over the messages table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsieve.plans.common import DEFAULT_BATCH_SIZE, training_batches
from mailsieve.sources.tables import messages, read_table
from mailsieve.functions.labels import encode_label


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its encoded label (1 spam, 0 ham, NULL otherwise)."""
    return messages(spark, data_dir).select("msg_id", "label")


def label_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages labelled spam, text unchanged."""
    return messages(spark, data_dir).filter(F.col("label") == 1).select("msg_id", "corpus", "subject", "message")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (corpus, label), NULL label as its own group, with the share of the corpus."""
    counts = messages(spark, data_dir).groupBy("corpus", "label").agg(F.count("*").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("corpus"))
    return counts.select("corpus", "label", "n", share.alias("share")).orderBy(
        "corpus", F.col("n").desc(), F.col("label").asc_nulls_last()
    )


def label_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw label spelling, its encoding and how often it occurs."""
    raw = read_table(spark, data_dir, "mail_messages").groupBy(F.col("spam_ham").alias("raw_label")).agg(
        F.count("*").alias("n")
    )
    return raw.select("raw_label", encode_label(F.col("raw_label")).alias("label"), "n").orderBy(
        F.col("n").desc(), F.col("raw_label").asc_nulls_first()
    )


def batch_assign(spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Labelled training rows numbered by msg_id and cut into batches of ``batch_size``."""
    return training_batches(spark, data_dir, batch_size).select("msg_id", "seq", "batch_id", "label")


def batch_label_set(spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Sorted distinct classes and row count of each training batch."""
    return (
        training_batches(spark, data_dir, batch_size)
        .groupBy("batch_id")
        .agg(F.array_sort(F.collect_set("label")).alias("labels"), F.count("*").alias("n"))
    )


# Reference SQL (DuckDB, tables as views) stating what the label and batch queries return.
_ENCODE = (
    "CASE WHEN lower(regexp_replace(spam_ham, '^\\s+|\\s+$', '', 'g')) IN ('spam', '1') THEN 1 "
    "WHEN lower(regexp_replace(spam_ham, '^\\s+|\\s+$', '', 'g')) IN ('ham', '0') THEN 0 END"
)

ENCODED_LABELS_SQL = f"SELECT msg_id, CAST({_ENCODE} AS INTEGER) AS label FROM mail_messages"

SPAM_MESSAGES_SQL = f"SELECT msg_id, corpus, subject, message FROM mail_messages WHERE {_ENCODE} = 1"

CLASS_SHARES_SQL = f"""
SELECT corpus, label, n, n / sum(n) OVER (PARTITION BY corpus) AS share
FROM (SELECT corpus, CAST({_ENCODE} AS INTEGER) AS label, count(*) AS n FROM mail_messages GROUP BY ALL)
"""

RAW_LABEL_SPELLINGS_SQL = f"""
SELECT spam_ham AS raw_label, CAST({_ENCODE} AS INTEGER) AS label, count(*) AS n
FROM mail_messages GROUP BY spam_ham
"""

TRAINING_BATCHES_SQL = f"""
SELECT msg_id, seq, seq // 100 AS batch_id, label FROM (
  SELECT msg_id, CAST({_ENCODE} AS INTEGER) AS label, row_number() OVER (ORDER BY msg_id) - 1 AS seq
  FROM mail_messages WHERE corpus = 'train' AND {_ENCODE} IS NOT NULL
)
"""

BATCH_CLASS_SETS_SQL = f"""
SELECT batch_id, list_sort(list_distinct(list(label))) AS labels, count(*) AS n
FROM ({TRAINING_BATCHES_SQL}) GROUP BY batch_id
"""
