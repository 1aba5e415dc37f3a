"""Readers for the Parquet tables mailsieve works on.

Every table lives at ``{data_dir}/{name}.parquet``.  Readers return lazy
DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.functions.labels import encode_label

TRAIN = "train"
HOLDOUT = "holdout"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``mail_messages`` plus ``label``, the encoded ``spam_ham`` (1, 0 or NULL)."""
    return read_table(spark, data_dir, "mail_messages").withColumn("label", encode_label(F.col("spam_ham")))


def holdout_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All holdout rows, NULL labels included."""
    return messages(spark, data_dir).filter(F.col("corpus") == HOLDOUT)


def labelled_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_messages(spark, data_dir).filter(F.col("label").isNotNull())


def training_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows that can be learnt from: corpus train with a usable label."""
    return messages(spark, data_dir).filter((F.col("corpus") == TRAIN) & F.col("label").isNotNull())


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "runs")


def documents_as_messages(spark: SparkSession, data_dir: str, holdout_every: int = 5) -> DataFrame:
    """The shared ``documents`` table read as labelled mail.

    subject is the text up to its first line break, label is 1 for documents whose
    language is known and not English (else 0), and every ``holdout_every``-th ``doc_id`` forms the holdout.
    """
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        F.col("doc_id").alias("msg_id"),
        F.when((F.col("doc_id") % holdout_every) == 0, F.lit(HOLDOUT)).otherwise(F.lit(TRAIN)).alias("corpus"),
        F.regexp_extract(F.col("text"), r"^([^\r\n]*)", 1).alias("subject"),
        F.col("text").alias("message"),
        F.when(F.col("lang") != "en", F.lit(1)).otherwise(F.lit(0)).alias("label"),
    )
