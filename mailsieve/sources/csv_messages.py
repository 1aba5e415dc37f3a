"""Labelled mail in CSV files: header ``Subject,Message,Spam/Ham``, separator ``,`` or ``;``.

Files are read with a declared schema (no inference pass) and ``multiLine`` so
quoted bodies keep their line breaks, CRs, commas and semicolons.  A
multi-line CSV file is not splittable, so one task reads each file from start
to end, and the row number within the file follows from the read position.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.functions.labels import encode_label

LOG = logging.getLogger("mailsieve.csv")

CSV_SCHEMA = "Subject string, Message string, `Spam/Ham` string"


def csv_options(sep: str = ",") -> dict:
    return {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "sep": sep, "mode": "PERMISSIVE"}


def _empty_to_null(c: str) -> F.Column:
    return F.when(F.col(c) == "", F.lit(None).cast("string")).otherwise(F.col(c))


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``_pos`` (read order inside the file) to rows straight from a CSV scan."""
    return df.select("*", F.col("_metadata.file_name").alias("source_file"), F.monotonically_increasing_id().alias("_pos"))


def to_messages(positioned: DataFrame) -> DataFrame:
    """Rows with ``source_file, _pos`` to the messages layout: row number, corpus, texts and encoded label.

    A multi-line CSV file is read whole by one task, so its rows are contiguous
    read positions; the row number is the position minus the file's first
    position plus one.  Only one small row per file is aggregated and joined
    back, so even a file holding a third of all rows is not shuffled.
    """
    starts = positioned.groupBy("source_file").agg(F.min("_pos").alias("_start"))
    positioned = positioned.join(starts, "source_file")
    row_no = F.col("_pos") - F.col("_start") + 1
    corpus = (
        F.when(F.col("source_file").startswith("train_"), F.lit("train"))
        .when(F.col("source_file").startswith("holdout_"), F.lit("holdout"))
    )
    return positioned.select(
        "source_file",
        row_no.cast("int").alias("row_no"),
        corpus.alias("corpus"),
        _empty_to_null("Subject").alias("subject"),
        _empty_to_null("Message").alias("message"),
        encode_label(F.col("`Spam/Ham`")).alias("label"),
    )


def read_message_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Messages from every CSV file under ``path``."""
    raw = spark.read.schema(CSV_SCHEMA).options(**csv_options(sep)).csv(path)
    return to_messages(with_file_position(raw))


def load_message_csv(spark: SparkSession, path: str, table_path: str, sep: str = ",") -> tuple[DataFrame, int]:
    """Write the messages of the CSV files under ``path`` to a new Parquet table; returns it and its NULL-label count.

    ``table_path`` must not exist yet: an existing table is never replaced.
    """
    read_message_csv(spark, path, sep).write.mode("errorifexists").parquet(table_path)
    table = spark.read.parquet(table_path)
    unlabelled = table.filter(F.col("label").isNull()).count()
    LOG.warning("loaded %s: %d rows without a usable label", table_path, unlabelled)
    return table, unlabelled
