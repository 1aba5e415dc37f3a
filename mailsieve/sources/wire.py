"""The older plain-text protocol: ``subject;body;label`` per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsieve.functions.labels import encode_label

# A word of the line stream: a maximal run of characters that are neither a
# semicolon nor Unicode white space.
WORD_PATTERN = r"(?U)[^;\s]+"


def quote_separator(sep: str) -> str:
    """Regular expression matching ``sep`` literally."""
    return r"\Q" + sep + r"\E"


def pieces(value: Column, sep: str = ";") -> Column:
    """All pieces of ``value`` between separators, empty ones kept (``a;;b;`` gives a, '', b, '')."""
    return F.split(value, quote_separator(sep), -1)


def parse(lines: DataFrame, sep: str = ";") -> tuple[DataFrame, DataFrame]:
    """Split lines into (rows, rejects).

    rows: ``line_id, received_at, subject, message, raw_label, label`` for
    lines with at least three pieces; the body is every piece between the
    first and the last, rejoined with the separator.  rejects: ``line_id,
    value`` of the other lines.
    """
    split = lines.withColumn("_p", pieces(F.col("value"), sep)).withColumn("_n", F.size("_p"))
    rows = split.filter(F.col("_n") >= 3).select(
        "line_id",
        "received_at",
        F.col("_p")[0].alias("subject"),
        F.array_join(F.slice("_p", 2, F.col("_n") - 2), sep).alias("message"),
        F.element_at("_p", -1).alias("raw_label"),
    ).withColumn("label", encode_label(F.col("raw_label")))
    rejects = split.filter(F.col("_n") < 3).select("line_id", "value")
    return rows, rejects


def words(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(WORD_PATTERN), 0)
