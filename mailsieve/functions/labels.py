"""Label encoding: raw spam/ham spellings to 1, 0 or NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAM = 1
HAM = 0

# Raw spellings accepted for each class after trimming and lower-casing.
SPAM_SPELLINGS = ("spam", "1")
HAM_SPELLINGS = ("ham", "0")

# Leading or trailing Unicode white space, as Python's str.strip() removes it.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def normalised_label_text(raw: Column) -> Column:
    """Raw label without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(raw, _EDGE_SPACE, ""))


def encode_label(raw: Column) -> Column:
    """1 for spam or 1, 0 for ham or 0 (any case, surrounding space ignored), else NULL."""
    text = normalised_label_text(raw)
    return (
        F.when(text.isin(*SPAM_SPELLINGS), F.lit(SPAM))
        .when(text.isin(*HAM_SPELLINGS), F.lit(HAM))
        .otherwise(F.lit(None))
        .cast("int")
    )


def class_name(label: Column) -> Column:
    return F.when(label == SPAM, F.lit("spam")).when(label == HAM, F.lit("ham"))
