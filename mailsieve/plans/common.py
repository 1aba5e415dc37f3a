"""Building blocks shared by the query plans: training batches, featurised sets, word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.functions.hashing import N_FEATURES
from mailsieve.operators.batching import assign_batches
from mailsieve.operators.features import featurize
from mailsieve.sources.tables import labelled_holdout, read_table, training_candidates

DEFAULT_BATCH_SIZE = 100

# A word list larger than this is not inlined into expressions.
MAX_INLINE_WORDS = 100_000


def training_batches(spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Labelled training rows with ``seq`` (rank of msg_id) and ``batch_id = seq div batch_size``."""
    return assign_batches(training_candidates(spark, data_dir), batch_size)


def featurised_training(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    text_col: str = "subject",
    stop_words: list[str] | DataFrame | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Labelled training rows as ``msg_id, label, features, seq, batch_id``.

    Rows are featurised where they are read, before numbering, so the shuffle
    that numbers them moves sparse vectors instead of message bodies.
    """
    rows = featurised_training_rows(spark, data_dir, text_col, stop_words, n_features)
    return assign_batches(rows, batch_size)


def featurised_training_rows(
    spark: SparkSession,
    data_dir: str,
    text_col: str = "subject",
    stop_words: list[str] | DataFrame | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Labelled training rows as ``msg_id, label, features``, without batch numbers."""
    rows = training_candidates(spark, data_dir).select("msg_id", "label", text_col)
    return featurize(rows, text_col, n_features, stop_words).drop(text_col)


def featurised_holdout(
    spark: SparkSession,
    data_dir: str,
    text_col: str = "subject",
    stop_words: list[str] | DataFrame | None = None,
    n_features: int = N_FEATURES,
    labelled_only: bool = True,
    keep: list[str] | None = None,
) -> DataFrame:
    """Holdout rows as ``msg_id, label, features`` plus any ``keep`` columns carried through unchanged."""
    from mailsieve.sources.tables import holdout_messages

    rows = labelled_holdout(spark, data_dir) if labelled_only else holdout_messages(spark, data_dir)
    keep = [c for c in (keep or []) if c not in ("msg_id", "label")]
    cols = ["msg_id", "label", *dict.fromkeys([text_col, *keep])]
    featurised = featurize(rows.select(*cols), text_col, n_features, stop_words)
    return featurised if text_col in keep else featurised.drop(text_col)


def stop_word_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop set as a table ``word``: trimmed, lower-cased, repeats removed."""
    words = read_table(spark, data_dir, "stop_words")
    return words.select(F.lower(F.regexp_replace("word", r"(?U)^\s+|\s+$", "")).alias("word")).distinct()


def stop_word_list(spark: SparkSession, data_dir: str) -> list[str] | None:
    """The stop set as a list to inline into expressions, or None when it is too large to inline.

    Callers that get None remove stop words with ``drop_words_by_join`` instead.
    """
    rows = stop_word_table(spark, data_dir).limit(MAX_INLINE_WORDS + 1).collect()
    if len(rows) > MAX_INLINE_WORDS:
        return None
    return sorted(r["word"] for r in rows)


def stop_words_for(spark: SparkSession, data_dir: str) -> list[str] | DataFrame:
    """The stop set in the form featurising takes: a list when it can be inlined, else the table."""
    words = stop_word_list(spark, data_dir)
    return words if words is not None else stop_word_table(spark, data_dir)
