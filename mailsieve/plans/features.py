"""Feature queries: hashed vectors, the frozen vocabulary, count vectors and TF-L2."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.operators.features import count_vectors, featurize, fit_vocabulary, tf_l2
from mailsieve.sources.tables import holdout_messages, read_table, training_candidates


def hash_features(spark: SparkSession, data_dir: str, text_col: str = "subject") -> DataFrame:
    """Signed, L2-normalised 256-bucket hashed vector of every message."""
    mail = read_table(spark, data_dir, "mail_messages").select("msg_id", text_col)
    return featurize(mail, text_col).select("msg_id", "features")


def vocabulary_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subject terms of the labelled training rows, indexed in code-point order."""
    return fit_vocabulary(training_candidates(spark, data_dir).select("subject"))


def count_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known subject-term counts of every holdout message against the frozen vocabulary."""
    vocab = vocabulary_fit(spark, data_dir)
    return count_vectors(holdout_messages(spark, data_dir), "msg_id", vocab).select(
        "msg_id", "idx", F.col("n").cast("long")
    )


def tf_l2_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout count vectors divided by their L2 norm, without IDF."""
    return tf_l2(count_vectors_query(spark, data_dir), "msg_id")
