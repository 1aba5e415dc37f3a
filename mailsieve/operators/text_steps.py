"""Features from lemmatised, stemmed and stop-word-free text.

Lemma, stem and stop mark belong to a word, not to a message.  So they are found once for each distinct
word and kept in a dictionary, which is joined to the mail once for all text settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.functions.hashing import N_FEATURES, hashed_vector
from mailsieve.functions.text import lowercase_tokens
from mailsieve.operators.lemmatize import lemmatize_words
from mailsieve.operators.stem import stem_words
from mailsieve.session import written

# Each setting adds a step to the one before it.
TEXT_STEPS = ("lower", "lemma", "stem", "stop")


def term_dictionary(words: DataFrame, lexicon: DataFrame, irregular: DataFrame, stop_words: DataFrame) -> DataFrame:
    """What becomes of each distinct ``word``: itself (``lower``), its ``lemma``, the lemma's ``stem``, and ``stop``.

    ``stop`` is the stem, or null if it is one of ``stop_words`` (word).
    """
    lemmas = lemmatize_words(words, lexicon, irregular)
    # Written, because a filter on the stem would repeat its long rules wherever Spark moves it.
    stems = written(stem_words(lemmas.select(F.col("lemma").alias("word")).distinct()), "stems").toDF("lemma", "stem")
    stopped = stop_words.select(F.col("word").alias("stem"), F.lit(True).alias("stopped")).distinct()
    joined = lemmas.join(stems, "lemma").join(stopped, "stem", "left")
    return joined.select("word", F.col("word").alias("lower"), "lemma", "stem", F.when(F.col("stopped").isNull(), F.col("stem")).alias("stop"))


def featurize_steps(
    df: DataFrame, text_col: str, lexicon: DataFrame, irregular: DataFrame, stop_words: DataFrame, key: str = "msg_id", n_features: int = N_FEATURES
) -> DataFrame:
    """``df`` with a hashed vector of ``text_col`` for each of ``TEXT_STEPS``, named after it.

    ``key`` must be unique.  A text without words has empty vectors.
    """
    words = df.select(key, F.explode(lowercase_tokens(F.col(text_col))).alias("word"))
    dictionary = term_dictionary(words.select("word").distinct(), lexicon, irregular, stop_words)
    # Word order doesn't matter to hashing, and collect_list leaves out the nulls of dropped words.
    terms = words.join(dictionary, "word").groupBy(key).agg(*(F.collect_list(step).alias(step) for step in TEXT_STEPS))
    return df.join(terms, key, "left").select(*df.columns, *(hashed_vector(F.col(step), n_features).alias(step) for step in TEXT_STEPS))
