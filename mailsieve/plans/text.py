"""Text-stage queries: tokens, lower-casing, stop words, lemmas, term statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsieve.functions.hashing import N_FEATURES, term_hash_udf
from mailsieve.functions.text import drop_words, long_terms, lowercase_tokens, tokenize
from mailsieve.operators.features import drop_words_by_join
from mailsieve.operators.lemmatize import lemmatize_words
from mailsieve.operators.stem import stem_words
from mailsieve.plans.common import stop_word_list, stop_word_table
from mailsieve.sources.tables import read_table

TEXT_COLS = ("subject", "message")


def _mail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_messages")


def tokenize_query(spark: SparkSession, data_dir: str, text_col: str = "subject") -> DataFrame:
    """Word tokens of each message, case kept."""
    return _mail(spark, data_dir).select("msg_id", tokenize(F.col(text_col)).alias("tokens"))


def lowercase_tokens_query(spark: SparkSession, data_dir: str, text_col: str = "subject") -> DataFrame:
    """Lower-cased word tokens of each message."""
    return _mail(spark, data_dir).select("msg_id", lowercase_tokens(F.col(text_col)).alias("tokens"))


def remove_stop_words(spark: SparkSession, data_dir: str, text_col: str = "subject") -> DataFrame:
    """Lower-cased tokens without stop words, order and repeats kept.

    A stop list small enough to inline is applied inside the row; a larger one
    is joined against the exploded tokens.
    """
    words = stop_word_list(spark, data_dir)
    mail = _mail(spark, data_dir)
    if words is not None:
        return mail.select("msg_id", drop_words(lowercase_tokens(F.col(text_col)), words).alias("tokens"))
    tokens = mail.select("msg_id", lowercase_tokens(F.col(text_col)).alias("tokens"))
    return drop_words_by_join(tokens, "msg_id", "tokens", stop_word_table(spark, data_dir))


def corpus_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lower-cased tokens over subject and message of all mail."""
    mail = _mail(spark, data_dir)
    return (
        mail.select(
            F.explode(F.concat(lowercase_tokens(F.col("subject")), lowercase_tokens(F.col("message")))).alias("word")
        )
        .distinct()
    )


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct corpus word with its noun lemma."""
    return lemmatize_words(
        corpus_words(spark, data_dir),
        read_table(spark, data_dir, "lexicon"),
        read_table(spark, data_dir, "irregular_forms"),
    )


def text_normalize(spark: SparkSession, data_dir: str, text_col: str = "subject") -> DataFrame:
    """Text as lower-cased lemmas joined by single spaces.

    Lemmas are computed once per distinct word of this text column and joined
    back to the token positions; rows are regrouped by msg_id.
    """
    mail = _mail(spark, data_dir).select("msg_id", lowercase_tokens(F.col(text_col)).alias("tokens"))
    occ = mail.select("msg_id", F.posexplode("tokens").alias("pos", "word"))
    lemmas = lemmatize_words(
        occ.select("word"), read_table(spark, data_dir, "lexicon"), read_table(spark, data_dir, "irregular_forms")
    )
    joined = occ.join(lemmas, "word").groupBy("msg_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "lemma"))), lambda s: s["lemma"]), " ").alias(
            "text"
        )
    )
    return mail.select("msg_id").join(joined, "msg_id", "left").select(
        "msg_id", F.coalesce("text", F.lit("")).alias("text")
    )


def subject_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each lower-cased subject term (2+ code points) over all mail."""
    mail = _mail(spark, data_dir)
    return (
        mail.select(F.explode(long_terms(lowercase_tokens(F.col("subject")))).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n"))
    )


def top_terms(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` most frequent subject terms; ties go to the smaller term."""
    top = subject_term_counts(spark, data_dir).orderBy(F.col("n").desc(), F.col("term").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("term").asc()))
    return top.select(rank.cast("int").alias("rank"), "term", "n")


def bucket_load(spark: SparkSession, data_dir: str, n_features: int = N_FEATURES) -> DataFrame:
    """Per hashed bucket: distinct subject terms, how many hash positive, and their occurrences."""
    term_hash = term_hash_udf()
    terms = subject_term_counts(spark, data_dir).withColumn("h", term_hash(F.col("term")))
    per_bucket = terms.groupBy((F.abs(F.col("h").cast("long")) % n_features).cast("int").alias("idx")).agg(
        F.count("*").alias("terms"),
        F.count_if(F.col("h") >= 0).alias("positive_terms"),
        F.sum("n").alias("occurrences"),
    )
    buckets = spark.range(n_features).select(F.col("id").cast("int").alias("idx"))
    return buckets.join(per_bucket, "idx", "left").select(
        "idx",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("terms", "positive_terms", "occurrences")],
    )


def text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus and text column: rows, tokens, distinct terms and rows without terms."""
    mail = _mail(spark, data_dir)
    long_form = mail.select(
        "corpus",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("text_col"), F.col(c).alias("text")) for c in TEXT_COLS])
        ).alias("t"),
    ).select("corpus", "t.text_col", tokenize(F.col("t.text")).alias("tokens"))
    with_terms = long_form.select(
        "corpus", "text_col", F.size("tokens").alias("n_tokens"),
        long_terms(F.transform("tokens", lambda t: F.lower(t))).alias("terms"),
    )
    per_col = with_terms.groupBy("corpus", "text_col").agg(
        F.count("*").alias("rows"),
        F.sum("n_tokens").alias("tokens"),
        F.count_if(F.size("terms") == 0).alias("empty"),
    )
    distinct = (
        with_terms.select("corpus", "text_col", F.explode("terms").alias("term"))
        .distinct()
        .groupBy("corpus", "text_col")
        .agg(F.count("*").alias("distinct_terms"))
    )
    return per_col.join(distinct, ["corpus", "text_col"], "left").select(
        "corpus",
        "text_col",
        F.col("rows").cast("long"),
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
        F.coalesce("distinct_terms", F.lit(0)).cast("long").alias("distinct_terms"),
        F.col("empty").cast("long"),
    )


def approx_distinct_terms(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct terms (subject and message together) per corpus and mailbox.

    HyperLogLog++ sketches are merged map-side, so a mailbox holding a third of
    all mail costs no more than any other.
    """
    mail = _mail(spark, data_dir)
    rows = mail.groupBy("corpus", "mailbox").agg(F.count("*").alias("rows"))
    terms = (
        mail.select(
            "corpus",
            "mailbox",
            F.explode(
                F.concat(
                    long_terms(lowercase_tokens(F.col("subject"))), long_terms(lowercase_tokens(F.col("message")))
                )
            ).alias("term"),
        )
        .groupBy("corpus", "mailbox")
        .agg(F.approx_count_distinct("term", rsd).alias("terms_est"))
    )
    return rows.join(terms, ["corpus", "mailbox"], "left").select(
        "corpus", "mailbox", F.col("rows").cast("long"), F.coalesce("terms_est", F.lit(0)).cast("long").alias("terms_est")
    )


def stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct lower-cased corpus word with its extended Porter stem."""
    return stem_words(corpus_words(spark, data_dir))


def annotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotation table of message bodies: one row per token with sentence, position, normal form, lemma and stem.

    Sentences come from Spark's locale-aware ``sentences`` splitter; the normal
    form is the lower-cased token; lemmas and stems are computed once per
    distinct normal form and joined back.
    """
    mail = _mail(spark, data_dir).select("msg_id", "message")
    sents = mail.select("msg_id", F.posexplode(F.sentences(F.coalesce("message", F.lit("")))).alias("sentence", "words"))
    tokens = sents.select(
        "msg_id", "sentence", F.posexplode("words").alias("position", "token")
    ).withColumn("normal", F.lower("token"))
    words = tokens.select(F.col("normal").alias("word")).distinct()
    lemmas = lemmatize_words(words, read_table(spark, data_dir, "lexicon"), read_table(spark, data_dir, "irregular_forms"))
    stems = stem_words(words)
    return (
        tokens.join(lemmas.withColumnRenamed("word", "normal"), "normal", "left")
        .join(stems.withColumnRenamed("word", "normal"), "normal", "left")
        .select(
            "msg_id",
            F.col("sentence").cast("int"),
            F.col("position").cast("int"),
            "token",
            "normal",
            "lemma",
            "stem",
        )
    )


# Reference SQL (DuckDB): word tokens are maximal runs of Unicode letters, numbers and underscore.
WORD_TOKENS_SQL = r"""
SELECT msg_id, coalesce(regexp_extract_all(subject, '[\pL\pN_]+'), []::VARCHAR[]) AS tokens FROM mail_messages
"""
