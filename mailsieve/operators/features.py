"""Feature extraction: hashed vectors, a frozen vocabulary, count vectors and TF-L2.

Featurising is narrow: tokens are extracted, lower-cased and hashed on the
rows where they were read, so a 100 TB corpus is featurised without a shuffle.
Only the vocabulary (a distinct over terms) and count vectors (a join against
it) move data between tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsieve.functions.hashing import N_FEATURES, hashed_vector
from mailsieve.functions.text import MIN_TERM_CHARS, drop_words, long_terms, lowercase_tokens
from mailsieve.session import cut_lineage

FEATURES = "features"


def feature_settings(text_col: str, n_features: int = N_FEATURES, text_steps: str = "lower", stop_words: bool = False) -> dict:
    """What features were made from, as it is stored with each model and compared before the model is used."""
    return {"n_features": n_features, "text_col": text_col, "text_steps": text_steps, "stop_words": stop_words, "hash": "murmur3_32_seed0"}


def normalised_tokens(text: Column, stop_words: Iterable[str] | None = None) -> Column:
    """Lower-cased tokens of ``text``, minus ``stop_words`` when given."""
    tokens = lowercase_tokens(text)
    if stop_words is not None:
        tokens = drop_words(tokens, stop_words)
    return tokens


def featurize(
    df: DataFrame,
    text_col: str = "subject",
    n_features: int = N_FEATURES,
    stop_words: Iterable[str] | DataFrame | None = None,
    out: str = FEATURES,
    key: str = "msg_id",
) -> DataFrame:
    """Add ``out``: the signed, L2-normalised hashed vector of ``text_col``.

    Terms are lower-cased tokens of at least two code points; stop words, when
    given, are removed before hashing - inline for a list, by a join on ``key``
    for a word table too large to inline.  The vector is
    ``array<struct<idx:int,val:double>>`` sorted by ``idx`` with zeros left out.
    """
    if isinstance(stop_words, DataFrame):
        tokens = drop_words_by_join(
            df.withColumn("_tokens", lowercase_tokens(F.col(text_col))), key, "_tokens", stop_words
        )
        return tokens.withColumn(out, hashed_vector(F.col("_tokens"), n_features)).drop("_tokens")
    return df.withColumn(out, hashed_vector(normalised_tokens(F.col(text_col), stop_words), n_features))


def on_buckets(features: Column) -> Column:
    """Buckets whose value is above zero: the binary features Bernoulli Naive Bayes sees."""
    return F.transform(F.filter(features, lambda f: f["val"] > 0), lambda f: f["idx"])



def term_occurrences(df: DataFrame, key: str, text_col: str, min_chars: int = MIN_TERM_CHARS) -> DataFrame:
    """One row per (key, term occurrence) of lower-cased terms with at least ``min_chars`` code points."""
    return df.select(key, F.explode(long_terms(lowercase_tokens(F.col(text_col)), min_chars)).alias("term"))


def fit_vocabulary(df: DataFrame, text_col: str = "subject") -> DataFrame:
    """Distinct terms of ``text_col`` with ``idx`` = position in code-point order.

    Spark compares strings by UTF-8 bytes, which is the same as code-point order.
    """
    terms = df.select(F.explode(long_terms(lowercase_tokens(F.col(text_col)))).alias("term")).distinct()
    return sequence_by_term(terms)


def sequence_by_term(terms: DataFrame) -> DataFrame:
    """Number distinct terms 0..V-1 in code-point order, spread over range partitions.

    Terms are range-partitioned, numbered locally per partition, and the local
    numbers are shifted by a prefix sum of partition sizes.  Range bounds come
    from sampling, so the numbered partitions are checkpointed once and both the
    sizes and the final numbers are read from that one materialisation.
    """
    ranged = terms.repartitionByRange("term").withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy("term")) - 1)
    local = cut_lineage(local)
    counts = sorted((r["_part"], r["n"]) for r in local.groupBy("_part").agg(F.count("*").alias("n")).collect())
    if not counts:
        return local.select("term", F.lit(None).cast("int").alias("idx"))
    starts = dict(zip([p for p, _ in counts], itertools.accumulate([0] + [n for _, n in counts[:-1]])))
    offset = F.create_map(*[x for p, s in starts.items() for x in (F.lit(p), F.lit(s))])
    return local.select("term", (offset[F.col("_part")] + F.col("_local")).cast("int").alias("idx"))


def count_vectors(df: DataFrame, key: str, vocabulary: DataFrame, text_col: str = "subject") -> DataFrame:
    """One row per (key, idx) with ``n`` = occurrences of the vocabulary term in the row; unknown terms dropped."""
    occ = term_occurrences(df, key, text_col)
    return (
        occ.join(vocabulary, "term")
        .groupBy(key, "idx")
        .agg(F.count("*").alias("n"))
    )


def tf_l2(counts: DataFrame, key: str) -> DataFrame:
    """Divide each count by the L2 norm of its row's counts (no inverse document frequency)."""
    norm = F.sqrt(F.sum(F.col("n") * F.col("n")).over(Window.partitionBy(key)))
    return counts.select(key, "idx", (F.col("n") / norm).alias("value"))



def drop_words_by_join(df: DataFrame, key: str, tokens: str, words: DataFrame) -> DataFrame:
    """Replace ``tokens`` by the tokens not found in ``words`` (column ``word``), order and repeats kept.

    For word lists too large to inline into an expression: tokens are exploded
    with their positions, anti-joined against the list (Spark picks a broadcast
    or shuffle join from its size) and regrouped per key.  Rows left without
    tokens get an empty array.
    """
    exploded = df.select(key, F.posexplode(tokens).alias("_pos", "_tok"))
    kept = exploded.join(words.select(F.col("word").alias("_tok")).distinct(), "_tok", "left_anti")
    regrouped = kept.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_tok"))), lambda s: s["_tok"]).alias("_kept")
    )
    return (
        df.join(regrouped, key, "left")
        .withColumn(tokens, F.coalesce(F.col("_kept"), F.array().cast("array<string>")))
        .drop("_kept")
    )
