"""Noun lemmatising against a lexicon table (WordNet-style, no part of speech).

Work is done once per distinct word, not per occurrence.  Candidates of a
word are the word itself plus the lemmas of its irregular forms or, when it
has none, the word with each matching plural suffix rewritten.  The shortest
candidate found in the lexicon wins (ties in code-point order); a word with
no candidate in the lexicon stays as it is.  Lexicon and irregular forms are
word-list tables joined by key, so Spark picks broadcast or shuffle joins
from their measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Plural suffix rewrites for nouns, as (suffix, replacement), in the order they are tried.
NOUN_SUFFIX_RULES = [
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
]

_TRIM = r"(?U)^\s+|\s+$"


def clean_words(col: str) -> F.Column:
    """Trimmed, lower-cased word-list entry."""
    return F.lower(F.regexp_replace(F.col(col), _TRIM, ""))


def lexicon_set(lexicon: DataFrame) -> DataFrame:
    words = lexicon.select(clean_words("lemma").alias("cand"))
    return words.filter(F.char_length("cand") > 0).distinct()


def irregular_pairs(irregular: DataFrame) -> DataFrame:
    return irregular.select(clean_words("form").alias("word"), clean_words("lemma").alias("cand")).distinct()


def suffix_candidates(word: F.Column) -> F.Column:
    """Array of the word's suffix rewrites whose suffix it ends with."""
    rules = F.array(*[F.struct(F.lit(s).alias("suf"), F.lit(r).alias("rep")) for s, r in NOUN_SUFFIX_RULES])
    matching = F.filter(rules, lambda r: word.endswith(r["suf"]))
    return F.transform(
        matching, lambda r: F.concat(F.left(word, F.char_length(word) - F.char_length(r["suf"])), r["rep"])
    )


def lemmatize_words(words: DataFrame, lexicon: DataFrame, irregular: DataFrame) -> DataFrame:
    """``(word, lemma)`` for every distinct ``word`` of ``words``."""
    words = words.select("word").distinct()
    pairs = irregular_pairs(irregular)
    with_irregular = words.join(pairs, "word", "left").groupBy("word").agg(
        F.collect_set("cand").alias("irregular")
    )
    candidates = with_irregular.select(
        "word",
        F.explode(
            F.array_union(
                F.array(F.col("word")),
                F.when(F.size("irregular") > 0, F.col("irregular")).otherwise(suffix_candidates(F.col("word"))),
            )
        ).alias("cand"),
    )
    found = candidates.join(lexicon_set(lexicon), "cand").groupBy("word").agg(
        F.min(F.struct(F.char_length("cand").alias("len"), F.col("cand"))).alias("best")
    )
    return words.join(found, "word", "left").select("word", F.coalesce(F.col("best.cand"), F.col("word")).alias("lemma"))
