"""Bernoulli Naive Bayes over the terms themselves, for vocabularies of any size.

The model is a table with one row for each term.  Most terms are absent from a message, and their share
of its score is the same for all messages: it is summed up once.  A message then only joins the terms it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.functions.text import long_terms, lowercase_tokens


def distinct_terms(text_col: str) -> F.Column:
    return F.array_distinct(long_terms(lowercase_tokens(F.col(text_col))))


def term_state(train: DataFrame, text_col: str = "subject") -> DataFrame:
    """``term, on_ham, on_spam, docs_ham, docs_spam``: rows of ``train`` (label, text) with the term, and all rows, by class."""
    of_class = lambda label, name: F.count_if(F.col("label") == label).alias(name)
    terms = train.select("label", F.explode(distinct_terms(text_col)).alias("term"))
    docs = train.agg(of_class(0, "docs_ham"), of_class(1, "docs_spam")).first()
    state = terms.groupBy("term").agg(of_class(0, "on_ham"), of_class(1, "on_spam"))
    return state.select("*", *(F.lit(docs[name]).cast("long").alias(name) for name in ("docs_ham", "docs_spam")))


def predict_by_terms(rows: DataFrame, state: DataFrame, key: str = "msg_id", text_col: str = "subject", alpha: float = 1.0) -> DataFrame:
    """``key, label, prediction, score`` (spam above 0) for ``rows``; terms that ``state`` doesn't know are ignored.

    Priors are those of the training rows.  If they had one class only, it is predicted and the score is null.
    """
    log_odds = lambda on, docs: F.log((F.col(on) + alpha) / (F.col(docs) - F.col(on) + alpha))
    log_absent = lambda on, docs: F.log((F.col(docs) - F.col(on) + alpha) / (F.col(docs) + 2 * alpha))
    weights = state.select("term", (log_odds("on_spam", "docs_spam") - log_odds("on_ham", "docs_ham")).alias("weight"))
    absent = log_absent("on_spam", "docs_spam") - log_absent("on_ham", "docs_ham")
    whole = state.agg(F.sum(absent).alias("absent"), F.max("docs_ham").alias("ham"), F.max("docs_spam").alias("spam")).first()

    terms = rows.select(key, "label", F.explode_outer(distinct_terms(text_col)).alias("term"))
    known = terms.join(weights, "term", "left").groupBy(key, "label").agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("known"))
    if not whole["ham"] or not whole["spam"]:
        return known.select(key, "label", F.lit(int(bool(whole["spam"]))).alias("prediction"), F.lit(None).cast("double").alias("score"))
    bias = F.log(F.lit(whole["spam"])) - F.log(F.lit(whole["ham"])) + whole["absent"]
    scored = known.select(key, "label", (F.col("known") + bias).alias("score"))
    return scored.select(key, "label", (F.col("score") > 0).cast("int").alias("prediction"), "score")
