import math
import os

import pytest
from pyspark.sql import functions as F

from mailsieve.functions.text import long_terms, lowercase_tokens
from mailsieve.plans import naive_bayes, text


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_terms_within_bounds(spark, data_root, scale):
    data = os.path.join(data_root, scale)
    est = {(r.corpus, r.mailbox): (r.rows, r.terms_est) for r in text.approx_distinct_terms(spark, data).collect()}
    mail = spark.read.parquet(f"{data}/mail_messages.parquet")
    terms = mail.select(
        "corpus", "mailbox",
        F.explode(F.concat(long_terms(lowercase_tokens(F.col("subject"))), long_terms(lowercase_tokens(F.col("message"))))).alias("t"),
    ).groupBy("corpus", "mailbox").agg(F.countDistinct("t").alias("exact"))
    exact = {(r.corpus, r.mailbox): r.exact for r in terms.collect()}
    rows = {(r.corpus, r.mailbox): r.n for r in mail.groupBy("corpus", "mailbox").agg(F.count("*").alias("n")).collect()}
    assert set(est) == set(rows)
    within5 = 0
    for key, (n, e) in est.items():
        assert n == rows[key]
        x = exact.get(key, 0)
        assert abs(e - x) <= 0.10 * x
        within5 += abs(e - x) <= 0.05 * x
    assert within5 >= 0.95 * len(est)


def test_binned_auc_close_to_exact(spark, sf001):
    exact = naive_bayes.roc_auc_query(spark, sf001).first()
    approx = naive_bayes.approx_holdout_auc(spark, sf001).first()
    assert (approx.n_pos, approx.n_neg) == (exact.n_pos, exact.n_neg)
    assert abs(approx.auc_est - exact.auc) <= 0.005
    assert 0.0 <= exact.auc <= 1.0
