"""Term queries and k-means sums against plain Python over the same rows."""

from collections import Counter

import numpy as np
import pytest

from mailsieve.operators.kmeans import assign_vectors, lloyd
from mailsieve.plans import features, text
from mailsieve.sources.tables import training_candidates
from reference_impls import lloyd as lloyd_ref
from reference_impls import murmur3_32, tokens


def terms(value):
    return [t for t in (token.lower() for token in tokens(value)) if len(t) >= 2]


@pytest.fixture(scope="module")
def mail(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/mail_messages.parquet").select("msg_id", "corpus", "subject", "message").collect()


def test_vocabulary_counts_and_norms(spark, sf0001, mail):
    train = training_candidates(spark, sf0001).select("subject").collect()
    vocabulary = {term: k for k, term in enumerate(sorted({t for r in train for t in terms(r.subject)}))}
    assert {r.term: r.idx for r in features.vocabulary_fit(spark, sf0001).collect()} == vocabulary
    counts = {
        (r.msg_id, vocabulary[t]): n
        for r in mail
        if r.corpus == "holdout"
        for t, n in Counter(terms(r.subject)).items()
        if t in vocabulary
    }
    assert {(r.msg_id, r.idx): r.n for r in features.count_vectors_query(spark, sf0001).collect()} == counts
    squares = Counter()
    for (msg_id, _), n in counts.items():
        squares[msg_id] += n * n
    norms = {(r.msg_id, r.idx): r.value for r in features.tf_l2_query(spark, sf0001).collect()}
    assert norms == pytest.approx({key: n / squares[key[0]] ** 0.5 for key, n in counts.items()})


def test_top_terms_and_bucket_load(spark, sf0001, mail):
    counts = Counter(t for r in mail for t in terms(r.subject))
    top = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:50]
    got = sorted((r.rank, r.term, r.n) for r in text.top_terms(spark, sf0001).collect())
    assert got == [(rank, *x) for rank, x in enumerate(top, 1)]
    load = {bucket: [0, 0, 0] for bucket in range(256)}
    for term, n in counts.items():
        h = murmur3_32(term.encode())
        for place, more in enumerate((1, int(h >= 0), n)):
            load[abs(h) % 256][place] += more
    rows = text.bucket_load(spark, sf0001).collect()
    assert {r.idx: [r.terms, r.positive_terms, r.occurrences] for r in rows} == load


def test_text_profile(spark, sf0001, mail):
    expected = {}
    for corpus in {r.corpus for r in mail}:
        for column in ("subject", "message"):
            texts = [r[column] for r in mail if r.corpus == corpus]
            found = [terms(t) for t in texts]
            distinct = len({t for f in found for t in f})
            expected[corpus, column] = (len(texts), sum(len(tokens(t)) for t in texts), distinct, sum(not f for f in found))
    rows = text.text_profile(spark, sf0001).collect()
    assert {(r.corpus, r.text_col): (r["rows"], r.tokens, r.distinct_terms, r.empty) for r in rows} == expected


def test_lloyd_adds_up_many_batches_of_a_partition(spark):
    points = np.random.default_rng(5).normal(size=(120, 3)) + np.repeat([[0, 0, 0], [9, 0, 0], [0, 9, 0]], 40, axis=0)
    df = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "id long, vec array<double>").repartition(2)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "7")
    try:
        centers, _ = lloyd(df, "id", "vec", 3)
        got = {r.id: r.cluster for r in assign_vectors(df, centers, "id", "vec", []).collect()}
    finally:
        spark.conf.set(setting, before)
    assert got == lloyd_ref(points, list(range(len(points))), 3)
