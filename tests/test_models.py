import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from mailsieve.operators.kmeans import assign_vectors, lloyd
from mailsieve.operators.naive_bayes import collect_model, nb_model, nb_state, nb_state_history, predict_with
from mailsieve.operators.sequential import LinearRule, Start, train_linear, whole_batches
from mailsieve.plans.common import featurised_holdout, featurised_training
from reference_impls import lloyd as lloyd_ref
from reference_impls import nb_scores, sgd_hinge


def _dense(features, n=256):
    x = np.zeros(n)
    for f in features:
        x[f.idx] = f.val
    return x


@pytest.fixture(scope="module")
def train_rows(spark, sf001):
    return featurised_training(spark, sf001).cache()


@pytest.fixture(scope="module")
def train_local(train_rows):
    rows = sorted(train_rows.collect(), key=lambda r: r.msg_id)
    return rows, np.array([_dense(r.features) for r in rows]), np.array([r.label for r in rows])


@pytest.mark.parametrize("alpha, fit_prior", [(1.0, True), (2.0, False)])
def test_naive_bayes_matches_reference(spark, sf001, train_rows, train_local, alpha, fit_prior):
    _, x, y = train_local
    holdout = featurised_holdout(spark, sf001).collect()
    hx = np.array([_dense(r.features) for r in holdout])
    expected = nb_scores(x, y, hx, alpha, fit_prior)
    model = collect_model(nb_model(nb_state(train_rows), alpha, fit_prior))
    hdf = featurised_holdout(spark, sf001)
    got = {r.msg_id: (r.score, r.prediction) for r in predict_with(hdf, model).collect()}
    for r, e in zip(holdout, expected):
        score, pred = got[r.msg_id]
        assert score == pytest.approx(e, rel=1e-9, abs=1e-9)
        assert pred == int(e > 0)


def test_nb_state_independent_of_batching(spark, sf001):
    small = nb_state_history(featurised_training(spark, sf001, batch_size=37))
    large = nb_state(featurised_training(spark, sf001, batch_size=500))
    last = small.filter(F.col("batch_id") == small.agg(F.max("batch_id")).first()[0]).drop("batch_id")
    assert sorted(last.collect()) == sorted(large.collect())
    # n_on and n_docs never decrease from one version to the next.
    hist = {(r.batch_id, r.label, r.idx): (r.n_on, r.n_docs) for r in small.collect()}
    for (b, lab, idx), v in hist.items():
        if b > 0:
            prev = hist[(b - 1, lab, idx)]
            assert v[0] >= prev[0] and v[1] >= prev[1]


def test_nb_single_class(spark):
    rows = spark.createDataFrame(
        [(1, [(3, 1.0)]), (1, [(4, 1.0)])], "label int, features array<struct<idx:int,val:double>>"
    )
    model = collect_model(nb_model(nb_state(rows)))
    assert model.only_class == 1 and model.bias is None
    pred = predict_with(rows, model).collect()
    assert all(r.prediction == 1 and r.score is None for r in pred)


@pytest.mark.parametrize(
    "rule, kwargs",
    [
        (LinearRule(kind="hinge"), {}),
        (LinearRule(kind="perceptron", learning_rate="constant", eta0=1.0), {"loss": "perceptron", "eta0": 1.0}),
        (LinearRule(kind="pa", c=1.0), {"pa": True, "c": 1.0}),
    ],
)
def test_linear_single_range_matches_row_by_row(train_rows, train_local, rule, kwargs):
    _, x, y = train_local
    w_ref, b_ref = sgd_hinge(x, y, **kwargs)
    versions = train_linear(train_rows, rule, batches_per_range=1000)
    last = versions.orderBy(F.col("batch_id").desc()).first()
    assert np.allclose(np.array(last.weights), w_ref, atol=1e-6)
    assert last.bias == pytest.approx(b_ref, abs=1e-6)
    assert versions.count() == train_rows.select("batch_id").distinct().count()


def test_long_range_is_read_batch_by_batch(spark, train_rows):
    read = []

    def chunks():
        for k in range(100):
            read.append(k)
            yield pd.DataFrame({"range": 0, "batch_id": [k, k, k + 1], "row": [3 * k, 3 * k + 1, 3 * k + 2]})

    batches = whole_batches(chunks())
    assert [next(batches)[2]["row"].tolist() for _ in range(3)] == [[0, 1], [2, 3, 4], [5, 6, 7]] and len(read) <= 4
    # Batches that go over several chunks give the same models.
    train = lambda: train_linear(train_rows, LinearRule(kind="pa"), batches_per_range=1000).orderBy("batch_id").collect()
    whole = train()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        assert train() == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_linear_ranges_average_by_rows(train_rows):
    one = train_linear(train_rows, LinearRule(kind="pa"), batches_per_range=3)
    rows = one.orderBy("batch_id").collect()
    assert rows[-1].rows_seen == train_rows.count()
    assert all(len(r.weights) == 256 for r in rows)


def test_lloyd_matches_reference(spark):
    rng = np.random.default_rng(7)
    pts = np.vstack([rng.normal(c, 0.3, size=(40, 5)) for c in (0, 3, 6)])
    rows = [(i, pts[i].tolist(), i % 3) for i in range(len(pts))]
    rows.append((999, None, 1))
    df = spark.createDataFrame(rows, "vec_id long, vec array<double>, label int")
    centers, _ = lloyd(df, "vec_id", "vec", 3)
    got = {r.vec_id: r.cluster for r in assign_vectors(df, centers, "vec_id", "vec", ["label"]).collect()}
    expected = lloyd_ref(pts, list(range(len(pts))), 3)
    assert got[999] is None
    assert {k: v for k, v in got.items() if k != 999} == expected


def test_versions_are_means_of_a_wave_and_stay_when_rows_are_added(train_rows, train_local):
    ids, x, y = train_local
    rule = LinearRule(kind="pa")
    whole = {r.batch_id: r for r in train_linear(train_rows, rule, batches_per_range=4).collect()}
    part = {r.batch_id: r for r in train_linear(train_rows.filter("batch_id < 6"), rule, batches_per_range=4).collect()}
    assert sorted(part) == list(range(6)) and len(whole) > 8
    assert all(np.allclose(part[b].weights, whole[b].weights, atol=1e-12) for b in part)
    # Range 1 goes on from range 0, so it equals one pass in order.  Range 2 starts from the end of range 0 too.
    model = lambda *parts: sgd_hinge(np.concatenate([x[p] for p in parts]), np.concatenate([y[p] for p in parts]), pa=True, c=1.0)
    assert np.allclose(whole[5].weights, model(slice(600))[0], atol=1e-9) and whole[5].rows_seen == 600
    first, second, n = model(slice(800)), model(slice(400), slice(800, 900)), len(x[800:900])
    assert np.allclose(whole[8].weights, (400 * first[0] + n * second[0]) / (400 + n), atol=1e-9)
    assert whole[8].bias == pytest.approx((400 * first[1] + n * second[1]) / (400 + n)) and whole[8].rows_seen == 800 + n


def test_waves_continue_from_any_version(train_rows):
    rule = LinearRule(kind="hinge")
    whole = {r.batch_id: r for r in train_linear(train_rows, rule, batches_per_range=1).collect()}
    for last in (0, 2, 4):  # the ends of two waves, and the middle of the third
        rest = train_linear(train_rows.filter(F.col("batch_id") > last), rule, batches_per_range=1, start=Start(last, whole[last])).collect()
        assert sorted(r.batch_id for r in rest) == [b for b in sorted(whole) if b > last]
        assert all(np.allclose(r.weights, whole[r.batch_id].weights, atol=1e-9) and r.rows_seen == whole[r.batch_id].rows_seen for r in rest)
