"""Laws that hold between queries: breakdowns add up, shared models agree, learners reach their floors."""

import pytest
from pyspark.sql import functions as F

from mailsieve.plans import learners, naive_bayes

COUNTS = ["n", "tn", "fp", "fn", "tp"]


@pytest.fixture(scope="module")
def nb_metrics(spark, sf001):
    return naive_bayes.nb_holdout_metrics(spark, sf001).first()


def test_breakdowns_add_up(spark, sf001, nb_metrics):
    boxes = naive_bayes.mailbox_metrics(spark, sf001).agg(*[F.sum(c).alias(c) for c in COUNTS]).first()
    assert [boxes[c] for c in COUNTS] == [nb_metrics[c] for c in COUNTS]
    pvt = {r.class_name: r for r in naive_bayes.predicted_vs_true(spark, sf001).collect()}
    assert pvt["ham"].true_n + pvt["spam"].true_n == pvt["ham"].predicted_n + pvt["spam"].predicted_n == nb_metrics.n
    assert pvt["spam"].true_n == nb_metrics.fn + nb_metrics.tp


def test_model_comparison_agrees_with_its_parts(spark, sf001, nb_metrics):
    table = {(r.model, r.metric): r.value for r in learners.model_comparison(spark, sf001).collect()}
    assert len(table) == 16
    for metric in ("accuracy", "precision", "recall", "f1"):
        assert table[("nb", metric)] == pytest.approx(nb_metrics[metric])
    agreement = learners.cluster_label_agreement(spark, sf001).first()
    assert table[("kmeans", "accuracy")] == pytest.approx(agreement.accuracy)
    assert table[("kmeans", "f1")] == pytest.approx(agreement.f1)
    assert table[("sgd", "accuracy")] >= 0.8 and table[("pa", "accuracy")] >= 0.8


def test_linear_floors(spark, sf001):
    for rule, name in ((learners.HINGE, "sgd"), (learners.PERCEPTRON, "sgd_perceptron"), (learners.PASSIVE_AGGRESSIVE, "pa")):
        r = learners.linear_report(spark, sf001, rule, name).first()
        assert r.tn + r.fp + r.fn + r.tp == r.n
        assert r.accuracy >= 0.8
    pa_message = learners.linear_report(spark, sf001, learners.PASSIVE_AGGRESSIVE, "pa", text_col="message").first()
    assert pa_message.accuracy >= 0.9


def test_kmeans_score_totals(spark, sf001):
    rows = learners.kmeans_score(spark, sf001).collect()
    clusters = [r for r in rows if r.cluster is not None]
    total = [r for r in rows if r.cluster is None][0]
    assert sorted(r.cluster for r in clusters) == [0, 1]
    assert total.n == sum(r.n for r in clusters)
    assert total.score == pytest.approx(sum(r.score for r in clusters))
    assert all(r.score <= 0 for r in rows)


def test_parameter_sweep_defaults_match_holdout_metrics(spark, sf001, nb_metrics):
    sweep = {r.run_id: r for r in naive_bayes.parameter_sweep(spark, sf001).collect()}
    runs = spark.read.parquet(f"{sf001}/runs.parquet").filter("kind = 'holdout_curve' AND model = 'nb'").collect()
    assert set(sweep) == {r.run_id for r in runs}
    for r in runs:
        if r.alpha == 1.0 and r.fit_prior and not r.stop_words and r.text_col == "subject":
            assert [sweep[r.run_id][c] for c in COUNTS] == [nb_metrics[c] for c in COUNTS]


def test_shard_agreement(spark, sf001):
    rows = learners.shard_agreement(spark, sf001, range_lengths=(2, 4)).collect()
    assert {(r.model, r.range_length) for r in rows} == {(m, length) for m in ("sgd", "pa") for length in (2, 4)}
    for r in rows:
        assert r.accuracy > 0.7 and (r.weight_distance == r.intercept_distance == 0.0) == (r.range_length == 4)
