import itertools

import pytest

from mailsieve.operators import evaluation as ev


def _rows(tn, fp, fn, tp):
    return [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp


@pytest.mark.parametrize(
    "cells, positive, expected",
    [
        ((200, 24, 0, 276), "spam", (0.952, 0.92, 1.0, 0.9583333333333334)),
        ((262, 4, 0, 234), "spam", (0.992, 0.9831932773109243, 1.0, 0.9915254237288135)),
        ((233, 0, 0, 267), "spam", (1.0, 1.0, 1.0, 1.0)),
        ((1612, 12, 0, 1748), "ham", (0.99644128113879, 1.0, 0.9926108374384236, 0.996291718170581)),
        ((5, 3, 2, 7), "spam", (12 / 17, 7 / 10, 7 / 9, 2 * 0.7 * (7 / 9) / (0.7 + 7 / 9))),
        ((10, 0, 4, 0), "spam", (10 / 14, 0.0, 0.0, 0.0)),
    ],
)
def test_metric_goldens(spark, cells, positive, expected):
    df = spark.createDataFrame(_rows(*cells), "label int, prediction int")
    r = ev.metrics(df, positive=positive).first()
    assert (r.tn, r.fp, r.fn, r.tp) == cells
    assert r.n == sum(cells)
    assert (r.accuracy, r.precision, r.recall, r.f1) == pytest.approx(expected)


def test_empty_and_null_labels(spark):
    df = spark.createDataFrame([(None, 1), (None, 0)], "label int, prediction int")
    r = ev.metrics(df).first()
    assert r.n == 0 and r.accuracy == 0.0 and r.f1 == 0.0


def test_auc_matches_pair_count(spark):
    scores = [(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1), (1, 0.1), (0, 0.4), (1, None), (None, 0.3), (1, 2.0)]
    df = spark.createDataFrame(scores, "label int, score double")
    pos = [s for l, s in scores if l == 1 and s is not None]
    neg = [s for l, s in scores if l == 0 and s is not None]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg))
    r = ev.roc_auc(df).first()
    assert (r.n_pos, r.n_neg) == (len(pos), len(neg))
    assert r.auc == pytest.approx(wins / (len(pos) * len(neg)))
    approx = ev.approx_roc_auc(df).first()
    assert abs(approx.auc_est - r.auc) <= 0.005


def test_auc_many_ranges(spark, monkeypatch):
    import random

    from mailsieve.operators import batching

    monkeypatch.setattr(batching, "ROWS_PER_RANGE", 7)
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), float(rnd.randint(0, 40))) for _ in range(300)]
    df = spark.createDataFrame(rows, "label int, score double")
    by_score = ev.score_counts(df)
    ranked = batching.running_sum_before(by_score, "score", "neg", "neg_below", rows_per_range=7)
    got = {r.score: r.neg_below for r in ranked.collect()}
    for s in got:
        assert got[s] == sum(1 for l, x in rows if l == 0 and x < s)
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg))
    assert ev.roc_auc(df).first().auc == pytest.approx(wins / (len(pos) * len(neg)))


def test_rates_no_positive_predictions(spark):
    df = spark.createDataFrame(_rows(3, 0, 2, 0), "label int, prediction int")
    r = ev.metrics(df).select("precision", "recall", "f1").first()
    assert (r.precision, r.recall, r.f1) == (0.0, 0.0, 0.0)
