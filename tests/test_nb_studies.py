import math
import random
from collections import Counter

import numpy as np
import pytest

from mailsieve.operators.ranks import largest_at
from mailsieve.operators.vocabulary_nb import predict_by_terms, term_state
from mailsieve.plans import nb_studies
from mailsieve.plans.common import featurised_holdout, featurised_training
from mailsieve.plans.features import vocabulary_fit
from mailsieve.plans.naive_bayes import nb_predictions
from mailsieve.sources.tables import labelled_holdout, training_candidates
from reference_impls import nb_scores, tokens


def test_ranks_match_sorting(spark):
    rng = random.Random(1)
    values = [rng.choice([rng.gauss(0, 1e-6), rng.gauss(0, 1e6), 3.0, 3.0 + 1e-12]) for _ in range(500)]
    rows = spark.createDataFrame([(v,) for v in [*values, None]], "score double")
    ranks = [1, 2, 120, 250, 251, 499, 500]
    assert largest_at(rows, "score", ranks, bins=7) == [sorted(values, reverse=True)[k - 1] for k in ranks]
    with pytest.raises(ValueError):
        largest_at(rows, "score", [501])


def test_vocabulary_scores_match_dense_matrices(spark, sf0001):
    terms = lambda text: {t.lower() for t in tokens(text) if len(t.lower()) > 1}
    train = [(terms(r.subject), r.label) for r in training_candidates(spark, sf0001).collect()]
    held = labelled_holdout(spark, sf0001).collect()
    vocabulary = sorted(set().union(*(t for t, _ in train)))
    on = lambda sets: np.array([[term in s for term in vocabulary] for s in sets])
    want = nb_scores(on([t for t, _ in train]), [label for _, label in train], on([terms(r.subject) for r in held]))
    state = term_state(training_candidates(spark, sf0001)).cache()
    found = {r.msg_id: r for r in predict_by_terms(labelled_holdout(spark, sf0001), state).collect()}
    assert np.allclose([found[r.msg_id].score for r in held], want, atol=1e-9)
    metrics = nb_studies.vocabulary_nb_metrics(spark, sf0001).first()
    right = sum((score > 0) == r.label for score, r in zip(want, held, strict=True))
    assert (metrics.terms, metrics.n, metrics.tn + metrics.tp) == (vocabulary_fit(spark, sf0001).count(), len(held), right)
    one_class = predict_by_terms(labelled_holdout(spark, sf0001), term_state(training_candidates(spark, sf0001).filter("label = 1")))
    assert {(r.prediction, r.score) for r in one_class.collect()} == {(1, None)}


def test_cutoffs_match_a_search_over_all_scores(spark, sf001):
    train = featurised_training(spark, sf001).collect()
    dense = lambda rows: np.array([np.bincount([f.idx for f in r.features], [f.val for f in r.features], 256) if r.features else np.zeros(256) for r in rows])
    labels = np.array([r.label for r in train])
    ham = nb_scores(dense(train), labels, dense([r for r in train if r.label == 0]))
    held = {r.msg_id: r for r in nb_predictions(spark, sf001).collect() if r.label is not None}
    shares = [1, 10, 50, 1000]
    rows = {r.ham_per_1000: r for r in nb_studies.spam_cutoff(spark, sf001, shares).collect()}
    for share in shares:
        higher = lambda cutoff: (ham - cutoff >= 1e-9).sum()
        want = min(c for c in ham if higher(c) * 1000 <= share * len(ham))
        found = rows[share]
        assert math.isclose(found.cutoff, want, abs_tol=1e-9)
        cells = Counter((r.label, int(r.score - want >= 1e-9)) for r in held.values())
        assert [found.tn, found.fp, found.fn, found.tp] == [cells[0, 0], cells[0, 1], cells[1, 0], cells[1, 1]]


def test_drift_matches_a_replay(spark, sf001):
    on = lambda r: {f.idx for f in r.features if f.val > 0}
    needed = Counter(b for r in featurised_holdout(spark, sf001, labelled_only=False).collect() for b in on(r))
    unseen_by_rows = {}
    for size in (100, 300):
        seen, want = set(), {}
        for r in sorted(featurised_training(spark, sf001, size).collect(), key=lambda r: r.seq):
            seen |= on(r)
            want[r.batch_id] = (r.seq + 1, sum(n for b, n in needed.items() if b not in seen))
        rows = nb_studies.holdout_drift(spark, sf001, size).collect()
        assert {r.batch_id: (r.rows_seen, r.unseen) for r in rows} == want and {r.on_buckets for r in rows} == {sum(needed.values())}
        for r in rows:
            assert unseen_by_rows.setdefault(r.rows_seen, r.unseen) == r.unseen
