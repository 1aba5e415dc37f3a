import numpy as np
import pytest

from mailsieve.operators.features import featurize
from mailsieve.operators.naive_bayes import collect_model, nb_model, nb_state, predict_with
from mailsieve.operators.text_steps import TEXT_STEPS, featurize_steps
from mailsieve.operators import evaluation as ev
from mailsieve.plans import text_steps
from mailsieve.plans.naive_bayes import METRIC_COLS, nb_holdout_metrics
from mailsieve.plans.text import text_normalize
from mailsieve.sources.tables import messages
from reference_impls import hashed_vector


def dense(features):
    x = np.zeros(256)
    for f in features:
        x[f.idx] = f.val
    return x


def test_each_step_changes_the_words_that_are_hashed(spark):
    mail = spark.createDataFrame([(1, "The Mice were hopping; the CATS hopped"), (2, None), (3, "!!"), (4, "the")], "msg_id long, subject string")
    lexicon = spark.createDataFrame([("mouse",), ("cat",)], "lemma string")
    irregular = spark.createDataFrame([("mice", "mouse")], "form string, lemma string")
    found = {r.msg_id: r for r in featurize_steps(mail, "subject", lexicon, irregular, spark.createDataFrame([("the",), ("hop",)], "word string")).collect()}
    want = {
        "lower": ["the", "mice", "were", "hopping", "the", "cats", "hopped"],
        "lemma": ["the", "mouse", "were", "hopping", "the", "cat", "hopped"],
        "stem": ["the", "mous", "were", "hop", "the", "cat", "hop"],
        "stop": ["mous", "were", "cat"],
    }
    assert all(np.allclose(dense(found[1][step]), hashed_vector(want[step])) for step in TEXT_STEPS)
    assert all(found[k][step] == [] for k in (2, 3) for step in TEXT_STEPS) and found[4]["stop"] == [] != found[4]["stem"]


def test_comparison_agrees_with_the_plain_jobs(spark, sf001):
    rows = {(r.setting, r.model): r for r in text_steps.text_steps_comparison(spark, sf001).collect()}
    assert len(rows) == 16 and len({r.n for r in rows.values()}) == 1
    assert all(r.accuracy > 0.7 for (_, model), r in rows.items() if model in ("sgd", "pa"))
    counts = lambda r: [r[c] for c in METRIC_COLS]
    assert counts(rows["lower", "nb"]) == counts(nb_holdout_metrics(spark, sf001).first())
    normalised = messages(spark, sf001).filter("label is not null").select("msg_id", "corpus", "label").join(text_normalize(spark, sf001), "msg_id")
    features = featurize(normalised, "text").cache()
    model = collect_model(nb_model(nb_state(features.filter("corpus = 'train'"))))
    assert counts(rows["lemma", "nb"]) == counts(ev.metrics(predict_with(features.filter("corpus = 'holdout'"), model)).first())
