"""Physical-plan properties the jobs rely on at scale."""

from mailsieve.plans import features, naive_bayes, text
from mailsieve.plans.common import featurised_holdout


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_featurising_is_narrow(spark, sf001):
    plan = _plan(features.hash_features(spark, sf001))
    assert "Exchange" not in plan
    assert "ArrowEvalPython" in plan
    assert "ReadSchema: struct<msg_id:bigint,subject:string>" in plan


def test_holdout_filter_reaches_the_scan(spark, sf001):
    plan = _plan(featurised_holdout(spark, sf001))
    assert "PushedFilters: [IsNotNull(corpus), EqualTo(corpus,holdout)]" in plan
    assert "message:string" not in plan


def test_state_aggregates_partially(spark, sf001):
    plan = _plan(naive_bayes.nb_state_query(spark, sf001))
    assert "HashAggregate" in plan and "partial_count" in plan


def test_distinct_terms_merge_sketches_map_side(spark, sf001):
    plan = _plan(text.approx_distinct_terms(spark, sf001))
    assert "partial_approx_count_distinct" in plan


def test_learning_curves_pair_nothing(spark, sf001):
    plan = _plan(naive_bayes.nb_learning_curve(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "MapInPandas" in plan
