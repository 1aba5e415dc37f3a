import pytest

from mailsieve.operators.kmeans import assign_sparse, two_seeds

SLOT = '{"feature0": "s", "feature1": NaN, "feature2": "spam"}'


def test_cluster_ties_are_not_decided_by_rounding(spark):
    third = 3 ** -0.5
    rows = [(1, [(0, 1.0)]), (2, [(5, 0.6), (6, 0.8)]), (3, [(7, third), (8, third), (9, third)]), (4, [(5, 1.0)])]
    df = spark.createDataFrame(rows, "msg_id long, features array<struct<idx: int, val: double>>")
    seeds = two_seeds(df, n_features=16)
    assert seeds[1][5] == 0.6  # all are equally far from the first; the smallest msg_id counts
    found = {r.msg_id: r.cluster for r in assign_sparse(df, seeds).collect()}
    assert found == {1: 0, 2: 1, 3: 0, 4: 1}
