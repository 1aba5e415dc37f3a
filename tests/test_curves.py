import pytest
from mailsieve.operators.naive_bayes import nb_state_history
from mailsieve.plans import naive_bayes


def test_batch_size_sweep_aligns_on_rows_seen(spark, sf001):
    sweep = naive_bayes.batch_size_sweep(spark, sf001).collect()
    by_rows = {}
    for r in sweep:
        by_rows.setdefault(r.rows_seen, set()).add(round(r.accuracy, 12))
    assert all(len(v) == 1 for v in by_rows.values())
    assert {r.batch_size for r in sweep} == {50, 100, 500}


def test_milestones_match_curve(spark, sf001):
    curve = {r.batch_id: r.accuracy for r in naive_bayes.nb_learning_curve(spark, sf001).collect()}
    miles = {r.k: r for r in naive_bayes.milestone_metrics(spark, sf001, milestones=(1, 3, 10_000)).collect()}
    assert set(miles) == {1, 3}
    for k, r in miles.items():
        assert r.accuracy == pytest.approx(curve[k - 1])
        assert r.tn + r.fp + r.fn + r.tp == r.n


def test_milestones_learn_no_batch_after_the_last_of_them(spark, tmp_path, monkeypatch):
    mail = [(i, "holdout" if i % 5 == 0 else "train", f"word{i % 7} offer", "text", "spam" if i % 2 else "ham") for i in range(100)]
    spark.createDataFrame(mail, "msg_id long, corpus string, subject string, message string, spam_ham string").write.parquet(f"{tmp_path}/mail_messages.parquet")
    learnt = []

    def history(train):
        learnt.extend(r.batch_id for r in train.select("batch_id").distinct().collect())
        return nb_state_history(train)

    monkeypatch.setattr(naive_bayes, "nb_state_history", history)
    assert sorted(r.k for r in naive_bayes.milestone_metrics(spark, str(tmp_path), 10, (1, 3, 50)).collect()) == [1, 3]
    assert sorted(learnt) == list(range(8))
    learnt.clear()
    assert sorted(r.k for r in naive_bayes.milestone_metrics(spark, str(tmp_path), 10, (1, 3)).collect()) == [1, 3]
    assert sorted(learnt) == [0, 1, 2]
