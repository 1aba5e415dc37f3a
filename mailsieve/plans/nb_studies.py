"""Studies of the Naive Bayes filter: whole vocabularies, cut-offs that spare ham, and drift of the mail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.operators import evaluation as ev
from mailsieve.operators.features import featurize, on_buckets
from mailsieve.operators.naive_bayes import collect_model, nb_model, nb_state, predict_with
from mailsieve.operators.ranks import largest_at
from mailsieve.operators.vocabulary_nb import predict_by_terms, term_state
from mailsieve.plans.common import DEFAULT_BATCH_SIZE, featurised_holdout, featurised_training
from mailsieve.plans.naive_bayes import METRIC_COLS
from mailsieve.session import written
from mailsieve.sources.model_store import ModelStore
from mailsieve.sources.tables import TRAIN, labelled_holdout, messages, training_candidates

EQUAL_SCORES = 1e-9  # scores that differ by less are the same but for rounding


def vocabulary_nb_metrics(spark: SparkSession, data_dir: str, text_col: str = "subject") -> DataFrame:
    """Holdout metrics of Naive Bayes on all terms of the training subjects, beside the number of ``terms``.

    The vocabulary is stored with the model, as its key.
    """
    store = ModelStore.for_session(spark, "vocabulary-nb")
    state = term_state(training_candidates(spark, data_dir), text_col)
    store.write_versions("nb-terms", state.withColumn("version", F.lit(0)), settings={"text_col": text_col, "features": "terms"})
    model = store.read_latest("nb-terms", settings={"text_col": text_col, "features": "terms"})
    found = ev.metrics(predict_by_terms(labelled_holdout(spark, data_dir), model, text_col=text_col))
    return found.select(F.lit(model.count()).cast("long").alias("terms"), *METRIC_COLS)


def spam_cutoff(spark: SparkSession, data_dir: str, ham_per_1000: Sequence[int] = (1, 10, 50)) -> DataFrame:
    """Score cut-offs that block at most the given shares of training ham, and what they do to the holdout.

    Each ``cutoff`` is the smallest score of a ham message such that at most ``ham_per_1000`` in 1000 score higher.
    A message counts as spam when its score is above the cut-off.
    """
    mail = featurize(messages(spark, data_dir).filter("label is not null").select("msg_id", "corpus", "label", "subject")).drop("subject")
    mail = written(mail, "labelled-features")
    model = collect_model(nb_model(nb_state(mail.filter(F.col("corpus") == TRAIN))))
    columns = ["ham_per_1000", "cutoff", *(c for c in METRIC_COLS if c != "accuracy")]
    if model["only_class"] is not None:
        counts = ", ".join(f"{c} long" for c in ev.COUNT_COLS)
        return spark.createDataFrame([], f"ham_per_1000 int, cutoff double, {counts}, precision double, recall double, f1 double")
    scored = written(predict_with(mail, model).select("corpus", "label", "score"), "training-scores")
    ham = scored.filter((F.col("corpus") == TRAIN) & (F.col("label") == 0))
    ranks = [min(allowed * model["n0"] // 1000 + 1, model["n0"]) for allowed in ham_per_1000]
    first_spared = largest_at(ham, "score", ranks)
    # Scores equal to the first one spared but for rounding are spared too.
    cutoffs = ham.agg(*(F.min(F.when(F.col("score") > score - EQUAL_SCORES, F.col("score"))) for score in first_spared)).first()
    choices = F.array(*(F.struct(F.lit(int(share)).alias("ham_per_1000"), F.lit(cutoff).alias("cutoff")) for share, cutoff in zip(ham_per_1000, cutoffs, strict=True)))
    holdout = scored.filter(F.col("corpus") != TRAIN).select("label", "score", F.explode(choices).alias("choice")).select("label", "score", "choice.*")
    blocked = holdout.withColumn("prediction", (F.col("score") - F.col("cutoff") >= EQUAL_SCORES).cast("int"))
    return ev.metrics(blocked, ["ham_per_1000", "cutoff"]).select(*columns)


def holdout_drift(spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE, text_col: str = "subject") -> DataFrame:
    """After each training batch, how many of the holdout's on-buckets no training row has had on so far.

    One row for each bucket tells when it was first seen and how often the holdout needs it; no model history is built.
    """
    train = written(featurised_training(spark, data_dir, batch_size, text_col), "training-features")
    holdout = featurised_holdout(spark, data_dir, text_col, labelled_only=False)
    bucket = lambda *columns: (*columns, F.explode(on_buckets(F.col("features"))).alias("idx"))
    first_seen = train.select(*bucket("batch_id")).groupBy("idx").agg(F.min("batch_id").alias("batch_id"))
    needed = holdout.select(*bucket()).groupBy("idx").agg(F.count("*").alias("pairs"))
    # As many rows as there are buckets, however large the mail.
    met = needed.join(first_seen, "idx", "left").groupBy("batch_id").agg(F.sum("pairs").alias("pairs")).collect()
    total = sum(row["pairs"] for row in met)
    seen = sum((F.when(F.col("batch_id") >= row["batch_id"], row["pairs"]).otherwise(0) for row in met if row["batch_id"] is not None), F.lit(0))
    batches = train.groupBy("batch_id").agg((F.max("seq") + 1).cast("long").alias("rows_seen"))
    drift = batches.select("batch_id", "rows_seen", F.lit(total).cast("long").alias("on_buckets"), (F.lit(total) - seen).cast("long").alias("unseen"))
    return drift.select("*", ev.safe_div(F.col("unseen"), F.col("on_buckets")).alias("unseen_share"))
