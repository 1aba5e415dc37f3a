"""Compare how far lemmas, stems and stop words help each of the four models."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.operators import evaluation as ev
from mailsieve.operators.batching import assign_batches
from mailsieve.operators.features import feature_settings
from mailsieve.operators.kmeans import two_seeds
from mailsieve.operators.minibatch_kmeans import train_kmeans
from mailsieve.operators.naive_bayes import nb_state
from mailsieve.operators.sequential import train_linear
from mailsieve.operators.text_steps import TEXT_STEPS, featurize_steps
from mailsieve.plans.common import DEFAULT_BATCH_SIZE, stop_word_table
from mailsieve.plans.experiments import score_with_store
from mailsieve.plans.learners import HINGE, PASSIVE_AGGRESSIVE
from mailsieve.session import written
from mailsieve.sources.model_store import VERSION, ModelStore
from mailsieve.sources.tables import TRAIN, messages, read_table

METRIC_COLS = ["n", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1"]


def labelled_text_steps(spark: SparkSession, data_dir: str, text_col: str) -> DataFrame:
    """All labelled mail as ``msg_id, corpus, label`` with a feature vector for each text setting."""
    rows = messages(spark, data_dir).filter("label is not null").select("msg_id", "corpus", "label", text_col)
    lists = [read_table(spark, data_dir, name) for name in ("lexicon", "irregular_forms")]
    return featurize_steps(rows, text_col, *lists, stop_word_table(spark, data_dir)).drop(text_col)


def train_and_store(train: DataFrame, store: ModelStore, settings: dict) -> None:
    """Train the four models on ``train`` (msg_id, batch_id, label, features) and store the last version of each."""
    last = train.agg(F.max("batch_id")).first()[0]
    if last is None:
        return
    newest = lambda versions: versions.filter(F.col("batch_id") == last).drop("batch_id", "rows_seen")
    states = {
        "nb": nb_state(train),
        "sgd": newest(train_linear(train, HINGE)),
        "pa": newest(train_linear(train, PASSIVE_AGGRESSIVE)),
        "kmeans": newest(train_kmeans(train, two_seeds(train.filter("batch_id = 0")))),
    }
    for model, state in states.items():
        store.write_versions(model, state.withColumn(VERSION, F.lit(last)), settings=settings)


def text_steps_comparison(spark: SparkSession, data_dir: str, text_col: str = "subject") -> DataFrame:
    """Holdout metrics of the four models on lower-cased words, their lemmas, their stems, and stems without stop words.

    All settings come from one join of the mail with a dictionary of its distinct words, and train on the same batches.
    The models are stored with their text setting, and each refuses features made with another one.
    """
    mail = written(labelled_text_steps(spark, data_dir, text_col), "text-steps")
    train = written(assign_batches(mail.filter(F.col("corpus") == TRAIN), DEFAULT_BATCH_SIZE), "text-step-batches")
    holdout = mail.filter(F.col("corpus") != TRAIN)

    def evaluate(step: str) -> DataFrame:
        settings = feature_settings(text_col, text_steps=step)
        store = ModelStore.for_session(spark, f"text-steps-{step}")
        train_and_store(train.select("msg_id", "batch_id", "label", F.col(step).alias("features")), store, settings)
        scored = score_with_store(holdout.select("msg_id", "label", F.col(step).alias("features")), store, settings)
        return ev.metrics(scored, ["model"]).select(F.lit(step).alias("setting"), "model", *METRIC_COLS)

    # The settings are independent, so their jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(TEXT_STEPS)) as pool:
        return reduce(DataFrame.unionByName, pool.map(evaluate, TEXT_STEPS))
