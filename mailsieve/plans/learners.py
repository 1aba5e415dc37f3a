"""Queries of the order-dependent learners: SGD, perceptron, passive-aggressive and k-means."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mailsieve.operators import evaluation as ev
from mailsieve.operators.features import feature_settings
from mailsieve.operators.kmeans import assign_sparse, assign_vectors, lloyd, two_seeds
from mailsieve.operators.minibatch_kmeans import train_kmeans
from mailsieve.operators.sequential import BATCHES_PER_RANGE, LinearRule, linear_score, train_linear
from mailsieve.plans.common import (
    DEFAULT_BATCH_SIZE,
    featurised_holdout,
    featurised_training,
    featurised_training_rows,
)
from mailsieve.session import cut_lineage
from mailsieve.sources.model_store import ModelStore
from mailsieve.sources.tables import read_table


HINGE = LinearRule(kind="hinge", learning_rate="optimal")
PERCEPTRON = LinearRule(kind="perceptron", learning_rate="constant", eta0=1.0)
PASSIVE_AGGRESSIVE = LinearRule(kind="pa", c=1.0)


def final_row(versions: DataFrame) -> Row:
    """The newest version row (model-sized)."""
    return versions.orderBy(F.col("batch_id").desc()).first()


def predict_linear(df: DataFrame, weights: list[float], bias: float, features: str = "features") -> DataFrame:
    w = F.array(*[F.lit(float(x)) for x in weights])
    score = linear_score(F.col(features), w, F.lit(float(bias)))
    return df.withColumn("score", score).withColumn("prediction", (F.col("score") > 0).cast("int"))


def linear_versions(
    spark: SparkSession,
    data_dir: str,
    rule: LinearRule,
    model: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    text_col: str = "subject",
    batches_per_range: int = BATCHES_PER_RANGE,
    train: DataFrame | None = None,
) -> DataFrame:
    """Train batch by batch and store one model version per batch; returns the stored versions."""
    if train is None:
        train = featurised_training(spark, data_dir, batch_size, text_col)
    versions = train_linear(train, rule, batches_per_range=batches_per_range)
    store = ModelStore.for_session(spark, f"{model}-{batch_size}-{text_col}")
    store.write_versions(
        model,
        versions.select("batch_id", "weights", "bias", "t", "rows_seen"),
        version_col="batch_id",
        settings=feature_settings(text_col),
    )
    return store.read_all(model)


def linear_report(spark: SparkSession, data_dir: str, rule: LinearRule, model: str, text_col: str = "subject") -> DataFrame:
    """Final weights and intercept with labelled-holdout counts, accuracy and F1."""
    last = final_row(linear_versions(spark, data_dir, rule, model, text_col=text_col))
    holdout = featurised_holdout(spark, data_dir, text_col)
    counts = ev.metrics(predict_linear(holdout, last["weights"], last["bias"]))
    return counts.select(
        F.array(*[F.lit(float(x)) for x in last["weights"]]).alias("weights"),
        F.lit(float(last["bias"])).alias("intercept"),
        "n", "tn", "fp", "fn", "tp", "accuracy", "f1",
    )


def sgd_hinge_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear_report(spark, data_dir, HINGE, "sgd")


def sgd_perceptron_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear_report(spark, data_dir, PERCEPTRON, "sgd_perceptron")


def passive_aggressive_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear_report(spark, data_dir, PASSIVE_AGGRESSIVE, "pa")


def kmeans_versions(
    spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE, text_col: str = "subject",
) -> DataFrame:
    """Mini-batch k-means (k = 2) seeded from the first batch; one stored centre version per batch."""
    train = cut_lineage(featurised_training(spark, data_dir, batch_size, text_col))
    first_batch = train.filter(F.col("batch_id") == 0)
    seeds = two_seeds(first_batch)
    versions = train_kmeans(train, seeds)
    store = ModelStore.for_session(spark, f"kmeans-{batch_size}-{text_col}")
    store.write_versions(
        "kmeans",
        versions.select("batch_id", "cluster", "n", "center", "n_ham", "n_spam", "rows_seen"),
        version_col="batch_id",
        settings=feature_settings(text_col),
    )
    return store.read_all("kmeans")


def kmeans_train(spark: SparkSession, data_dir: str) -> DataFrame:
    versions = kmeans_versions(spark, data_dir)
    last = versions.agg(F.max("batch_id")).first()[0]
    return versions.filter(F.col("batch_id") == last).select(
        F.col("cluster").cast("int"), F.col("n").cast("long"), "center"
    )


def _seeded(spark: SparkSession, data_dir: str):
    train = featurised_training_rows(spark, data_dir).cache()
    return train, two_seeds(train)


def kmeans_seeded_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holdout message assigned to the nearer of two deterministic centres."""
    _, seeds = _seeded(spark, data_dir)
    holdout = featurised_holdout(spark, data_dir, labelled_only=False)
    return assign_sparse(holdout, seeds).select("msg_id", "cluster", "sq_dist")


def kmeans_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster and in total: rows assigned and minus the sum of squared distances."""
    assigned = kmeans_seeded_assign(spark, data_dir)
    per_cluster = assigned.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("sq_dist").alias("s"))
    clusters = spark.range(2).select(F.col("id").cast("int").alias("cluster"))
    rows = clusters.join(per_cluster, "cluster", "left").select(
        "cluster", F.coalesce("n", F.lit(0)).cast("long").alias("n"), (-F.coalesce("s", F.lit(0.0))).alias("score")
    )
    total = rows.agg(F.sum("n").alias("n"), F.sum("score").alias("score")).select(
        F.lit(None).cast("int").alias("cluster"), F.col("n").cast("long"), "score"
    )
    return rows.unionByName(total)


def cluster_labels(assigned_train: DataFrame, k: int = 2) -> list[int]:
    """Majority training label per cluster; ties and empty clusters give 0 (ham)."""
    counts = {
        (r["cluster"], r["label"]): r["n"]
        for r in assigned_train.groupBy("cluster", "label").agg(F.count("*").alias("n")).collect()
    }
    return [1 if counts.get((j, 1), 0) > counts.get((j, 0), 0) else 0 for j in range(k)]


def cluster_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters mapped to their majority training label, then scored on the labelled holdout."""
    train, seeds = _seeded(spark, data_dir)
    labels = cluster_labels(assign_sparse(train, seeds))
    holdout = assign_sparse(featurised_holdout(spark, data_dir), seeds)
    mapping = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("cluster") + 1)
    counts = ev.metrics(holdout.withColumn("prediction", mapping))
    return counts.select(
        F.lit(labels[0]).cast("int").alias("label0"),
        F.lit(labels[1]).cast("int").alias("label1"),
        "n", "tn", "fp", "fn", "tp", "accuracy", "f1",
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy, precision, recall and F1 of the four models in one long table.

    Training rows and the labelled holdout are featurised once and shared by all four models, which train side by side.
    """
    from mailsieve.operators.naive_bayes import collect_model, nb_model, nb_state, predict_with

    metric_cols = ["accuracy", "precision", "recall", "f1"]
    train = cut_lineage(featurised_training(spark, data_dir))
    holdout = cut_lineage(featurised_holdout(spark, data_dir))

    def linear(rule, name):
        last = final_row(linear_versions(spark, data_dir, rule, name, train=train))
        return ev.metrics(predict_linear(holdout, last["weights"], last["bias"]))

    def kmeans():
        seeds = two_seeds(train)
        labels = cluster_labels(assign_sparse(train, seeds))
        assigned = assign_sparse(holdout, seeds)
        return ev.metrics(
            assigned.withColumn("prediction", F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("cluster") + 1))
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        parts = {
            "nb": pool.submit(lambda: ev.metrics(predict_with(holdout, collect_model(nb_model(nb_state(train)))))),
            "sgd": pool.submit(linear, HINGE, "sgd"),
            "pa": pool.submit(linear, PASSIVE_AGGRESSIVE, "pa"),
            "kmeans": pool.submit(kmeans),
        }
    out = None
    for name, job in parts.items():
        df = job.result()
        long_form = df.select(
            F.lit(name).alias("model"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metric_cols])).alias("e"),
        ).select("model", "e.metric", "e.value")
        out = long_form if out is None else out.unionByName(long_form)
    return out


def embedding_clusters(spark: SparkSession, data_dir: str, k: int = 10, max_rounds: int = 50) -> DataFrame:
    """k-means on dense embeddings from farthest-point seeds; each row with its cluster's majority label."""
    emb = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vec"), "label"
    )
    emb = cut_lineage(emb)
    centers, _ = lloyd(emb, "vec_id", "vec", k, max_rounds)
    assigned = assign_vectors(emb, centers, "vec_id", "vec", ["label"])
    counts = assigned.filter(F.col("label").isNotNull() & F.col("cluster").isNotNull()).groupBy("cluster", "label").agg(F.count("*").alias("n"))
    majority = counts.groupBy("cluster").agg(
        F.max(F.struct(F.col("n"), (-F.col("label")).alias("neg_label"))).alias("best")
    ).select("cluster", (-F.col("best.neg_label")).cast("int").alias("majority"))
    return assigned.join(majority, "cluster", "left").select(
        "vec_id", "cluster", F.col("label").cast("int"), "majority"
    )



def shard_agreement(spark: SparkSession, data_dir: str, range_lengths: tuple[int, ...] = (5, 10, 20, 40)) -> DataFrame:
    """SGD and passive-aggressive trained on the same batches, cut into ranges of several lengths (in batches).

    One row per (model, range_length): L2 distance of the final weights and intercept from the model of the longest ranges,
    and holdout accuracy, to choose how far a large run can be split before averaging costs quality.
    """
    train = cut_lineage(featurised_training(spark, data_dir))
    holdout = cut_lineage(featurised_holdout(spark, data_dir))
    lengths = sorted(set(range_lengths), reverse=True)

    def fit(job: tuple[str, LinearRule, int]) -> tuple[str, int, np.ndarray, float, float]:
        name, rule, length = job
        last = final_row(train_linear(train, rule, batches_per_range=length))
        accuracy = ev.metrics(predict_linear(holdout, last["weights"], last["bias"])).select("accuracy").first()[0]
        return name, length, np.asarray(last["weights"]), float(last["bias"]), float(accuracy)

    # Every (model, length) pair trains independently; their jobs run side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        fitted = list(pool.map(fit, [(name, rule, length) for name, rule in (("sgd", HINGE), ("pa", PASSIVE_AGGRESSIVE)) for length in lengths]))
    longest = {name: (w, b) for name, length, w, b, _ in fitted if length == lengths[0]}
    out = [
        (name, length, float(np.linalg.norm(w - longest[name][0])), abs(b - longest[name][1]), accuracy)
        for name, length, w, b, accuracy in fitted
    ]
    return spark.createDataFrame(out, "model string, range_length int, weight_distance double, intercept_distance double, accuracy double")
