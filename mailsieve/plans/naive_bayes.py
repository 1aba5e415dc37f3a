"""Naive Bayes queries: state, predictions, holdout metrics, curves and breakdowns."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.functions.hashing import N_FEATURES
from mailsieve.operators import evaluation as ev
from mailsieve.operators.features import featurize, on_buckets
from mailsieve.operators.naive_bayes import (
    collect_model,
    nb_model,
    nb_state,
    nb_state_history,
    predict_with,
)
from mailsieve.operators.shipping import LinearVersions, version_counts
from mailsieve.plans.common import (
    DEFAULT_BATCH_SIZE,
    featurised_holdout,
    featurised_training,
    featurised_training_rows,
    stop_words_for,
)
from mailsieve.sources.tables import documents_as_messages, runs

METRIC_COLS = ["n", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1"]


def nb_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bernoulli Naive Bayes state from all labelled training mail: (label, idx, n_on, n_docs)."""
    return nb_state(featurised_training_rows(spark, data_dir))


def _trained_model(spark, data_dir, alpha=1.0, fit_prior=True, text_col="subject", stop_words=None):
    train = featurised_training_rows(spark, data_dir, text_col, stop_words)
    return collect_model(nb_model(nb_state(train), alpha, fit_prior))


def nb_predictions(
    spark: SparkSession,
    data_dir: str,
    alpha: float = 1.0,
    fit_prior: bool = True,
    text_col: str = "subject",
    keep: list[str] | None = None,
) -> DataFrame:
    """Every holdout row (NULL labels too) with label, prediction and score = score_spam - score_ham.

    ``keep`` carries other message columns (e.g. mailbox) through in the same scan.
    """
    model = _trained_model(spark, data_dir, alpha, fit_prior, text_col)
    holdout = featurised_holdout(spark, data_dir, text_col, labelled_only=False, keep=keep)
    return predict_with(holdout, model).select("msg_id", *(keep or []), "label", "prediction", "score")


def nb_predict_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb_predictions(spark, data_dir)


def nb_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of holdout counts and rates (spam positive)."""
    return ev.metrics(nb_predictions(spark, data_dir)).select(*METRIC_COLS)


def confusion_metrics_by_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout precision, recall and F1 with spam and with ham as the positive class."""
    counts = ev.confusion(nb_predictions(spark, data_dir)).cache()
    parts = [
        counts.select(F.lit(pos).alias("positive"), "n", *ev.rates(pos))
        for pos in ("spam", "ham")
    ]
    return parts[0].unionByName(parts[1]).select("positive", "n", "accuracy", "precision", "recall", "f1")


def predicted_vs_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: how many labelled holdout rows have it in truth and in prediction."""
    pred = nb_predictions(spark, data_dir).filter(F.col("label").isNotNull())
    counted = pred.select(
        F.explode(
            F.array(
                F.struct(F.col("label").alias("cls"), F.lit(1).alias("t"), F.lit(0).alias("p")),
                F.struct(F.col("prediction").alias("cls"), F.lit(0).alias("t"), F.lit(1).alias("p")),
            )
        ).alias("e")
    ).groupBy(F.col("e.cls").alias("cls")).agg(F.sum("e.t").alias("true_n"), F.sum("e.p").alias("predicted_n"))
    classes = spark.createDataFrame([(0, "ham"), (1, "spam")], "cls int, class_name string")
    return classes.join(counted, "cls", "left").select(
        "class_name",
        F.coalesce("true_n", F.lit(0)).cast("long").alias("true_n"),
        F.coalesce("predicted_n", F.lit(0)).cast("long").alias("predicted_n"),
    )


def roc_auc_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(nb_predictions(spark, data_dir))


def approx_holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.approx_roc_auc(nb_predictions(spark, data_dir))


def mailbox_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout counts, accuracy and F1 per mailbox."""
    pred = nb_predictions(spark, data_dir, keep=["mailbox"])
    per_box = ev.metrics(pred, ["mailbox"])
    return per_box.select("mailbox", "n", "tn", "fp", "fn", "tp", "accuracy", "f1")


def nb_misclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows predicted wrongly, most confident errors first."""
    pred = nb_predictions(spark, data_dir, keep=["mailbox", "subject"]).filter(
        F.col("label").isNotNull() & (F.col("label") != F.col("prediction"))
    )
    return (
        pred.select("msg_id", "mailbox", "subject", "label", "prediction", "score")
        .orderBy(F.abs("score").desc_nulls_last(), F.col("msg_id"))
    )


def nb_state_history_table(
    spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE, text_col: str = "subject",
    stop_words: list[str] | None = None,
) -> DataFrame:
    train = featurised_training(spark, data_dir, batch_size, text_col, stop_words)
    return nb_state_history(train)


def nb_state_history_query(spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Cumulative state after each batch, written to the model store partitioned by version and read back."""
    from mailsieve.sources.model_store import ModelStore

    history = nb_state_history_table(spark, data_dir, batch_size)
    store = ModelStore.for_session(spark, "nb_state_history")
    store.write_versions("nb", history, version_col="batch_id", settings={"n_features": N_FEATURES})
    return store.read_all("nb").select("batch_id", "label", "idx", "n_on", "n_docs")


def _distinct_holdout_sets(holdout: DataFrame) -> DataFrame:
    """Holdout reduced to distinct (on-bucket set, label) with a row count.

    Repeated subjects (a spam campaign can repeat thousands of times) are
    scored once per version instead of once per row.
    """
    return (
        holdout.select(F.array_sort(on_buckets(F.col("features"))).alias("on"), "label")
        .groupBy("on", "label")
        .agg(F.count("*").alias("rows"))
    )


def curve_from_history(history: DataFrame, holdout: DataFrame, alpha: float, fit_prior: bool) -> DataFrame:
    """Holdout counts after each version: (batch_id, n, tn, fp, fn, tp).

    Every version's 256 weights are shipped to the tasks, which score blocks
    of distinct holdout on-bucket sets against all versions at once.
    """
    models = nb_model(history, alpha, fit_prior, keys=["batch_id"]).select("batch_id", "weights", "bias", "only_class")
    sets = _distinct_holdout_sets(holdout).select(
        F.col("on").alias("f_idx"),
        F.transform("on", lambda _: F.lit(1.0)).alias("f_val"),
        "label",
        F.col("rows").alias("weight"),
    )

    def build(chunk):
        return LinearVersions(
            [r["batch_id"] for r in chunk],
            [r["weights"] for r in chunk],
            [0.0 if r["bias"] is None else r["bias"] for r in chunk],
            [r["only_class"] for r in chunk],
        )

    return version_counts(models, build, sets)


def _rows_seen(train: DataFrame) -> DataFrame:
    return train.groupBy("batch_id").agg((F.max("seq") + 1).alias("rows_seen"))


def nb_curve_from(train: DataFrame, holdout: DataFrame, alpha: float = 1.0, fit_prior: bool = True) -> DataFrame:
    """Per batch of ``train``: rows_seen and holdout counts and rates of the model after that batch."""
    counts = curve_from_history(nb_state_history(train), holdout, alpha, fit_prior)
    return ev.with_rates(counts.join(_rows_seen(train), "batch_id"))


def nb_curve(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    alpha: float = 1.0,
    fit_prior: bool = True,
    text_col: str = "subject",
    stop_words: list[str] | None = None,
) -> DataFrame:
    """Per batch: rows_seen and holdout counts and rates of the model after that batch."""
    train = featurised_training(spark, data_dir, batch_size, text_col, stop_words).cache()
    holdout = featurised_holdout(spark, data_dir, text_col, stop_words)
    return nb_curve_from(train, holdout, alpha, fit_prior)


def nb_learning_curve(spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    return nb_curve(spark, data_dir, batch_size).select(
        "batch_id", F.col("rows_seen").cast("long"), "accuracy", "f1"
    )


def milestone_metrics(
    spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE, milestones: Sequence[int] = (1, 3)
) -> DataFrame:
    """Full holdout metrics after the listed 1-based batch numbers only.

    Only the versions asked for are built: batches after the last of them
    change none of them, and the history is filtered before models are derived.
    """
    wanted = [k - 1 for k in milestones if k >= 1]
    train = featurised_training(spark, data_dir, batch_size).filter(F.col("batch_id") <= max(wanted, default=-1))
    history = nb_state_history(train).filter(F.col("batch_id").isin(wanted))
    holdout = featurised_holdout(spark, data_dir)
    counts = curve_from_history(history, holdout, 1.0, True)
    return ev.with_rates(counts).select((F.col("batch_id") + 1).cast("int").alias("k"), *METRIC_COLS)


def batch_size_sweep(spark: SparkSession, data_dir: str, batch_sizes: Sequence[int] = (50, 100, 500)) -> DataFrame:
    """Learning curves for several batch sizes, tagged and aligned on rows seen.

    The curves are independent, so they are built side by side.
    """

    def curve(b: int) -> DataFrame:
        return nb_curve(spark, data_dir, b).select(
            F.lit(b).cast("int").alias("batch_size"), "batch_id", F.col("rows_seen").cast("long"), "accuracy"
        )

    with ThreadPoolExecutor(max_workers=max(1, len(batch_sizes))) as pool:
        parts = list(pool.map(curve, batch_sizes))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Naive Bayes curve setting evaluated once on the full training set.

    Runs that share a text column and stop-word setting share one featurised
    training set, one state and one featurised holdout; smoothing and prior
    only change the small model derived from the state.  Groups run concurrently.
    """
    settings = (
        runs(spark, data_dir)
        .filter((F.col("kind") == "holdout_curve") & (F.col("model") == "nb"))
        .select("run_id", "alpha", "fit_prior", "stop_words", "text_col")
        .orderBy("run_id")
        .collect()
    )
    stop = stop_words_for(spark, data_dir)
    groups: dict[tuple[str, bool], list] = {}
    for s in settings:
        groups.setdefault((s["text_col"], bool(s["stop_words"])), []).append(s)

    def evaluate(group) -> list[DataFrame]:
        (text_col, use_stop), members = group
        words = stop if use_stop else None
        state = nb_state(featurised_training_rows(spark, data_dir, text_col, words)).cache()
        holdout = featurised_holdout(spark, data_dir, text_col, words).cache()
        out = []
        for s in members:
            alpha = 1.0 if s["alpha"] is None else float(s["alpha"])
            fit_prior = True if s["fit_prior"] is None else bool(s["fit_prior"])
            model = collect_model(nb_model(state, alpha, fit_prior))
            m = ev.metrics(predict_with(holdout, model))
            out.append(
                m.select(
                    F.lit(s["run_id"]).cast("int").alias("run_id"),
                    F.lit(s["alpha"]).cast("double").alias("alpha"),
                    F.lit(s["fit_prior"]).cast("boolean").alias("fit_prior"),
                    F.lit(s["stop_words"]).cast("boolean").alias("stop_words"),
                    F.lit(s["text_col"]).cast("string").alias("text_col"),
                    "n", "tn", "fp", "fn", "tp", "accuracy", "f1",
                )
            )
        return out

    # Settings groups are independent, so their jobs are submitted side by side.
    with ThreadPoolExecutor(max_workers=max(1, len(groups))) as pool:
        parts = [df for dfs in pool.map(evaluate, groups.items()) for df in dfs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def documents_language_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes on the shared documents table: non-English is the positive class."""
    docs = documents_as_messages(spark, data_dir)
    train = featurize(docs.filter(F.col("corpus") == "train").select("msg_id", "label", "subject"))
    model = collect_model(nb_model(nb_state(train), 1.0, True))
    holdout = featurize(docs.filter(F.col("corpus") == "holdout").select("msg_id", "label", "subject"))
    return ev.metrics(predict_with(holdout, model)).select(*METRIC_COLS)

