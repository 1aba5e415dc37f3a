"""Bernoulli Naive Bayes over hashed buckets (McCallum and Nigam, 1998).

Training is a pure aggregation: ``n_docs`` per class and ``n_on`` per (class,
bucket), where a bucket is on when its hashed value is above zero.  Spark
computes it with partial (map-side) aggregation, so the state stays
``2 x n_features`` rows whatever the data size, and merging two states is a
sum.  That is why Naive Bayes does not depend on batching or row order.

The log-odds of spam is linear in the on-buckets:

    score = bias + sum over on buckets j of weight_j
    weight_j = ln p1j - ln(1 - p1j) - ln p0j + ln(1 - p0j)
    bias     = ln prior1 - ln prior0 + sum over all j of (ln(1 - p1j) - ln(1 - p0j))

with ``p_cj = (n_on_cj + alpha) / (n_docs_c + 2 alpha)`` and priors either
fitted (``n_docs_c / n``) or uniform.  Prediction is spam when the score is
above zero; ties go to ham.  With only one class seen, that class is predicted
and the score is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from mailsieve.functions.hashing import N_FEATURES
from mailsieve.operators.batching import grouped_running_sum
from mailsieve.operators.features import FEATURES, on_buckets

LABELS = (0, 1)


def _grid(spark, n_features: int) -> DataFrame:
    """All (label, idx) pairs of a state: 2 x n_features rows."""
    return spark.range(len(LABELS) * n_features).select(
        (F.col("id") / n_features).cast("int").alias("label"), (F.col("id") % n_features).cast("int").alias("idx")
    )


def nb_state(train: DataFrame, n_features: int = N_FEATURES, features: str = FEATURES) -> DataFrame:
    """State ``(label, idx, n_on, n_docs)`` with all ``2 x n_features`` rows from labelled rows."""
    on = (
        train.select("label", F.explode(on_buckets(F.col(features))).alias("idx"))
        .groupBy("label", "idx")
        .agg(F.count("*").alias("n_on"))
    )
    docs = train.groupBy("label").agg(F.count("*").alias("n_docs"))
    return (
        _grid(train.sparkSession, n_features)
        .join(on, ["label", "idx"], "left")
        .join(docs, ["label"], "left")
        .select(
            "label",
            "idx",
            F.coalesce("n_on", F.lit(0)).cast("long").alias("n_on"),
            F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"),
        )
    )


def nb_state_history(
    train: DataFrame, n_features: int = N_FEATURES, features: str = FEATURES, batch_col: str = "batch_id"
) -> DataFrame:
    """Cumulative state after every batch: ``(batch_id, label, idx, n_on, n_docs)``, 512 rows per batch.

    Per-batch counts are aggregated once, laid on the dense (batch, label,
    bucket) grid, and turned into running sums per (label, idx) computed over
    blocks of batches: every version comes from one pass instead of one job per
    batch, and no task holds a bucket's whole history.
    """
    on = (
        train.select(batch_col, "label", F.explode(on_buckets(F.col(features))).alias("idx"))
        .groupBy(batch_col, "label", "idx")
        .agg(F.count("*").alias("d_on"))
    )
    docs = train.groupBy(batch_col, "label").agg(F.count("*").alias("d_docs"))
    grid = (
        train.select(batch_col)
        .distinct()
        .select(
            batch_col,
            F.explode(F.array(*[F.lit(c) for c in LABELS])).alias("label"),
        )
        .select(batch_col, "label", F.explode(F.sequence(F.lit(0), F.lit(n_features - 1))).alias("idx"))
    )
    dense = grid.join(on, [batch_col, "label", "idx"], "left").join(docs, [batch_col, "label"], "left").select(
        batch_col,
        "label",
        "idx",
        F.coalesce("d_on", F.lit(0)).alias("d_on"),
        F.coalesce("d_docs", F.lit(0)).alias("d_docs"),
    )
    running = grouped_running_sum(dense, ["label", "idx"], batch_col, ["d_on", "d_docs"])
    return running.select(
        batch_col,
        "label",
        "idx",
        F.col("d_on_sum").cast("long").alias("n_on"),
        F.col("d_docs_sum").cast("long").alias("n_docs"),
    )


def nb_model(state: DataFrame, alpha: float = 1.0, fit_prior: bool = True, keys: list[str] | None = None) -> DataFrame:
    """Linear form of the model per ``keys`` (e.g. a version): ``weights``, ``bias``, ``only_class``.

    ``only_class`` is the class to predict when just one class has rows, else NULL.
    """
    keys = list(keys or [])
    a = F.lit(float(alpha))
    by_idx = state.groupBy(*keys, "idx").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n_on"))).alias("on1"),
        F.sum(F.when(F.col("label") == 0, F.col("n_on"))).alias("on0"),
        F.max(F.when(F.col("label") == 1, F.col("n_docs"))).alias("docs1"),
        F.max(F.when(F.col("label") == 0, F.col("n_docs"))).alias("docs0"),
    )
    p1 = (F.coalesce("on1", F.lit(0)) + a) / (F.coalesce("docs1", F.lit(0)) + 2 * a)
    p0 = (F.coalesce("on0", F.lit(0)) + a) / (F.coalesce("docs0", F.lit(0)) + 2 * a)
    terms = by_idx.select(
        *keys,
        "idx",
        "docs1",
        "docs0",
        (F.log(p1) - F.log(1 - p1) - F.log(p0) + F.log(1 - p0)).alias("w"),
        (F.log(1 - p1) - F.log(1 - p0)).alias("c"),
    )
    grouped = terms.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("idx", "w"))), lambda s: s["w"]).alias("weights"),
        F.sum("c").alias("c_sum"),
        F.coalesce(F.max("docs1"), F.lit(0)).cast("long").alias("n1"),
        F.coalesce(F.max("docs0"), F.lit(0)).cast("long").alias("n0"),
    )
    prior = (F.log(F.col("n1")) - F.log(F.col("n0"))) if fit_prior else F.lit(0.0)
    both = (F.col("n1") > 0) & (F.col("n0") > 0)
    return grouped.select(
        *keys,
        "weights",
        F.when(both, F.col("c_sum") + prior).alias("bias"),
        F.when(both, F.lit(None)).when(F.col("n1") > 0, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("only_class"),
        "n1",
        "n0",
    )


def nb_score(features: Column, weights: Column, bias: Column) -> Column:
    """bias + sum of the weights of the on-buckets (NULL when ``bias`` is NULL)."""
    return F.aggregate(on_buckets(features), bias.cast("double"), lambda acc, j: acc + F.element_at(weights, j + 1))


def nb_prediction(score: Column, only_class: Column) -> Column:
    return F.coalesce(only_class, (score > 0).cast("int")).cast("int")


def model_literals(model: Row) -> tuple[Column, Column, Column]:
    """Literal weight, bias and single-class columns from a collected model row (256 doubles)."""
    weights = F.array(*[F.lit(float(w)) for w in model["weights"]])
    bias = F.lit(model["bias"]).cast("double")
    only = F.lit(model["only_class"]).cast("int")
    return weights, bias, only


def predict_with(df: DataFrame, model: Row, features: str = FEATURES) -> DataFrame:
    """Add ``prediction`` and ``score`` from one collected model."""
    weights, bias, only = model_literals(model)
    score = nb_score(F.col(features), weights, bias)
    return df.withColumn("score", score).withColumn("prediction", nb_prediction(F.col("score"), only))


def collect_model(model: DataFrame) -> Row:
    """Bring one model (a row of ``n_features`` doubles) to the driver; it is model-sized by construction."""
    rows = model.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one model row, got {len(rows)}")
    return rows[0]

