"""Classification and clustering metrics as aggregates.

Confusion cells are four ``count_if`` in one aggregate, so empty cells are 0
and the counts come from partial aggregation.  Rates use ``try_divide`` and a
zero denominator gives 0, never an error.  Matrix rows are truth and columns
are prediction, ham first: ``[[tn fp] [fn tp]]`` with spam as class 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsieve.operators.batching import running_sum_before

COUNT_COLS = ("n", "tn", "fp", "fn", "tp")


def safe_div(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_aggs(label: str = "label", prediction: str = "prediction") -> list[Column]:
    lab, pred = F.col(label), F.col(prediction)
    return [
        F.count("*").alias("n"),
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
    ]


def confusion(
    df: DataFrame, group_cols: Sequence[str] = (), label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """``n, tn, fp, fn, tp`` per group over rows with a non-NULL label."""
    rows = df.filter(F.col(label).isNotNull())
    if group_cols:
        return rows.groupBy(*group_cols).agg(*confusion_aggs(label, prediction))
    return rows.agg(*confusion_aggs(label, prediction))


def rates(positive: str = "spam") -> list[Column]:
    """accuracy, precision, recall and f1 over the count columns for the chosen positive class."""
    tn, fp, fn, tp, n = (F.col(c) for c in ("tn", "fp", "fn", "tp", "n"))
    if positive == "spam":
        precision = safe_div(tp, tp + fp)
        recall = safe_div(tp, tp + fn)
    elif positive == "ham":
        precision = safe_div(tn, tn + fn)
        recall = safe_div(tn, tn + fp)
    else:
        raise ValueError("positive must be 'spam' or 'ham'")
    f1 = safe_div(2 * precision * recall, precision + recall)
    return [
        safe_div(tn + tp, n).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
    ]


def with_rates(counts: DataFrame, positive: str = "spam") -> DataFrame:
    cols = [F.col(c).cast("long").alias(c) if c in COUNT_COLS else F.col(c) for c in counts.columns]
    return counts.select(*cols, *rates(positive))


def metrics(
    df: DataFrame, group_cols: Sequence[str] = (), positive: str = "spam", label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Counts and rates per group: ``group_cols, n, tn, fp, fn, tp, accuracy, precision, recall, f1``."""
    return with_rates(confusion(df, group_cols, label, prediction), positive)


def _auc_from_score_counts(by_score: DataFrame, bounded: bool = False) -> DataFrame:
    """AUC from one row per distinct score with ``pos`` and ``neg`` counts.

    Equal scores count one half.  The count of negatives below each score is
    a running sum over the distinct scores, computed over key ranges unless
    the caller guarantees few rows (``bounded``).
    """
    if bounded:
        below = F.sum("neg").over(Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1))
        ranked = by_score.withColumn("neg_below", F.coalesce(below, F.lit(0)))
    else:
        ranked = running_sum_before(by_score, "score", "neg", "neg_below")
    return ranked.agg(
        F.sum("pos").cast("long").alias("n_pos"),
        F.sum("neg").cast("long").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("wins"),
    ).select(
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("wins") / (F.col("n_pos") * F.col("n_neg"))).alias(
            "auc"
        ),
    )


def score_counts(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score with the number of positive and negative rows (partial aggregation)."""
    rows = df.filter(F.col(label).isNotNull() & F.col(score).isNotNull())
    return rows.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def roc_auc(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC area (Mann-Whitney, ties one half): one row ``n_pos, n_neg, auc``.

    Rows are first reduced to distinct scores, so the ordered pass works on
    at most one row per distinct score value.
    """
    return _auc_from_score_counts(score_counts(df, score, label))


def approx_roc_auc(df: DataFrame, score: str = "score", label: str = "label", bins: int = 1 << 16) -> DataFrame:
    """ROC area from scores grouped into ``bins`` equal-width bins: ``n_pos, n_neg, auc_est``.

    Only pairs that share a bin are counted as ties, and the ordered pass runs
    over at most ``bins`` rows whatever the number of scored rows.
    """
    rows = df.filter(F.col(label).isNotNull() & F.col(score).isNotNull())
    bounds = rows.agg(F.min(score).alias("lo"), F.max(score).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        lo = hi = 0.0
    width = max((hi - lo) / bins, 1e-300)
    binned = rows.select(
        F.least(F.floor((F.col(score) - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).alias("score"), F.col(label)
    )
    auc = _auc_from_score_counts(score_counts(binned, "score", label), bounded=True)
    return auc.select("n_pos", "n_neg", F.col("auc").alias("auc_est"))
