"""Queries over captured run logs: curve points, run summaries and side-by-side curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.sources.run_logs import parse_scores
from mailsieve.sources.tables import read_table, runs

MODELS = ["nb", "sgd", "pa", "kmeans"]


def score_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered learning-curve points of every log file."""
    return parse_scores(read_table(spark, data_dir, "run_logs"))


def log_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: run settings, number of points, missing points, first, last, best and worst score."""
    points = score_log_load(spark, data_dir)
    per_file = points.groupBy("file_name").agg(
        F.first("run_id").alias("run_id"),
        F.count("*").cast("int").alias("points"),
        F.count_if(F.col("score").isNull()).cast("int").alias("missing"),
        F.min_by("score", "point").alias("first"),
        F.max_by("score", "point").alias("last"),
        F.max("score").alias("best"),
        F.min("score").alias("worst"),
    )
    settings = runs(spark, data_dir).select("run_id", "model", "batch_size")
    return per_file.join(settings, "run_id", "left").select(
        "file_name", "run_id", "model", "batch_size", "points", "missing", "first", "last", "best", "worst"
    )


def curve_comparison(spark: SparkSession, data_dir: str, batch_size: int = 100) -> DataFrame:
    """Mean logged score per point and model, one column per model, for runs of one batch size on subjects."""
    points = score_log_load(spark, data_dir)
    kept = runs(spark, data_dir).filter(
        (F.col("batch_size") == batch_size) & (F.col("text_col") == "subject")
    ).select("run_id", "model")
    return (
        points.join(kept, "run_id")
        .groupBy("point")
        .pivot("model", MODELS)
        .agg(F.avg("score"))
        .select("point", *[F.col(m).cast("double").alias(m) for m in MODELS])
    )


# Reference SQL (DuckDB) for the log queries.
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

CURVE_POINTS_SQL = rf"""
SELECT file_name, run_id, CAST(row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS INTEGER) AS point,
  CASE WHEN lower(t) = 'nan' THEN NULL ELSE TRY_CAST(regexp_replace(t, '^SCORE\s+', '') AS DOUBLE) END AS score
FROM (SELECT file_name, run_id, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM run_logs)
WHERE regexp_full_match(t, '{_NUMBER}|(?i:nan)|SCORE\s+{_NUMBER}')
"""

RUN_LOG_SUMMARY_SQL = f"""
SELECT p.file_name, any_value(p.run_id) AS run_id, any_value(r.model) AS model, any_value(r.batch_size) AS batch_size,
  CAST(count(*) AS INTEGER) AS points, CAST(count(*) FILTER (WHERE score IS NULL) AS INTEGER) AS missing,
  arg_min(score, point) AS first, arg_max(score, point) AS last, max(score) AS best, min(score) AS worst
FROM ({CURVE_POINTS_SQL}) p LEFT JOIN runs r USING (run_id) GROUP BY p.file_name
"""

CURVES_BY_MODEL_SQL = f"""
SELECT point,
  avg(score) FILTER (WHERE model = 'nb') AS nb, avg(score) FILTER (WHERE model = 'sgd') AS sgd,
  avg(score) FILTER (WHERE model = 'pa') AS pa, avg(score) FILTER (WHERE model = 'kmeans') AS kmeans
FROM ({CURVE_POINTS_SQL}) p JOIN runs r USING (run_id)
WHERE r.batch_size = 100 AND r.text_col = 'subject' GROUP BY point
"""
