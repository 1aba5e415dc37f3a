"""Captured console logs of learning-curve runs, one row per log line.

A score line, once surrounding white space (and a trailing CR) is removed, is
a decimal number, the word ``nan`` in any case, or ``SCORE`` followed by
spaces and a decimal number.  Everything else (settings, descriptions, empty
lines, summary blocks) is skipped.  The n-th score line of a file is the score
after training batch n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.operators.batching import grouped_running_sum

NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
SCORE_LINE = rf"^(?:(?<bare>{NUMBER})|(?<nan>(?i:nan))|SCORE\s+(?<prefixed>{NUMBER}))$"


def parse_scores(log_lines: DataFrame) -> DataFrame:
    """``file_name, run_id, point, score`` for every score line; ``nan`` gives NULL."""
    text = F.regexp_replace("line", r"(?U)^\s+|\s+$", "")
    lines = log_lines.select("file_name", "run_id", "line_no", text.alias("t")).filter(
        F.regexp_like("t", F.lit(SCORE_LINE))
    )
    number = F.regexp_replace("t", r"^SCORE\s+", "")
    score = F.when(F.lower("t") == "nan", F.lit(None).cast("double")).otherwise(number.try_cast("double"))
    # The point is the number of score lines up to this one in its file, summed over blocks of
    # lines so a very long log is not numbered by a single task.
    counted = lines.select("file_name", "run_id", "line_no", score.alias("score"), F.lit(1).alias("one"))
    numbered = grouped_running_sum(counted, ["file_name"], "line_no", ["one"])
    return numbered.select("file_name", "run_id", F.col("one_sum").cast("int").alias("point"), "score")


def read_log_files(spark, path_glob: str, run_id: int | None = None) -> DataFrame:
    """Raw console-log files as log lines ``file_name, run_id, line_no, line``.

    Each file is read whole (``wholetext``) so its lines keep their order, then
    split into numbered lines; a run log is one run's console output, so one
    file per task is its natural unit.  Lines keep a trailing CR if the file has
    CRLF endings, as the score parser expects.
    """
    files = spark.read.option("wholetext", "true").text(path_glob).select(
        F.col("_metadata.file_name").alias("file_name"), "value"
    )
    lines = files.select("file_name", F.posexplode(F.split("value", "\n", -1)).alias("pos", "line"))
    return lines.select(
        "file_name",
        F.lit(run_id).cast("int").alias("run_id"),
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
    )
