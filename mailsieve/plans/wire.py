"""Plain-text line queries: parsing, splitting and per-second word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.session import scratch_path
from mailsieve.sources import wire
from mailsieve.sources.tables import read_table
from mailsieve.streaming.runner import run_to_end, table_stream
from mailsieve.streaming.words import CountsSink, TopWordsSketch, running_counts


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wire_lines")


def wire_line_ingest(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Parsed lines; lines with fewer than three fields go to a rejects table (line_id, raw value)."""
    rows, rejects = wire.parse(_lines(spark, data_dir))
    rejects.write.mode("errorifexists").parquet(rejects_path or scratch_path(spark, "wire-rejects"))
    return rows


def split_wire_lines(spark: SparkSession, data_dir: str, sep: str = ";") -> DataFrame:
    """One row per piece of every line, empty pieces kept."""
    return _lines(spark, data_dir).select(
        "line_id", F.posexplode(wire.pieces(F.col("value"), sep)).alias("pos", "piece")
    ).select("line_id", F.col("pos").cast("int"), "piece")


def batch_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences per whole UTC second of arrival."""
    lines = _lines(spark, data_dir)
    return (
        lines.select(F.date_trunc("second", "received_at").alias("second"), F.explode(wire.words(F.col("value"))).alias("word"))
        .groupBy("second", "word")
        .agg(F.count("*").alias("n"))
    )


WIRE_SCHEMA = "line_id bigint, received_at timestamp, value string"


def wire_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The plain-text line table of ``data_dir`` as a stream."""
    return table_stream(spark, data_dir, WIRE_SCHEMA, "wire_lines.parquet", max_files_per_trigger)


def running_word_counts(spark: SparkSession, data_dir: str, mode: str = "update", root: str | None = None) -> DataFrame:
    """Running word counts over the line stream, a streaming aggregation restartable from its checkpoint."""
    root = root or scratch_path(spark, "running-word-counts")
    sink = CountsSink(spark, f"{root}/out", mode)
    query = (
        running_counts(wire_stream(spark, data_dir))
        .writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return sink.result()


def approx_top_words_stream(spark: SparkSession, data_dir: str, k: int = 2000, share: float = 0.005) -> DataFrame:
    """Frequent words of the line stream from a summary of at most ``k`` counters."""
    root = scratch_path(spark, "top-words")
    sketch = TopWordsSketch(spark, f"{root}/sketch", k)
    query = (
        wire_stream(spark, data_dir)
        .writeStream.foreachBatch(sketch)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return sketch.frequent(share)


# Reference SQL (DuckDB) for the line queries.  White space is Unicode White_Space.
_WS = r"\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

LINE_PIECES_SQL = """
SELECT line_id, CAST(pos - 1 AS INTEGER) AS pos, piece
FROM (SELECT line_id, unnest(string_split(value, ';')) AS piece,
             unnest(generate_series(1, len(string_split(value, ';')))) AS pos FROM wire_lines)
"""

PARSED_LINES_SQL = """
SELECT line_id, received_at, p[1] AS subject, array_to_string(p[2:len(p) - 1], ';') AS message, p[len(p)] AS raw_label,
  CAST(CASE WHEN lower(regexp_replace(p[len(p)], '^\\s+|\\s+$', '', 'g')) IN ('spam', '1') THEN 1
            WHEN lower(regexp_replace(p[len(p)], '^\\s+|\\s+$', '', 'g')) IN ('ham', '0') THEN 0 END AS INTEGER) AS label
FROM (SELECT line_id, received_at, string_split(value, ';') AS p FROM wire_lines) WHERE len(p) >= 3
"""

WORDS_PER_SECOND_SQL = f"""
SELECT date_trunc('second', received_at) AS second, word, count(*) AS n
FROM (SELECT received_at, unnest(regexp_extract_all(value, '[^;{_WS}]+')) AS word FROM wire_lines)
GROUP BY ALL
"""
