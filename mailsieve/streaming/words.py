"""Word statistics over the plain-text line stream.

``running_counts`` is a stateful streaming aggregation (exact, state grows with
the vocabulary).  ``TopWordsSketch`` tracks frequent words with memory bounded
by ``k`` whatever the vocabulary: a Misra-Gries summary (Misra and Gries,
1982; mergeable form by Agarwal et al., 2012) kept in a table, merged with the
exact word counts of each micro-batch, which Spark aggregates map-side.  After
a merge the (k+1)-th largest count is subtracted from every counter and the
non-positive ones are dropped, so at most ``k`` words remain; the subtracted
amounts add up to ``D <= W / (k + 1)``.  Reporting ``count + D`` never
underestimates and overestimates by at most ``D``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.sources import wire
from mailsieve.streaming.runner import EPOCH, read_epochs, write_epoch

WORD_COUNT_SCHEMA = "word string, n bigint"


def word_occurrences(lines: DataFrame) -> DataFrame:
    return lines.select(F.explode(wire.words(F.col("value"))).alias("word"))


def running_counts(lines: DataFrame) -> DataFrame:
    """Streaming ``(word, n)``: total occurrences of every word so far."""
    return word_occurrences(lines).groupBy("word").agg(F.count("*").alias("n"))


class CountsSink:
    """``foreachBatch`` sink keeping the latest count of every word, for complete or update output mode."""

    def __init__(self, spark: SparkSession, path: str, mode: str):
        self.spark, self.path, self.mode = spark, path.rstrip("/"), mode

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        # Complete mode delivers the whole result each epoch, update mode only changed words; both
        # are kept per epoch, and the result reads the latest count of every word.
        write_epoch(batch, f"{self.path}/{self.mode}", epoch)

    def result(self) -> DataFrame:
        epochs = read_epochs(self.spark, f"{self.path}/{self.mode}", WORD_COUNT_SCHEMA)
        if self.mode == "complete":
            last = epochs.agg(F.max(EPOCH)).first()[0]
            return epochs.filter(F.col(EPOCH) == last).select("word", "n")
        return epochs.groupBy("word").agg(F.max_by("n", EPOCH).alias("n"))


class TopWordsSketch:
    """``foreachBatch`` handler maintaining a bounded frequent-words summary in a table."""

    SUMMARY_SCHEMA = "word string, c bigint"
    META_SCHEMA = "total bigint, decrement bigint"

    def __init__(self, spark: SparkSession, path: str, k: int = 2000):
        self.spark, self.path, self.k = spark, path.rstrip("/"), k

    def _latest(self, name: str, schema: str, before: int | None) -> DataFrame:
        df = read_epochs(self.spark, f"{self.path}/{name}", schema, before)
        last = df.agg(F.max(EPOCH)).first()[0]
        return df.filter(F.col(EPOCH) == last).drop(EPOCH) if last is not None else df.drop(EPOCH)

    def __call__(self, lines: DataFrame, epoch: int) -> None:
        summary = self._latest("summary", self.SUMMARY_SCHEMA, epoch)
        meta = self._latest("meta", self.META_SCHEMA, epoch).first()
        total = int(meta["total"]) if meta else 0
        decrement = int(meta["decrement"]) if meta else 0
        batch = word_occurrences(lines).groupBy("word").agg(F.count("*").alias("c")).persist()
        total += int(batch.agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0])
        merged = summary.unionByName(batch).groupBy("word").agg(F.sum("c").alias("c")).persist()
        top = merged.orderBy(F.col("c").desc(), F.col("word")).limit(self.k + 1).collect()
        cut = int(top[self.k]["c"]) if len(top) > self.k else 0
        kept = merged.filter(F.col("c") > cut).select("word", (F.col("c") - F.lit(cut)).alias("c"))
        write_epoch(kept, f"{self.path}/summary", epoch)
        write_epoch(
            self.spark.createDataFrame([(total, decrement + cut)], self.META_SCHEMA), f"{self.path}/meta", epoch
        )
        merged.unpersist()
        batch.unpersist()

    def frequent(self, share: float = 0.005) -> DataFrame:
        """Words whose estimated count is at least ``share`` of all words: ``word, n_est``."""
        meta = self._latest("meta", self.META_SCHEMA, None).first()
        if meta is None:
            return self.spark.createDataFrame([], "word string, n_est bigint")
        summary = self._latest("summary", self.SUMMARY_SCHEMA, None)
        est = summary.select("word", (F.col("c") + F.lit(int(meta["decrement"]))).alias("n_est"))
        return est.filter(F.col("n_est") >= F.lit(share * int(meta["total"])))
