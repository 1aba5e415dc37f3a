"""Deliver the messages of an envelope stream, spam and ham apart.

A micro-batch is written to tables of its own: messages in folders for spam and ham, and undecodable
lines.  One record then names them, and readers see only what a record names.  So a stop between two
writes loses nothing and shows nothing twice: the micro-batch is written anew, and the earlier tables
stay unnamed.  A micro-batch that has its record already isn't written again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mailsieve.functions.labels import class_name
from mailsieve.operators.features import featurize
from mailsieve.operators.naive_bayes import predict_with
from mailsieve.sources import envelopes as env
from mailsieve.streaming.runner import read_epochs, with_line_ids

MESSAGES, UNDECODABLE, RECORDS = "messages", "undecodable", "deliveries"


class MailFilter:
    """``foreachBatch`` handler that classifies every message with one frozen Naive Bayes ``model``."""

    def __init__(self, spark: SparkSession, root: str, model: Row, text_col: str = "subject"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.model = model
        self.text_col = text_col

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        records = read_epochs(self.spark, f"{self.root}/{RECORDS}", "attempt string")
        if not records.filter(F.col("epoch") == epoch).isEmpty():
            return
        attempt = f"run-{uuid.uuid4().hex}"
        decoded = env.decode(with_line_ids(batch, epoch)).persist()
        messages = predict_with(featurize(env.flatten(decoded), self.text_col), self.model)
        delivered = messages.select("line_id", "run_id", "slot", "subject", "message", "prediction", "score", class_name(F.col("prediction")).alias("folder"))
        delivered.write.partitionBy("folder").parquet(f"{self.root}/{MESSAGES}/attempt={attempt}")
        env.rejects(decoded).select("line_id", "run_id", "value").write.parquet(f"{self.root}/{UNDECODABLE}/attempt={attempt}")
        self.spark.createDataFrame([(epoch, attempt)], "epoch long, attempt string").coalesce(1).write.mode("append").parquet(f"{self.root}/{RECORDS}")
        decoded.unpersist()

    def start(self, lines: DataFrame, trigger: dict | None = None):
        writer = lines.writeStream.foreachBatch(self).option("checkpointLocation", f"{self.root}/_checkpoint")
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def _named(self, table: str, schema: str) -> DataFrame:
        rows = read_epochs(self.spark, f"{self.root}/{table}", f"{schema}, attempt string")
        return rows.join(read_epochs(self.spark, f"{self.root}/{RECORDS}", "attempt string"), "attempt", "left_semi")

    def messages(self, folder: str | None = None) -> DataFrame:
        """Delivered messages, of the folder ``spam`` or ``ham`` only if it is given."""
        schema = "line_id long, run_id int, slot int, subject string, message string, prediction int, score double, folder string"
        rows = self._named(MESSAGES, schema)
        rows = rows if folder is None else rows.filter(F.col("folder") == folder)
        return rows.select("line_id", "run_id", "slot", "subject", "message", "prediction", "score")

    def undecodable(self) -> DataFrame:
        return self._named(UNDECODABLE, "line_id long, run_id int, value string").select("line_id", "run_id", "value")
