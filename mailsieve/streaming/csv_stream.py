"""Newly landed CSV mail files as a stream, filtered with SQL over a temporary view.

The file source remembers which files it has read in its checkpoint, so a
restart reads each file once, and a file that lands late (with an older
timestamp than files already read) is still picked up.  Each micro-batch gets
per-file row numbers, is registered as a temporary view and queried in SQL;
the result is written per epoch, so a replayed epoch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.sources.csv_messages import CSV_SCHEMA, csv_options, to_messages
from mailsieve.streaming.runner import read_epochs, write_epoch

SPAM_ROWS_SQL = """
SELECT source_file, row_no, subject, message
FROM {view}
WHERE label = 1
"""

SPAM_ROWS_SCHEMA = "source_file string, row_no int, subject string, message string"


def csv_file_stream(spark: SparkSession, path: str, sep: str = ",", max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CSV_SCHEMA).options(**csv_options(sep)).option("maxFileAge", "3650d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path).select("*", F.col("_metadata.file_name").alias("source_file"))


class SpamRowsSink:
    """``foreachBatch`` handler: number rows per file, query the view in SQL, write the spam rows."""

    def __init__(self, spark: SparkSession, out_path: str, view: str = "landed_messages"):
        self.spark, self.out_path, self.view = spark, out_path.rstrip("/"), view

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        # The read position is taken inside the micro-batch, where each file is read whole by one task.
        messages = to_messages(batch.withColumn("_pos", F.monotonically_increasing_id())).persist()
        messages.createOrReplaceTempView(self.view)
        spam = batch.sparkSession.sql(SPAM_ROWS_SQL.format(view=self.view))
        write_epoch(spam, self.out_path, epoch)
        messages.unpersist()

    def start(self, stream: DataFrame, checkpoint: str):
        return (
            stream.writeStream.foreachBatch(self)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def result(self) -> DataFrame:
        return read_epochs(self.spark, self.out_path, SPAM_ROWS_SCHEMA).select(
            "source_file", F.col("row_no").cast("int"), "subject", "message"
        )
