"""Score each batch of a training stream with the models learnt so far, then learn it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.operators import evaluation as ev
from mailsieve.operators.batching import grouped_running_sum, sequence_number
from mailsieve.operators.kmeans import nearest_center
from mailsieve.operators.naive_bayes import nb_model, nb_prediction, nb_score
from mailsieve.operators.sequential import linear_score, sq_distance
from mailsieve.sources.model_store import VERSION, ModelStore
from mailsieve.streaming.envelopes import METRICS_SCHEMA, EnvelopeStreamTrainer
from mailsieve.streaming.runner import read_epochs, write_epoch


def version_predictions(rows: DataFrame, store: ModelStore, first: int, last: int) -> DataFrame:
    """Predict each of ``rows`` (batch_id, version, label, features) with its own version of the four models.

    Versions lie between ``first`` and ``last``.  Returns ``batch_id, model, label, prediction``.
    """
    features = F.col("features")
    states = lambda model: store.read_between(model, first, last)
    nb = nb_model(states("nb"), keys=[VERSION])
    predictions = {"nb": (nb, nb_prediction(nb_score(features, F.col("weights"), F.col("bias")), F.col("only_class")))}
    for model in ("sgd", "pa"):
        predictions[model] = states(model).select(VERSION, "weights", "bias"), (linear_score(features, F.col("weights"), F.col("bias")) > 0).cast("int")
    majority = (F.col("n_spam") > F.col("n_ham")).cast("int").alias("majority")
    in_order = F.array_sort(F.collect_list(F.struct("cluster", "center", majority))).alias("clusters")
    cluster, _ = nearest_center([sq_distance(features, F.col("clusters")[j]["center"]) for j in (0, 1)])
    predictions["kmeans"] = states("kmeans").groupBy(VERSION).agg(in_order), F.col("clusters")[cluster]["majority"]
    found = None
    for model, (versions, prediction) in predictions.items():
        part = rows.join(versions, VERSION).select("batch_id", F.lit(model).alias("model"), "label", prediction.alias("prediction"))
        found = part if found is None else found.unionByName(part)
    return found


class PrequentialTrainer(EnvelopeStreamTrainer):
    """Stream training that also keeps, for each batch, how the version before it predicts the batch.

    Every batch has a model version of its own, so a micro-batch is learnt first and its batches are then scored side by
    side, each with the version before it.  Metrics replace those of the same micro-batch, and running figures are summed
    up when they are read, so a micro-batch that comes again changes nothing.  ``show`` gets the metrics of each micro-batch.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: int, *args, show: Callable[[DataFrame], None] = DataFrame.show, **kwargs):
        super().__init__(spark, root, run_id, *args, **kwargs)
        self.show = show

    def learn(self, rows: DataFrame, epoch: int) -> None:
        rows = rows.persist()
        trained = self.trainer.update(rows)
        if trained is not None:
            earlier = self.store.latest_version("nb", below=trained[0])
            batches = sequence_number(rows.select("batch_id").distinct(), "batch_id")
            before = batches.select((F.col("seq") + 1).alias("seq"), F.col("batch_id").alias(VERSION))
            known = batches.join(before, "seq", "left").select("batch_id", F.coalesce(VERSION, F.lit(earlier).cast("long")).alias(VERSION))
            scored = version_predictions(rows.join(known, "batch_id"), self.store, trained[0] if earlier is None else earlier, trained[1])
            write_epoch(ev.metrics(scored, ["batch_id", "model"]), self.metrics_path, epoch)
            self.show(read_epochs(self.spark, self.metrics_path, METRICS_SCHEMA).filter(F.col("epoch") == epoch).orderBy("batch_id", "model"))
        rows.unpersist()

    @property
    def metrics_path(self) -> str:
        return f"{self.root}/tested"

    def metrics(self) -> DataFrame:
        """Counts and accuracy for each batch and model, and ``running_accuracy`` over all batches up to it."""
        rows = read_epochs(self.spark, self.metrics_path, METRICS_SCHEMA).withColumn("right", F.col("tn") + F.col("tp"))
        summed = grouped_running_sum(rows, ["model"], "batch_id", ["n", "right"])
        running = ev.safe_div(F.col("right_sum"), F.col("n_sum")).alias("running_accuracy")
        return summed.select("batch_id", "model", *ev.COUNT_COLS, "accuracy", running)
