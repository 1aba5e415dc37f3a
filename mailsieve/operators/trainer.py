"""Train the four models batch by batch into a versioned model store, resumably.

``update`` takes featurised rows that carry a ``batch_id`` and, for each
model, starts from the newest complete version below the first batch it is
given, trains every batch it is given, and writes one version per batch.
Writing version N again (a replayed streaming batch, a restarted job)
replaces it, so replays never count twice.  With ``skip_done`` batches that
already have complete versions are skipped, which is how a restarted table
job resumes.  Feature settings are stored with every version and a mismatch
is refused.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.functions.hashing import N_FEATURES
from mailsieve.operators.batching import running_sum_before
from mailsieve.operators.kmeans import two_seeds
from mailsieve.operators.minibatch_kmeans import train_kmeans
from mailsieve.operators.naive_bayes import nb_state_history
from mailsieve.operators.sequential import BATCHES_PER_RANGE, LinearRule, Start, train_linear
from mailsieve.sources.model_store import ModelStore

MODELS = ("nb", "sgd", "pa", "kmeans")

DEFAULT_RULES = {
    "sgd": LinearRule(kind="hinge", learning_rate="optimal"),
    "pa": LinearRule(kind="pa", c=1.0),
}


@dataclass
class FourModelTrainer:
    store: ModelStore
    settings: dict
    n_features: int = N_FEATURES
    batches_per_range: int = BATCHES_PER_RANGE
    rules: dict = field(default_factory=lambda: dict(DEFAULT_RULES))

    def _start(self, model: str, first_batch: int):
        """Newest complete version below ``first_batch``: (version, state, rows seen up to it)."""
        row = self.store.newest(model, below=first_batch, settings=self.settings)
        if row is None:
            return None, None, 0
        return int(row["version"]), self.store.read_state(model, row), int(row["rows_seen"] or 0)

    def pending(self, rows: DataFrame) -> DataFrame:
        """Rows of batches after the newest version every model has completed."""
        done = [self.store.latest_version(m, settings=self.settings) for m in MODELS]
        if any(v is None for v in done):
            return rows
        return rows.filter(F.col("batch_id") > min(done))

    def update(self, rows: DataFrame, skip_done: bool = False) -> tuple[int, int] | None:
        """Train all four models on ``rows`` (``msg_id, batch_id, label, features``).

        Returns the first and last batch trained, or None when there was nothing to train.
        """
        if skip_done:
            rows = self.pending(rows)
        # Featurised once, used by all four models.
        rows = rows.select("msg_id", "batch_id", "label", "features").persist()
        try:
            bounds = rows.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")).first()
            if bounds["lo"] is None:
                return None
            first = int(bounds["lo"])
            # Rows seen up to each batch of this update, computed once for all four models.
            per_batch = rows.groupBy("batch_id").agg(F.count("*").alias("n"))
            cumulative = running_sum_before(per_batch, "batch_id", "n", "before").select(
                "batch_id", (F.col("before") + F.col("n")).alias("cum")
            ).persist()
            # The four models read and write only their own versions, so their jobs run side by side.
            with ThreadPoolExecutor(max_workers=4) as pool:
                pending = [
                    pool.submit(self._update_nb, rows, first, cumulative),
                    pool.submit(self._update_linear, "sgd", rows, first, cumulative),
                    pool.submit(self._update_linear, "pa", rows, first, cumulative),
                    pool.submit(self._update_kmeans, rows, first, cumulative),
                ]
                for job in pending:
                    job.result()
            cumulative.unpersist()
            return first, int(bounds["hi"])
        finally:
            rows.unpersist()

    @staticmethod
    def _rows_seen(cumulative: DataFrame, base: int) -> DataFrame:
        return cumulative.select("batch_id", (F.col("cum") + F.lit(base)).cast("long").alias("rows_seen"))

    def _update_nb(self, rows: DataFrame, first: int, cumulative: DataFrame) -> None:
        _, state, seen_before = self._start("nb", first)
        history = nb_state_history(rows, self.n_features)
        if state is not None:
            base = state.select("label", "idx", F.col("n_on").alias("b_on"), F.col("n_docs").alias("b_docs"))
            history = history.join(F.broadcast(base), ["label", "idx"], "left").select(
                "batch_id",
                "label",
                "idx",
                (F.col("n_on") + F.coalesce("b_on", F.lit(0))).alias("n_on"),
                (F.col("n_docs") + F.coalesce("b_docs", F.lit(0))).alias("n_docs"),
            )
        self.store.write_versions("nb", history, "batch_id", self.settings, self._rows_seen(cumulative, seen_before))

    def _update_linear(self, model: str, rows: DataFrame, first: int, cumulative: DataFrame) -> None:
        version, state, seen_before = self._start(model, first)
        start = None if state is None else Start(version, state.first())
        versions = train_linear(rows, self.rules[model], batches_per_range=self.batches_per_range, start=start)
        self.store.write_versions(
            model,
            versions.drop("rows_seen"),
            "batch_id",
            self.settings,
            self._rows_seen(cumulative, seen_before),
        )

    def _update_kmeans(self, rows: DataFrame, first: int, cumulative: DataFrame) -> None:
        _, state, seen_before = self._start("kmeans", first)
        start, seeds = None, []
        if state is not None:
            start = state.orderBy("cluster").collect()
        else:
            seeds = two_seeds(rows.filter(F.col("batch_id") == first), n_features=self.n_features)
        versions = train_kmeans(rows, seeds, start=start)
        self.store.write_versions(
            "kmeans",
            versions.drop("rows_seen"),
            "batch_id",
            self.settings,
            self._rows_seen(cumulative, seen_before),
        )
