"""Order-dependent linear learners (SGD, perceptron, passive-aggressive) on Spark.

Each row's update depends on the model left by the previous row, so these
learners cannot be a plain aggregate.  Training is cut into ranges of
``batches_per_range`` consecutive batches.  Every range is replayed by one
task that reads its rows in (batch, key) order and emits one snapshot per batch.

Ranges are trained in waves of 1, 2, 4, 8 and so on, those of a wave side by side.
They all start from the mean of the wave before, weighted by rows (iterative
parameter mixing, McDonald, Hall and Mann 2010), so a model goes on learning as
data grows, and n ranges take only log2(n) steps.  The version of a batch is the mean
of the wave's finished earlier ranges and the batch's own snapshot.  Within the first two
ranges this is exactly the sequential rule.

The method is the same for any number of rows: later rows never change an
earlier version, a task holds one batch at a time, and there is one snapshot per
batch.  A version also stores its range's own model, the sums of the wave's ranges
before and the model that the wave began with, so that training continues as if it had never stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from mailsieve.functions.hashing import N_FEATURES
from mailsieve.operators.batching import grouped_running_sum
from mailsieve.session import written
from mailsieve.workers import ship_by_value

ship_by_value(__name__)

# Squared distances of unit vectors that differ by less are equal but for rounding.
TIE = 1e-9

# Consecutive batches that one task replays.
BATCHES_PER_RANGE = 10


@dataclass(frozen=True)
class LinearRule:
    """Per-row update rule of a linear classifier with labels y in {-1, +1}.

    kind ``hinge``: SGD on hinge loss, L2 penalty ``alpha``; rate ``optimal``
    (``1 / (alpha (t0 + t - 1))``) or ``constant`` (``eta0``); update when
    ``y (w.x + b) <= 1``.  kind ``perceptron``: the same with update when
    ``y (w.x + b) <= 0``.  kind ``pa``: passive-aggressive PA-I with
    aggressiveness ``c``; rows with zero x are skipped.  Intercept steps are
    damped by ``intercept_decay``.
    """

    kind: str = "hinge"
    alpha: float = 1e-4
    learning_rate: str = "optimal"
    eta0: float = 1.0
    t0: float = 1000.0
    c: float = 1.0
    intercept_decay: float = 0.01

    def run(self, w: np.ndarray, b: float, t: int, x_rows: list, y: np.ndarray) -> tuple[np.ndarray, float, int]:
        """Apply the rule to rows ``(idx, val)`` in order; returns the new (w, b, t)."""
        decay = self.intercept_decay
        for (idx, val), yy in zip(x_rows, y):
            margin = yy * (float(np.dot(w[idx], val)) + b)
            if self.kind == "pa":
                sq = float(np.dot(val, val))
                if sq > 0:
                    tau = min(self.c, max(0.0, 1.0 - margin) / sq)
                    if tau:
                        w[idx] += tau * yy * val
                        b += decay * tau * yy
                continue
            t += 1
            if self.learning_rate == "optimal":
                eta = 1.0 / (self.alpha * (self.t0 + t - 1))
            else:
                eta = self.eta0
            w *= 1.0 - eta * self.alpha
            threshold = 1.0 if self.kind == "hinge" else 0.0
            if margin <= threshold:
                w[idx] += eta * yy * val
                b += decay * eta * yy
        return w, b, t


def linear_rule_for(settings: dict) -> LinearRule:
    """Rule from a settings row (model, loss, learning_rate, alpha, c)."""
    model = settings.get("model")
    if model == "pa":
        return LinearRule(kind="pa", c=float(settings.get("c") or 1.0))
    loss = settings.get("loss") or "hinge"
    rate = settings.get("learning_rate") or ("constant" if loss == "perceptron" else "optimal")
    return LinearRule(kind=loss, alpha=float(settings.get("alpha") or 1e-4), learning_rate=rate)


def _split_rows(pdf: pd.DataFrame) -> list:
    return [
        (np.asarray(i, dtype=np.int64), np.asarray(v, dtype=np.float64))
        for i, v in zip(pdf["f_idx"], pdf["f_val"])
    ]


def dense_rows(pdf: pd.DataFrame, n_features: int) -> np.ndarray:
    x = np.zeros((len(pdf), n_features))
    for r, (i, v) in enumerate(zip(pdf["f_idx"], pdf["f_val"])):
        if len(i):
            x[r, np.asarray(i, dtype=np.int64)] = v
    return x


SNAPSHOT = "range long, batch_id long, own array<double>, sums array<double>, base array<double>, wave long"


@dataclass(frozen=True)
class Start:
    """A stored version to continue from: its batch and its state (``own``, ``before`` and ``base``)."""

    batch_id: int
    state: Row


def wave_of(number: Column) -> Column:
    """The wave of a range: 0 for range 0, 1 for ranges 1 and 2, 2 for ranges 3 to 6 and so on."""
    return (F.length(F.bin(number + 1)) - 1).cast("long")


def whole_batches(chunks: Iterable[pd.DataFrame]) -> Iterator[tuple[int, int, pd.DataFrame]]:
    """Range, number and rows of each batch in ``chunks`` of sorted rows.  Holds one chunk and one batch at a time."""
    parts = ((ids, part) for chunk in chunks for ids, part in chunk.groupby(["range", "batch_id"], sort=False))
    for (number, batch_id), pieces in groupby(parts, key=itemgetter(0)):
        yield int(number), int(batch_id), pd.concat([part for _, part in pieces])


def model_sums(model: np.ndarray) -> np.ndarray:
    """A model (weights, bias, steps, rows) as values that add up over ranges: all times its rows, and the rows."""
    return np.append(model[:-1] * model[-1], model[-1])


def replayed(rows: DataFrame, key: str, wave: int, base: np.ndarray, going_on: tuple[int, np.ndarray] | None, step: Callable[[np.ndarray, pd.DataFrame], np.ndarray]) -> DataFrame:
    """One snapshot for each batch of a wave, whose ranges start from ``base``, but for the one ``going_on`` from a model of its own."""
    fresh = np.append(base[:-1], 0.0)
    first = dict([going_on] if going_on else [])

    def train(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, model = None, fresh
        for number, batch_id, part in whole_batches(chunks):
            if number != current:
                current, model = number, first.get(number, fresh)
            model = step(model, part)
            yield pd.DataFrame([(number, batch_id, model, model_sums(model), base, wave)], columns=["range", "batch_id", "own", "sums", "base", "wave"])

    # Spark sorts a range, on disk if need be, and the task replays it batch by batch: it never holds a whole range.
    return rows.repartition("range").sortWithinPartitions("range", "batch_id", F.col(key).asc_nulls_last()).mapInPandas(train, SNAPSHOT)


def range_ends(snapshots: DataFrame) -> DataFrame:
    """The sums of each range after its last batch, one row a value: wave, range, place, value."""
    ends = snapshots.groupBy("wave", "range").agg(F.max_by("sums", "batch_id").alias("sums"))
    return ends.select("wave", "range", F.posexplode("sums").alias("place", "value"))


def train_linear(
    rows: DataFrame,
    rule: LinearRule,
    key: str = "msg_id",
    features: str = "features",
    n_features: int = N_FEATURES,
    batches_per_range: int = BATCHES_PER_RANGE,
    start: Start | None = None,
) -> DataFrame:
    """Model after every batch: ``batch_id, weights, bias, rows_seen, t`` and the state to continue from (``own, before, base``).

    ``rows`` holds ``key, batch_id, label (0/1), features``; all its batches follow that of ``start``.
    ``t`` counts the steps that led to the batch's own snapshot.
    """

    def step(model: np.ndarray, part: pd.DataFrame) -> np.ndarray:
        bias, t, seen = model[n_features:]
        y = np.where(part["label"].to_numpy() == 1, 1.0, -1.0)
        w, bias, t = rule.run(model[:n_features].copy(), bias, t, _split_rows(part), y)
        return np.concatenate([w, [bias, t, seen + len(part)]])

    number = F.floor(F.col("batch_id") / batches_per_range).cast("long")
    prepared = rows.select(
        number.alias("range"), key, "batch_id", "label",
        F.transform(features, lambda f: f["idx"]).alias("f_idx"),
        F.transform(features, lambda f: f["val"]).alias("f_val"),
        wave_of(number).alias("wave"),
    )
    prepared = written(prepared, "training-rows", folders=("wave",))
    waves = {r["wave"] for r in prepared.select("wave").distinct().collect()}
    base, known, first_range, first_wave = np.zeros(n_features + 3), None, None, None
    if start:
        first_range = start.batch_id // batches_per_range
        first_wave = (first_range + 1).bit_length() - 1
        base, own = np.array(start.state["base"]), np.array(start.state["own"])
        # The version continued from stands for its range, and its sums for all ranges of the wave before that.
        known = rows.sparkSession.createDataFrame([
            (first_range, start.batch_id, own.tolist(), model_sums(own).tolist(), base.tolist(), first_wave),
            (first_range - 1, start.batch_id, [], start.state["before"], base.tolist(), first_wave),
        ], SNAPSHOT)
        waves.add(first_wave)
    done = []
    for wave in sorted(waves):
        if done:
            # One model's worth of values: the mean of the wave before, and all rows up to its end.
            total = np.array([r["value"] for r in range_ends(done[-1]).groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()])
            base = np.append(total[:-1] / total[-1], base[-1] + total[-1])
        going_on = (first_range, np.array(start.state["own"])) if start and wave == first_wave else None
        snapshots = replayed(prepared.filter(F.col("wave") == wave), key, wave, base, going_on, step)
        done.append(written(snapshots.unionAll(known) if going_on else snapshots, "model-snapshots"))
    snapshots = reduce(DataFrame.unionAll, done, rows.sparkSession.createDataFrame([], SNAPSHOT))
    running = grouped_running_sum(range_ends(snapshots), ["wave", "place"], "range", ["value"], inclusive=False)
    in_order = F.array_sort(F.collect_list(F.struct("place", "value_sum")))
    before = running.groupBy("range", "wave").agg(F.transform(in_order, lambda v: v["value_sum"]).alias("before"))
    new = snapshots.filter(F.col("batch_id") > start.batch_id) if start else snapshots
    versions = new.join(before, ["range", "wave"]).withColumn("total", F.zip_with("sums", "before", lambda x, y: x + y))
    total, n = F.col("total"), F.element_at("total", -1)
    return versions.select(
        "batch_id",
        F.transform(F.slice(total, 1, n_features), lambda v: v / n).alias("weights"),
        (total[n_features] / n).alias("bias"),
        (n + F.element_at("base", -1)).cast("long").alias("rows_seen"),
        F.col("own")[n_features + 1].cast("long").alias("t"),
        "own",
        "before",
        "base",
    )


def nearest(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index (ties to the lower number) and squared distance of the nearest centre of each row."""
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    idx = np.argmax(d <= d.min(axis=1, keepdims=True) + TIE, axis=1)
    return idx, d[np.arange(len(x)), idx]


def linear_score(features: Column, weights: Column, bias: Column) -> Column:
    """w.x + b over a sparse vector."""
    return F.aggregate(
        features, bias.cast("double"), lambda acc, f: acc + F.element_at(weights, f["idx"] + 1) * f["val"]
    )


def sq_distance(features: Column, center: Column | list[float]) -> Column:
    """Squared distance between a sparse vector and a dense centre: |c|^2 + sum over x of (x^2 - 2 x c)."""
    if isinstance(center, list):
        # The same for all rows, so it is added up only once.
        c_norm = F.lit(float(reduce(lambda acc, v: acc + v * v, center, 0.0)))
        center = F.array(*[F.lit(float(v)) for v in center])
    else:
        c_norm = F.aggregate(center, F.lit(0.0), lambda acc, v: acc + v * v)
    return F.aggregate(
        features,
        c_norm,
        lambda acc, f: acc + f["val"] * f["val"] - 2 * f["val"] * F.element_at(center, f["idx"] + 1),
    )
