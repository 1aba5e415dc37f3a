"""Deterministic k-means seeding, nearest-centre assignment and Lloyd iterations.

Centres are model-sized (k x dimensions doubles), so they travel to the tasks
as literals inside the expression; rows never leave their partitions except
as per-cluster partial sums.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsieve.functions.hashing import N_FEATURES
from mailsieve.operators.sequential import TIE, sq_distance
from mailsieve.workers import ship_by_value

ship_by_value(__name__)


def to_dense(features_row, n_features: int = N_FEATURES) -> list[float]:
    out = [0.0] * n_features
    for f in features_row or []:
        out[f["idx"]] = float(f["val"])
    return out


def nearest_center(distances: list[Column]) -> tuple[Column, Column]:
    """(cluster, squared distance) of the nearest centre; ties, up to rounding, go to the lower cluster number."""

    def pick(d: Column) -> Column:
        near = F.transform(d, lambda x: x <= F.array_min(d) + TIE)
        cluster = F.array_position(near, F.lit(True)).cast("int")
        return F.struct((cluster - 1).alias("cluster"), F.element_at(d, cluster).alias("sq_dist"))

    # Inside a lambda the distances are a value, not an expression to work out at each mention.
    found = F.transform(F.array(F.array(*distances)), pick)[0]
    return found["cluster"], found["sq_dist"]


def assign_sparse(df: DataFrame, centers: list[list[float]], features: str = "features") -> DataFrame:
    """Add ``cluster`` and ``sq_dist`` for sparse hashed vectors."""
    cluster, dist = nearest_center([sq_distance(F.col(features), list(c)) for c in centers])
    return df.withColumn("cluster", cluster).withColumn("sq_dist", dist)


def two_seeds(train: DataFrame, key: str = "msg_id", features: str = "features", n_features: int = N_FEATURES):
    """c0: vector of the smallest key with a non-zero vector; c1: the vector farthest from c0 (ties: smallest key)."""
    first = train.filter(F.size(features) > 0).orderBy(key).select(features).first()
    if first is None:
        return [[0.0] * n_features, [0.0] * n_features]
    c0 = to_dense(first[features], n_features)
    distances = train.select(key, features, sq_distance(F.col(features), c0).alias("d"))
    farthest = distances.agg(F.max("d")).first()[0]
    far = distances.filter(F.col("d") >= farthest - TIE).orderBy(key).select(features).first()
    return [c0, to_dense(far[features], n_features)]




def _matrix(pdf, vec: str) -> np.ndarray:
    return np.vstack([np.asarray(v, dtype=np.float64) for v in pdf[vec]]) if len(pdf) else np.zeros((0, 0))


def _sq_dists(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)


def farthest_point_seeds(df: DataFrame, key: str, vec: str, k: int) -> list[list[float]]:
    """Seed 1: the vector of the smallest key; then repeatedly the vector farthest from its nearest seed.

    Each new seed is one distributed pass in which every partition reports
    only its own farthest row; ties go to the smallest key.
    """
    rows = df.filter(F.col(vec).isNotNull())
    first = rows.orderBy(key).select(vec).first()
    if first is None:
        return []
    seeds = [[float(v) for v in first[vec]]]
    while len(seeds) < k:
        centers = np.array(seeds)

        def farthest(batches, centers=centers):
            for pdf in batches:
                if not len(pdf):
                    continue
                d = _sq_dists(_matrix(pdf, vec), centers).min(axis=1)
                order = np.lexsort((pdf[key].to_numpy(), -d))
                i = order[0]
                yield pd.DataFrame({"d": [float(d[i])], "key": [int(pdf[key].iloc[i])], "vec": [list(pdf[vec].iloc[i])]})

        best = (
            rows.select(key, vec)
            .mapInPandas(farthest, "d double, key long, vec array<double>")
            .orderBy(F.col("d").desc(), F.col("key").asc())
            .first()
        )
        seeds.append([float(v) for v in best["vec"]])
    return seeds


def lloyd(df: DataFrame, key: str, vec: str, k: int, max_rounds: int = 50) -> tuple[list[list[float]], int]:
    """Lloyd's k-means from farthest-point seeds until no assignment changes (or ``max_rounds``).

    Each round is one pass: every partition assigns its rows to the current
    centres (and to the previous ones, to detect change) with NumPy and emits
    k partial sums.  Spark adds these up, so k x dimensions numbers come back
    however large the table is.  Empty clusters keep their centre.  Rows without a vector take no part.
    """
    rows = df.filter(F.col(vec).isNotNull()).select(vec)
    centers = np.array(farthest_point_seeds(df, key, vec, k))
    if len(centers) == 0:
        return [], 0
    dim = centers.shape[1]
    prev = None
    rounds = 0
    while rounds < max_rounds:
        rounds += 1

        def partial(batches, cur=centers, old=prev):
            n, sums, changed = np.zeros(len(cur), np.int64), np.zeros(cur.shape), 0
            for pdf in batches:
                if not len(pdf):
                    continue
                x = _matrix(pdf, vec)
                a = _sq_dists(x, cur).argmin(axis=1)
                changed += int((a != _sq_dists(x, old).argmin(axis=1)).sum()) if old is not None else len(a)
                n += np.bincount(a, minlength=len(cur))
                for j in range(len(cur)):
                    sums[j] += x[a == j].sum(axis=0)
            out = [(j, int(n[j]), sums[j].tolist(), changed) for j in range(len(cur))]
            yield pd.DataFrame(out, columns=["cluster", "n", "s", "changed"])

        parts = rows.mapInPandas(partial, "cluster int, n long, s array<double>, changed long")
        totals = (
            parts.select("cluster", "n", "changed", F.posexplode("s").alias("place", "x"))
            .groupBy("cluster", "place")
            .agg(F.sum("n").alias("n"), F.sum("changed").alias("changed"), F.sum("x").alias("x"))
            .collect()
        )
        if prev is not None and all(r["changed"] == 0 for r in totals):
            break
        n = np.zeros(len(centers))
        sums = np.zeros((len(centers), dim))
        for r in totals:
            n[r["cluster"]] = r["n"]
            sums[r["cluster"], r["place"]] = r["x"]
        new = centers.copy()
        filled = n > 0
        new[filled] = sums[filled] / n[filled][:, None]
        prev, centers = centers, new
    return centers.tolist(), rounds


def assign_vectors(df: DataFrame, centers: list[list[float]], key: str, vec: str, keep: list[str]) -> DataFrame:
    """``key, keep..., cluster`` (nearest centre, ties to the lower number; NULL without a vector)."""
    c = np.array(centers)

    def assign(batches):
        for pdf in batches:
            cluster = np.full(len(pdf), -1)
            has = pdf[vec].notna().to_numpy()
            if has.any() and len(c):
                cluster[has] = _sq_dists(_matrix(pdf[has], vec), c).argmin(axis=1)
            out = pdf[[key, *keep]].copy()
            out["cluster"] = pd.array([int(v) if v >= 0 else None for v in cluster], dtype="Int32")
            yield out

    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in df.select(key, *keep).schema] + ["cluster int"])
    return df.select(key, vec, *keep).mapInPandas(assign, schema)
