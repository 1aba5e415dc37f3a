"""Nearest vectors by a block matrix join.

Candidates and queries are packed into blocks of vectors, and every pair of blocks is one matrix
product.  Vectors are held as 8-bit integers with a scale; the product of two such blocks gives all
distances with a proven bound on the error of rounding.  Only pairs that can still be among the
nearest are computed again in double precision.  Heaps keep the nearest of each query within a
task, and once more where the tasks' results meet.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.sources.tables import read_table
from mailsieve.workers import ship_by_value

CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 1024
LANES = 64  # at least
LANE_BLOCKS = 64  # candidate blocks in a lane, on average, once there are more than that many for each
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def to_int8(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127 (as floats, for the matrix product), their scales, lengths and rounding errors."""
    scale = np.abs(vectors).max(axis=1) / 127
    whole = np.rint(vectors / scale[:, None])
    norm = lambda x: np.sqrt(np.einsum("ij,ij->i", x, x))
    return whole.astype(np.float32), scale, norm(vectors), norm(vectors - whole * scale[:, None])


def whole_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` for whole numbers; 1,000 products of 8-bit numbers fit a 32-bit float exactly."""
    return sum(np.matmul(a[:, at : at + 1000], b[:, at : at + 1000].T).astype(np.float64) for at in range(0, a.shape[1], 1000))


def tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ``k`` nearest ``vectors`` of each query in this pair of blocks: query number, ids, distances."""
    q, q_scale, q_norm, q_error = to_int8(queries)
    v, v_scale, v_norm, v_error = to_int8(vectors)
    squares = q_norm[:, None] ** 2 + v_norm**2 - 2 * whole_products(q, v) * q_scale[:, None] * v_scale
    # |x.y - x'.y'| <= |x| |y - y'| + |x - x'| |y'|, and |y'| <= |y| + |y - y'|
    slack = 2 * (q_norm[:, None] * v_error + q_error[:, None] * (v_norm + v_error)) + 1e-9 * (q_norm[:, None] + v_norm) ** 2
    slack[query_ids[:, None] == ids] = np.inf  # a vector is no neighbour of its own
    upper = squares + slack
    most = np.partition(upper, k - 1, axis=1)[:, k - 1] if upper.shape[1] > k else np.full(len(queries), np.finfo(float).max)
    near = (squares - slack <= most[:, None]) & np.isfinite(slack)
    for row in np.flatnonzero(near.any(axis=1)):
        kept = np.flatnonzero(near[row])
        scores = np.sqrt(((vectors[kept] - queries[row]) ** 2).sum(axis=1))
        best = np.lexsort((ids[kept], scores))[:k]
        yield row, ids[kept][best], scores[best]


def keep_nearest(heap: list[tuple[float, int]], score: float, vec_id: int, k: int) -> None:
    """Heap of the ``k`` nearest so far with the farthest on top; of equal scores the larger id is farther."""
    item = (-score, -vec_id)
    if len(heap) < k:
        heapq.heappush(heap, item)
    elif item > heap[0]:
        heapq.heapreplace(heap, item)


def pack_blocks(rows: DataFrame, size: int, copies: int) -> DataFrame:
    """Pack ``rows`` (vec_id, vector) into blocks of up to ``size`` vectors of one length.

    A block holds only the first ``copies`` ids of equal vectors: no others can be among the nearest.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(ids: list[int], vectors: list[np.ndarray]) -> pa.RecordBatch:
            order = np.argsort(ids, kind="stable")
            ids, grid = np.array(ids)[order], np.stack(vectors)[order]
            if copies:
                _, same = np.unique(grid.view(np.dtype((np.void, grid.dtype.itemsize * grid.shape[1]))).ravel(), return_inverse=True)
                by_vector = np.argsort(same, kind="stable")
                first = np.searchsorted(same[by_vector], same[by_vector])
                keep = np.sort(by_vector[np.arange(len(ids)) - first < copies])
                ids, grid = ids[keep], grid[keep]
            return pa.RecordBatch.from_pydict({"width": [grid.shape[1]], "ids": [ids.astype("<i8").tobytes()], "vectors": [grid.astype("<f8").tobytes()]})

        held = defaultdict(lambda: ([], []))
        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                vector = vector.values.to_numpy(zero_copy_only=False)
                ids, vectors = held[len(vector)]
                ids.append(vec_id)
                vectors.append(vector + 0.0)  # -0.0 becomes 0.0, so that equal vectors have equal bytes
                if len(ids) == size:
                    yield block(*held.pop(len(vector)))
        for ids, vectors in held.values():
            yield block(ids, vectors)

    return rows.mapInArrow(blocks, "width long, ids binary, vectors binary")


def usable_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row (vec_id, vector) for each id, without null, zero and non-finite vectors; of several rows with an id the least vector counts."""
    vector = F.col(vector_column).cast("array<double>")
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall(vector, sound) & F.exists(vector, lambda x: x != 0) & F.col(id_column).isNotNull()
    return table.filter(usable).groupBy(F.col(id_column).cast("long").alias("vec_id")).agg(F.min(vector).alias("vector"))


def lanes_for(candidates: int) -> int:
    return max(LANES, -(-candidates // (CANDIDATE_BLOCK * LANE_BLOCKS)))


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int = 10, lanes: int | None = None) -> DataFrame:
    """The ``k`` nearest ``candidates`` of each query by Euclidean distance; both have vec_id and vector.

    Returns query_id, rank (from 1), vec_id and score, nearest first and equal distances by smaller vec_id.  A query's
    own id is left out.  Only vectors of equal length are compared.  Fewer candidates give fewer rows; an empty side
    gives none.  Every pair of blocks meets in one task: candidate blocks are dealt to ``lanes``, and the query blocks
    go to each lane.  By default the lanes grow in number with the candidates.
    """
    lanes = lanes or lanes_for(candidates.count())
    lane = F.pmod(F.xxhash64("ids"), F.lit(lanes))
    blocks = pack_blocks(candidates.select("vec_id", "vector"), CANDIDATE_BLOCK, k + 1).withColumn("lane", lane)
    asked = pack_blocks(queries.select("vec_id", "vector"), QUERY_BLOCK, 0).select(
        "width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))).alias("lane")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = batch.slice(row, 1).to_pylist()[0]
                grid = lambda name, x=x: np.frombuffer(x[name], "<f8").reshape(-1, x["width"])
                ids, query_ids = np.frombuffer(x["ids"], "<i8"), np.frombuffer(x["query_ids"], "<i8")
                found = list(tile(query_ids, grid("queries"), ids, grid("vectors"), k))
                if found:
                    n = [len(best) for _, best, _ in found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(query_ids[[r for r, _, _ in found]], n)), *(pa.array(np.concatenate([f[c] for f in found])) for c in (1, 2))], schema=FOUND
                    )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = defaultdict(list)
        for batch in batches:
            for query_id, vec_id, score in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                keep_nearest(heaps[query_id], score, vec_id, k)
        for query_id, heap in heaps.items():
            nearest = sorted(heap, reverse=True)
            yield pa.RecordBatch.from_pydict({
                "query_id": [query_id] * len(nearest), "rank": pa.array(range(1, len(nearest) + 1), pa.int32()),
                "vec_id": [-i for _, i in nearest], "score": [-s for s, _ in nearest],
            })

    tiles = blocks.join(asked, ["lane", "width"]).select("width", "ids", "vectors", "query_ids", "queries")
    found = tiles.mapInArrow(compare, "query_id long, vec_id long, score double")
    return found.repartition("query_id").mapInArrow(merge, "query_id long, rank int, vec_id long, score double")


def nearest_embeddings(spark: SparkSession, data_dir: str, every: int = 100) -> DataFrame:
    """The 10 nearest ``embeddings`` of each one whose vec_id is divisible by ``every``, searched among all others."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    return nearest_vectors(vectors.filter(F.col("vec_id") % every == 0), vectors)


ship_by_value(__name__)
