"""Token ids in compressed byte or bit planes, with an index of the documents in each block.

Ids follow each other in ascending ``doc_id`` order and are cut into blocks of a fixed number
of ids.  A block is transposed, so that equal bytes (or bits) of all its ids lie side by side,
and each plane is compressed on its own.  High planes are almost constant and nearly vanish.

One row of the table is one block.  Its index columns (``documents`` and the counts) can be
read without the planes.  The table is written by Spark itself, so it can lie in any store
that Spark reaches, and a task that is lost is simply written again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsieve.llm.tokens import encoder, vocabulary_file
from mailsieve.session import scratch_path
from mailsieve.sources.tables import read_table
from mailsieve.workers import ship_by_value

BLOCK_IDS = 1 << 16
BLOCKS = """shard int, block int, first long, n_ids int, unit string, planes array<binary>,
    documents array<struct<row: long, doc_id: long, n_tokens: long, skipped: long, length: long>>"""
PIECES = "shard int, row long, doc_id long, n_tokens long, position long, skipped long, length long, ids binary"
DOCUMENTS = pa.list_(pa.struct([(name, pa.int64()) for name in ("row", "doc_id", "n_tokens", "skipped", "length")]))


def to_planes(ids: np.ndarray, unit: str) -> list[bytes]:
    """Compress each byte plane (4) or bit plane (32) of unsigned 32-bit ids."""
    import zstandard

    grid = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if unit == "bit":
        grid = np.unpackbits(grid, axis=1, bitorder="little")
        return [zstandard.compress(np.packbits(plane).tobytes()) for plane in grid.T]
    return [zstandard.compress(plane.tobytes()) for plane in grid.T]


def from_planes(planes: list[bytes], n_ids: int, unit: str) -> np.ndarray:
    import zstandard

    rows = [np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in planes]
    if unit == "bit":
        grid = np.packbits(np.stack([np.unpackbits(r, count=n_ids) for r in rows], axis=1), axis=1, bitorder="little")
    else:
        grid = np.stack(rows, axis=1)
    return np.ascontiguousarray(grid).view("<u4").ravel()


def write_token_blocks(
    docs: DataFrame, path: str, vocabulary: str, end_id: int = 1, block_ids: int = BLOCK_IDS, unit: str = "byte"
) -> None:
    """Encode ``docs`` (doc_id, text) and write the ids of all documents to a new table at ``path``.

    Every document ends with ``end_id``; a null or empty text has that id only.  Rows with the same
    doc_id are all kept, in the order of a hash of their texts.  A null doc_id comes first.  An empty
    input gives an empty table.  Other columns are ignored.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, encode = TaskContext.get().partitionId(), encoder(vocabulary).encode
        held, index, n_held, first, block, row = [], [], 0, 0, 0, 0

        def flush(ids: np.ndarray) -> pa.RecordBatch:
            columns = [[shard], [block], [first], [len(ids)], [unit], [to_planes(ids, unit)]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.string(), pa.list_(pa.binary())]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)] + [pa.array([index], DOCUMENTS)]
            return pa.RecordBatch.from_arrays(arrays, [f.split()[0] for f in ("shard", "block", "first", "n_ids", "unit", "planes", "documents")])

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(x.as_py() for x in batch.column(1)), strict=True):
                ids = np.append(ids, np.uint32(end_id))
                at = 0
                while at < len(ids):
                    part = ids[at : at + block_ids - n_held]
                    held.append(part)
                    index.append({"row": row, "doc_id": doc_id, "n_tokens": len(ids), "skipped": at, "length": len(part)})
                    at += len(part)
                    n_held += len(part)
                    if n_held == block_ids:
                        yield flush(np.concatenate(held))
                        first, block = first + n_held, block + 1
                        held, index, n_held = [], [], 0
                row += 1
        if n_held:
            yield flush(np.concatenate(held))

    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_token_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Decode a table of blocks: one row for each part of a document in a block, with its ids (little-endian)."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(batch.num_rows):
                x = batch.slice(block, 1).to_pylist()[0]
                ids = from_planes(x["planes"], x["n_ids"], x["unit"])
                ends = np.cumsum([d["length"] for d in x["documents"]])
                rows = [
                    {"shard": x["shard"], **d, "position": x["first"] + end - d["length"], "ids": ids[end - d["length"] : end].tobytes()}
                    for d, end in zip(x["documents"], ends.tolist(), strict=True)
                ]
                yield pa.RecordBatch.from_pylist(rows, schema=PIECE_SCHEMA)

    return spark.read.parquet(path).mapInArrow(pieces, PIECES)


PIECE_SCHEMA = pa.schema(
    [("shard", pa.int32())]
    + [(name, pa.int64()) for name in ("row", "doc_id", "n_tokens", "position", "skipped", "length")]
    + [("ids", pa.binary())]
)


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """One row for each stored document: doc_id, start, n_tokens and ids_crc32 of the ids read back.

    Only documents that lie in more than one block carry their ids to the task that joins them.
    """
    whole = F.col("length") == F.col("n_tokens")
    parts = read_token_pieces(spark, path).select(
        "shard", "row", "doc_id", "n_tokens", "position", "skipped",
        F.when(whole, F.crc32("ids")).alias("crc"), F.when(~whole, F.col("ids")).alias("ids"),
    )
    joined = F.aggregate(F.array_sort("parts"), F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    documents = (
        parts.groupBy("shard", "row", "doc_id", "n_tokens")
        .agg(F.min("position").alias("position"), F.max("crc").alias("crc"), F.collect_list(F.struct("skipped", "ids")).alias("parts"))
        .withColumn("crc", F.coalesce("crc", F.crc32(joined)))
    )
    totals = spark.read.parquet(path).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a shard
    bases = totals.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    return documents.join(bases, "shard").select(
        "doc_id", (F.col("base") + F.col("position")).alias("start"), "n_tokens", F.col("crc").alias("ids_crc32")
    )


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all ``documents`` as compressed planes, read them back and give a checksum for each document."""
    path = scratch_path(spark, "token-blocks")
    write_token_blocks(read_table(spark, data_dir, "documents"), path, vocabulary_file("word_bpe_49k.json"))
    return token_checksums(spark, path)


ship_by_value(__name__)
