"""Find documents with identical texts by comparing recipes of content-defined chunks.

A text is cut where its own bytes say so, so equal passages give equal chunks wherever they
stand.  A chunk is known by a 64-bit tag.  The chunk store holds, for each tag, the SHA-256
digests seen under it; tag and place in that list are the chunk's verified identifier.  Two
texts are equal when their ordered identifier lists are.  Texts never leave the task that
reads them: only tags and digests move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsieve.llm.stored import stored
from mailsieve.sources.tables import read_table
from mailsieve.workers import ship_by_value

CHUNK_BITS = 11  # a cut after one place in 2,048 on average
MIX = np.uint64(0x9E3779B97F4A7C15)
CHUNKS = pa.list_(pa.struct([("tag", pa.int64()), ("digest", pa.binary())]))


def cut_points(text: memoryview, bits: int = CHUNK_BITS) -> np.ndarray:
    """Ends of the chunks of ``text``: after 8-byte windows whose hash starts with ``bits`` zeros, and at the end."""
    if len(text) < 8:
        return np.array([len(text)])
    windows = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    with np.errstate(over="ignore"):
        hits = np.flatnonzero((windows * MIX) >> np.uint64(64 - bits) == 0)
    hits = hits[np.diff(hits, prepend=-2) > 1]  # of a run of equal bytes, the first place only
    return np.unique(np.append(hits + 8, len(text)))


def text_recipes(docs: DataFrame) -> DataFrame:
    """``row`` (a number of this row), doc_id, text_sha256 and the chunks of each text in order; null counts as empty."""

    def recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, chunks = [], []
            for value in batch.column(2):
                text = memoryview(value.as_buffer() or b"") if value.is_valid else memoryview(b"")
                hashes.append(hashlib.sha256(text).hexdigest())
                ends = cut_points(text).tolist()
                digests = [hashlib.sha256(text[a:b]).digest() for a, b in zip([0, *ends], ends, strict=False)]
                chunks.append([{"tag": int.from_bytes(d[:8], "little", signed=True), "digest": d} for d in digests])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(hashes), pa.array(chunks, CHUNKS)], ["row", "doc_id", "text_sha256", "chunks"]
            )

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return numbered.mapInArrow(recipes, "row long, doc_id long, text_sha256 string, chunks array<struct<tag: long, digest: binary>>")


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group ``docs`` (doc_id, text) by identical text; one row for each input row.

    Of equal texts the row with the largest doc_id stays (``kept``), a null doc_id being the smallest.
    Of repeated rows with that doc_id one stays.  A null text counts as empty, and all empty texts are
    equal.  An empty input gives no row.  Other columns are ignored.
    """
    texts = stored(text_recipes(docs), "text-recipes")
    chunks = texts.select("row", F.posexplode("chunks").alias("place", "chunk")).select("row", "place", "chunk.*")
    store = chunks.groupBy("tag").agg(F.array_sort(F.collect_set("digest")).alias("contents"))
    verified = F.struct("place", "tag", F.array_position("contents", F.col("digest")).alias("content"))
    recipes = chunks.join(store, "tag").groupBy("row").agg(F.array_sort(F.collect_list(verified)).alias("recipe"))
    rows = texts.select("row", "doc_id", "text_sha256").join(recipes, "row")
    groups = rows.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    return rows.join(groups, "recipe").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``exact_copies`` keeps, with all their columns."""
    key = lambda doc_id, text_hash: F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("null")), text_hash)
    kept = exact_copies(docs).filter("kept").select(key(F.col("doc_id"), F.col("text_sha256")).alias("key"))
    whole = docs.select(key(docs["doc_id"], F.sha2(F.coalesce(docs["text"], F.lit("")), 256)).alias("key"), F.struct("*").alias("doc"))
    repeats = Window.partitionBy("key").orderBy("key")  # repeated rows only
    first = whole.join(kept, "key", "left_semi").withColumn("repeat", F.row_number().over(repeats)).filter("repeat = 1")
    return first.select("doc.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical texts in ``documents`` and the row of each that stays."""
    return exact_copies(read_table(spark, data_dir, "documents"))


ship_by_value(__name__)
