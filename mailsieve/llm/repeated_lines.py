"""Drop lines that many documents share: licence notes, menus, signatures.

Most lines occur once, so they needn't move.  A first pass notes the lines of all documents in two
Bloom filters: what was seen, and what was seen again.  Only lines in the second one are suspected
repeats; their 16-byte tags are counted exactly, and the documents that hold confirmed ones lose them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.llm.stored import stored
from mailsieve.sources.tables import read_table
from mailsieve.workers import ship_by_value

SPACE = b" \t\n\v\f\r"
TAG_BYTES = 16
BITS_PER_LINE = 8
MIN_BITS, MAX_BITS = 1 << 18, 1 << 28  # a filter takes 32 MB at most; beyond 34 million lines more of them are suspected
PART_BITS = 1 << 18
PROBES = 3


def line_tag(line: bytes) -> bytes | None:
    """Tag of ``line`` without white space at its ends and with A-Z lower-cased; None if nothing is left."""
    key = line.strip(SPACE).lower()
    return hashlib.sha256(key).digest()[:TAG_BYTES] if key else None


def text_tags(text: pa.Scalar) -> set[bytes]:
    """The different tags of the lines of ``text``."""
    lines = bytes(text.as_buffer() or b"").split(b"\n") if text.is_valid else []
    return {line_tag(line) for line in lines} - {None}


def probes(tags: np.ndarray, bits: int) -> np.ndarray:
    """Places of each tag (a row of two 64-bit numbers) in a filter of ``bits`` bits."""
    steps = np.arange(PROBES, dtype=np.uint64)[:, None]
    with np.errstate(over="ignore"):
        return ((tags[:, 0] + steps * (tags[:, 1] | np.uint64(1))) & np.uint64(bits - 1)).astype(np.int64)


def as_numbers(tags: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(tags), "<u8").reshape(-1, 2)


def holds(bloom: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bloom[places >> 3] >> (places & 7).astype(np.uint8) & 1).all(axis=0)


def add(bloom: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bloom, places >> 3, np.left_shift(1, places & 7).astype(np.uint8))


def note_lines(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Note the lines of one task in two filters; gives the parts of them that aren't empty."""

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            tags = as_numbers([tag for text in batch.column(0) for tag in text_tags(text)])
            different, first, count = np.unique(tags[:, 0], return_index=True, return_counts=True)
            places = probes(tags[first], bits)
            add(twice, places[:, (count > 1) | holds(once, places)])
            add(once, places)
        for part in range(bits // PART_BITS):
            piece = slice(part * PART_BITS // 8, (part + 1) * PART_BITS // 8)
            if once[piece].any():
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([once[piece].tobytes()]), pa.array([twice[piece].tobytes()])], ["part", "once", "twice"])

    return note


def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the tasks' pieces of each part, which come sorted; holds one part at a time."""
    current, once, twice = None, None, None
    done = lambda: pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([twice.tobytes()])], ["part", "twice"])
    for batch in batches:
        for part, seen, again in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            seen, again = np.frombuffer(seen, np.uint8), np.frombuffer(again, np.uint8)
            if part != current:
                if current is not None:
                    yield done()
                current, once, twice = part, seen, again
            else:
                twice = twice | again | (once & seen)
                once = once | seen
    if current is not None:
        yield done()


def seen_again(docs: DataFrame) -> tuple[int, dict[int, bytes]]:
    """Size in bits and parts of the filter of lines that more than one document of ``docs`` may hold."""
    lines = docs.agg(F.sum(line_count())).first()[0] or 0
    bits = min(MAX_BITS, max(MIN_BITS, 1 << (BITS_PER_LINE * lines - 1).bit_length()))
    noted = docs.select("text").mapInArrow(note_lines(bits), "part int, once binary, twice binary")
    merged = noted.repartition("part").sortWithinPartitions("part").mapInArrow(merge_parts, "part int, twice binary")
    return bits, {row.part: row.twice for row in merged.collect()}  # MAX_BITS bounds this


def line_count() -> F.Column:
    text = F.coalesce("text", F.lit(""))
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1


def suspected_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, tag`` for each different line of a document that others may hold too."""
    bits, parts = seen_again(docs)
    shared = docs.sparkSession.sparkContext.broadcast((bits, parts))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, parts = shared.value
        empty = bytes(PART_BITS // 8)
        bloom = np.frombuffer(b"".join(parts.get(part, empty) for part in range(bits // PART_BITS)), np.uint8)
        for batch in batches:
            found = [list(text_tags(text)) for text in batch.column(2)]
            tags = [tag for some in found for tag in some]
            hit = np.flatnonzero(holds(bloom, probes(as_numbers(tags), bits)))
            rows = pa.array(np.repeat(np.arange(len(found)), [len(some) for some in found])[hit], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array([tags[k] for k in hit], pa.binary())], ["doc_id", "text_hash", "tag"])

    hashed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return hashed.mapInArrow(suspects, "doc_id long, text_hash long, tag binary")


def without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without the lines of its ``dropped`` tags; where a tag is marked ``stays``, its first line stays."""
    kept, counts = [], []
    for text, entries in zip(texts, dropped, strict=True):
        if not text.is_valid or not entries.is_valid:
            kept.append(None)
            counts.append(0)
            continue
        stays = {entry["tag"]: entry["stays"] for entry in entries.as_py()}
        lines, left = bytes(text.as_buffer() or b"").split(b"\n"), []
        for line in lines:
            tag = line_tag(line)
            if tag not in stays or stays[tag]:
                left.append(line)
                if tag in stays:
                    stays[tag] = False
        kept.append(b"\n".join(left).decode())
        counts.append(len(lines) - len(left))
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(counts, pa.int64())], ["text", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """Take lines that ``min_docs`` (2 or more) documents of ``docs`` (doc_id, text) share out of all of them.

    Lines end at ``\\n`` and are compared without white space at their ends and with A-Z lower-cased; blank ones always stay.
    With ``keep_first`` a line stays where it first occurs, in the document of the smallest doc_id.  Returns doc_id, ``text``
    (the other lines, joined by ``\\n``), ``n_lines`` (before dropping) and ``n_dropped``, one row for each input row.  A null
    text is one empty line and comes back empty.  Every row counts as a document, repeated ones and those without a doc_id
    too.  A text must fit in a task's memory a few times over.  An empty input gives no row.  Other columns are ignored.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be 2 or more")
    suspects = stored(suspected_lines(docs), "suspected-lines")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    repeated = stored(suspects.groupBy("tag").agg(F.count("*").alias("n"), F.min(place).alias("first")).filter(F.col("n") >= min_docs), "repeated-lines")
    stays = (place == F.col("first")) if keep_first else F.lit(False)
    entry = F.struct("tag", F.coalesce(stays, F.lit(False)).alias("stays"))
    lost = stored(suspects.join(repeated, "tag").groupBy("doc_id", "text_hash").agg(F.collect_set(entry).alias("dropped")), "dropped-lines").alias("lost")

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_hash"), line_count().alias("n_lines")).alias("rows")
    same = F.col("rows.doc_id").eqNullSafe(F.col("lost.doc_id")) & (F.col("rows.text_hash") == F.col("lost.text_hash"))
    joined = rows.join(lost, same, "left").select("rows.*", "dropped")
    left = joined.withColumn("left", F.arrow_udf(without_lines, "struct<text: string, n_dropped: long>")(F.when(F.col("dropped").isNotNull(), F.col("text")), "dropped"))
    return left.select("doc_id", F.coalesce("left.text", "text").alias("text"), F.col("n_lines").cast("long"), "left.n_dropped")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the hash of what stays, for each row of ``documents``."""
    left = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


ship_by_value(__name__)
