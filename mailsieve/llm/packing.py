"""Pack tokenised documents into training sequences of a fixed length.

Documents are dealt at random into groups of about ``group_docs``, or fewer long ones.  Each group is packed on its
own by first-fit decreasing: pieces go, longest first, to the first sequence with room.  A
tournament tree over the free room of the sequences finds that sequence in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.llm.tokens import encoder, vocabulary_file
from mailsieve.sources.tables import read_table
from mailsieve.workers import ship_by_value

SEQUENCE_TOKENS = 2048
GROUP_DOCS = 4096
GROUP_BYTES = 1 << 24  # of text; a task holds the ids of one group
PACKED = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())]
)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each item; ``sizes`` are 1 to ``capacity`` and must fall."""
    leaves = 1 << max(0, int(len(sizes) - 1).bit_length())
    room = [capacity] * (2 * leaves)  # node k has the larger room of nodes 2k and 2k + 1
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for item, size in enumerate(sizes.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack_group(lengths: np.ndarray, capacity: int) -> dict[str, np.ndarray]:
    """Cut documents at multiples of ``capacity`` and pack the pieces; row numbers of ``lengths`` name the documents."""
    n_pieces = -(-lengths // capacity)
    doc = np.repeat(np.arange(len(lengths)), n_pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)) * capacity
    length = np.minimum(capacity, lengths[doc] - start)
    order = np.argsort(-length, kind="stable")
    doc, start, length = doc[order], start[order], length[order]
    bins, offset = first_fit_decreasing(length, capacity)
    return {"doc": doc, "start": start, "length": length, "bin": bins, "offset": offset}


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int = 1, capacity: int = SEQUENCE_TOKENS, group_docs: int = GROUP_DOCS
) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and pack them; one row for each piece, with its ids (little-endian, 32 bits).

    Every id lies in one piece.  A null or empty text has the end id only.  Rows with the same doc_id
    are packed each on its own.  An empty input gives no piece.  Other columns are ignored.
    """
    size = docs.agg(F.count("*").alias("docs"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    groups = max(1, -(-size["docs"] // group_docs), -(-size["bytes"] // GROUP_BYTES))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        group, doc_ids, ids = None, [], []

        def close() -> Iterator[pa.RecordBatch]:
            lengths = np.array([len(x) for x in ids], np.int64)
            x = pack_group(lengths, capacity)
            for at in range(0, len(x["doc"]), 1024):
                doc, start, length = (x[k][at : at + 1024] for k in ("doc", "start", "length"))
                columns = [
                    pa.array([doc_ids[d] for d in doc], pa.int64()), start, length, lengths[doc],
                    x["bin"][at : at + 1024] + (group << 32), x["offset"][at : at + 1024],
                    pa.array([ids[d][s : s + n].tobytes() for d, s, n in zip(doc, start, length, strict=True)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], schema=PACKED)

        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in (0, 1)), encode(x.as_py() for x in batch.column(2)), strict=True)
            for of, doc_id, found in rows:
                if of != group:
                    if ids:
                        yield from close()
                    group, doc_ids, ids = of, [], []
                doc_ids.append(doc_id)
                ids.append(np.append(found, np.uint32(end_id)))
        if ids:
            yield from close()

    key = F.xxhash64("doc_id", "text")
    dealt = docs.select(F.pmod(key, F.lit(groups)).alias("group"), "doc_id", "text", key.alias("key"))
    ordered = dealt.repartition("group").sortWithinPartitions("group", "key").drop("key")
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return ordered.mapInArrow(packed, schema)


def packed_pieces(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The pieces of ``pack_documents`` with a checksum in place of their ids."""
    return pack_documents(docs, vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in sequences of 2048 tokens."""
    return packed_pieces(read_table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.json"))


ship_by_value(__name__)
