"""Join documents whose sets of word shingles are nearly equal, without losing a link.

Equal sets are one node.  Sets are ordered from shingles that are rare in the corpus to common ones.
Two linked sets then have one of their first shingles in common: as many as one of them may lack in
the other, and one more.  Passages that many documents share come last and lead nowhere.

Sets with such a shingle in common are compared by signatures: bitmaps of their shingles and their
sizes bound the overlap.  Sets that the signatures can't keep apart form a cell, and links are looked
for in cells only.

Both comparisons use a signature tree.  A node of the tree has the combined bitmap of its sets and
the range of their sizes, which bound the overlap of any two sets below two nodes.  The tree is
traversed against itself; pairs of nodes that can't hold a link are dropped, and sets that are
connected already aren't compared again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsieve.llm.components import connected_components
from mailsieve.llm.stored import stored
from mailsieve.sources.tables import read_table
from mailsieve.workers import ship_by_value

FREQUENCY_CLASSES = 1 << 16  # shingles are counted by the first 16 bits of their hashes
COUNT_PARTS = 64
BLOCK_SETS = 1024
BITMAP_WORDS = 64
FAN_OUT = 4
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
BYTE_CODES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)[LOWER]
BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 21
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> list[np.ndarray]:
    """Powers of the base of the rolling hash and of its inverse, for ``n`` places."""
    if len(_POWERS[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _POWERS[k] = np.cumprod(table)
    return _POWERS


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of the shingles of each text: runs of ``words`` words, or all words if there are fewer."""
    at = 0
    while at < len(texts):
        end, size = at + 1, len(texts[at])
        while end < len(texts) and size + len(texts[end]) < SLICE_BYTES:
            size += len(texts[end])
            end += 1
        part = texts[at:end]
        at = end
        codes = np.frombuffer(b" " + b" ".join(part) + b" ", np.uint8)
        white = WHITE[codes]
        starts, ends = np.flatnonzero(white[:-1] & ~white[1:]) + 1, np.flatnonzero(~white[:-1] & white[1:]) + 1
        up, down = powers(len(codes))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_CODES[codes] * up[: len(codes)])])
        hashes = mixed((sums[ends] - sums[starts]) * down[starts])
        limits = np.searchsorted(starts, np.cumsum([1] + [len(t) + 1 for t in part]))
        runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            runs = runs * np.uint64(BASE) + hashes[k : k + len(runs)]
        runs = mixed(runs)
        for first, last in zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True):
            if last - first >= words:
                yield np.unique(runs[first : last - words + 1])
            else:
                few = last - first
                for h in hashes[first:last].tolist():
                    few = (few * BASE + h) % (1 << 64)
                yield mixed(np.array([few] if last > first else [], np.uint64))


def leading_shingles(shingles: np.ndarray, percent: int, frequencies: np.ndarray) -> np.ndarray:
    """The rarest shingles of a set, of which two sets have one in common if their Jaccard similarity is at least ``percent``.

    A linked set holds at least ``percent`` of the n shingles, so it can't lack all of the first n - percent * n + 1.
    """
    n = len(shingles)
    if n * 100 < percent * (n + 1):  # too small for any other set to be near enough
        return np.empty(0, np.uint64)
    first = n - -(-n * percent // 100) + 1
    return shingles[np.argsort(frequencies[frequency_class(shingles)], kind="stable")[:first]]


def frequency_class(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(48)).astype(np.int64)


def text_bytes(column: pa.Array) -> list[bytes]:
    return [(x.as_buffer().to_pybytes() if x.is_valid and len(x.as_py()) else b"") for x in column]


def set_name(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def shingle_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How many shingles of each class all texts hold; the table has the same size for any corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_CLASSES, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                found = list(shingle_sets(text_bytes(batch.column(0).slice(at, 256)), words))
                total += np.bincount(frequency_class(np.concatenate(found)), minlength=FREQUENCY_CLASSES)
        yield pa.RecordBatch.from_pydict({"part": range(COUNT_PARTS), "counts": [part.tobytes() for part in np.split(total, COUNT_PARTS)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(totals, pa.int64()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["part", "counts"]
        )

    schema = "part long, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect()
    frequencies = np.zeros((COUNT_PARTS, FREQUENCY_CLASSES // COUNT_PARTS), np.int64)
    for row in parts:
        frequencies[row.part] = np.frombuffer(row.counts, np.int64)
    return frequencies.ravel()


def bitmap(shingles: np.ndarray) -> np.ndarray:
    places = np.zeros(64 * BITMAP_WORDS, np.uint8)
    places[(shingles % np.uint64(64 * BITMAP_WORDS)).astype(np.int64)] = 1
    return np.packbits(places).view(np.uint64)


def shingle_signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, a hash of the text, n_shingles, the ``node`` that names the set, and of its first text in this task keys and bitmap."""
    frequencies = shingle_frequencies(docs, words)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {None}
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                sizes, nodes, keys, bits = [], [], [], []
                for shingles in shingle_sets(text_bytes(part.column(1)), words):
                    sizes.append(len(shingles))
                    nodes.append(set_name(shingles) if len(shingles) else None)
                    new = nodes[-1] not in seen
                    keys.append(leading_shingles(shingles, percent, frequencies).view(np.int64) if new else None)
                    bits.append(bitmap(shingles).view(np.int64) if new else None)
                    seen.add(nodes[-1])
                longs = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(keys, longs), pa.array(bits, longs)],
                    ["doc_id", "text_hash", "n_shingles", "node", "keys", "bits"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(sign, "doc_id long, text_hash long, n_shingles long, node long, keys array<long>, bits array<long>")


class SignatureTree:
    """Sets in leaves, and above them nodes with combined bitmaps and ranges of sizes and groups; level 0 has the leaves.

    Sets of the same group are connected already.
    """

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray, groups: np.ndarray, percent: int):
        self.near = percent / (100 + percent)  # of the sum of two sizes, the least overlap of linked sets
        self.percent = percent
        self.levels = [(bitmaps, sizes, sizes, np.bitwise_count(bitmaps).sum(axis=1).astype(np.int64), groups, groups)]
        while len(self.levels[-1][0]) > 1:
            at = np.arange(0, len(self.levels[-1][0]), FAN_OUT)
            combine = (np.bitwise_or, np.minimum, np.maximum, np.minimum, np.minimum, np.maximum)
            self.levels.append(tuple(f.reduceat(x, at) for f, x in zip(combine, self.levels[-1], strict=True)))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether a set below node ``a`` can be linked with one below node ``b``.

        A linked set x misses at most |x| - near * (|x| + |y|) shingles in y, and as many bits.
        """
        bits, least, most, fewest, low, high = self.levels[level]
        fits = (least[a] * self.percent <= most[b] * 100) & (least[b] * self.percent <= most[a] * 100)
        fits &= (np.minimum(low[a], low[b]) != np.maximum(high[a], high[b]))
        shared = np.zeros(len(a), np.int64)
        for at in range(0, len(a), 1 << 15):
            shared[at : at + (1 << 15)] = np.bitwise_count(bits[a[at : at + (1 << 15)]] & bits[b[at : at + (1 << 15)]]).sum(axis=1)
        needed = lambda x, y: fewest[x] - (most[x] - self.near * (most[x] + least[y])) - 1e-6
        return fits & (shared >= needed(a, b)) & (shared >= needed(b, a))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of leaves (a < b) of different groups that the traversal of the tree against itself leaves over."""
        a = b = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            fits = self.possible(level, a, b)
            a, b = a[fits], b[fits]
            if level:
                below, step = len(self.levels[level - 1][0]), np.arange(FAN_OUT)
                a, b = (x.ravel() for x in np.broadcast_arrays(a[:, None, None] * FAN_OUT + step[:, None], b[:, None, None] * FAN_OUT + step))
                real = (a < below) & (b < below) & (a <= b)
                a, b = a[real], b[real]
        return a, b


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets that any links connect; sets already connected aren't compared."""
    order = sorted(range(len(sets)), key=lambda k: (int(sets[k][0]), len(sets[k])))  # similar sets side by side
    sets = [sets[k] for k in order]
    a, b = SignatureTree(np.array([bitmap(s) for s in sets]), np.array([len(s) for s in sets]), np.arange(len(sets)), percent).pairs()
    by_first = np.argsort(a, kind="stable")
    a, b = a[by_first], b[by_first]
    firsts, starts = np.unique(a, return_index=True)
    group, links = np.arange(len(sets)), []
    for first, others in zip(firsts.tolist(), np.split(b, starts[1:]), strict=False):
        others = others[group[others] != group[first]]
        for at in range(0, len(others), 256):
            part = others[at : at + 256]
            part = part[group[part] != group[first]]
            if not len(part):
                continue
            sizes = np.array([len(sets[k]) for k in part])
            joined = np.concatenate([sets[k] for k in part])
            place = np.minimum(np.searchsorted(sets[first], joined), len(sets[first]) - 1)
            shared = np.add.reduceat((sets[first][place] == joined).astype(np.int64), np.cumsum(sizes) - sizes)
            for other in part[100 * shared >= percent * (sizes + len(sets[first]) - shared)].tolist():
                if group[other] != group[first]:
                    group[group == group[other]] = group[first]
                    links.append((order[first], order[other]))
    return links


def links_in_tiles(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between the ``members`` (tile, node, text) of each tile."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, nodes, sets = None, [], []

        def close() -> Iterator[pa.RecordBatch]:
            if links := linked_sets(sets, percent) if len(sets) > 1 else []:
                yield pa.RecordBatch.from_pydict({"a": [nodes[a] for a, _ in links], "b": [nodes[b] for _, b in links]})

        for batch in batches:
            for of, node, shingles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), shingle_sets(text_bytes(batch.column(2)), words), strict=True):
                if of != tile:
                    yield from close()
                    tile, nodes, sets = of, [], []
                if (not nodes or nodes[-1] != node) and set_name(shingles) == node:  # not another text with its doc_id
                    nodes.append(node)
                    sets.append(shingles)
        yield from close()

    return members.select("tile", "node", "text").repartition(tasks(members), "tile").sortWithinPartitions("tile", "node").mapInArrow(join, "a long, b long")


def tasks(df: DataFrame) -> int:
    """A fixed number of tasks for tiles: they take much time for few bytes, and Spark merges tasks by their bytes."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def every(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def stray_tiles(members: DataFrame) -> DataFrame:
    """Tiles in which each set outside the ``main`` group of its cell (root) meets all sets of the cell.

    ``members`` has root, main, node, set_group, blocks and block; a tile has a chunk of the sets outside and a block.
    """
    strays = members.filter("set_group != main")
    chunks = strays.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("chunks"))
    tile = lambda chunk, block: F.concat_ws("x", "root", chunk, block)
    of_stray = F.transform(every("blocks"), lambda block: tile(F.pmod(F.xxhash64("node"), F.col("chunks")), block))
    of_all = F.transform(every("chunks"), lambda chunk: tile(chunk, F.col("block")))
    tiled = lambda rows, tiles: rows.join(chunks, "root").select(F.explode(tiles).alias("tile"), *members.columns)
    return tiled(strays.filter("blocks > 1"), of_stray).unionAll(tiled(members, of_all))  # a single block has its strays already


def likely_pairs_in_tiles(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that connect the groups in each tile of ``members`` which signatures can't keep apart."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, sets = None, {}

        def close() -> Iterator[pa.RecordBatch]:
            nodes = sorted(sets, key=lambda node: (sets[node][0], node))
            _, groups = np.unique([sets[node][0] for node in nodes], return_inverse=True)
            bitmaps = np.array([sets[node][2] for node in nodes], np.int64).view(np.uint64)
            a, b = SignatureTree(bitmaps, np.array([sets[node][1] for node in nodes]), groups, percent).pairs()
            _, first = np.unique(groups[a] * len(nodes) + groups[b], return_index=True)
            joined, links = np.arange(len(nodes)), []
            for x, y in zip(a[first].tolist(), b[first].tolist(), strict=True):
                if joined[groups[x]] != joined[groups[y]]:
                    joined[joined == joined[groups[y]]] = joined[groups[x]]
                    links.append((nodes[x], nodes[y]))
            if links:
                yield pa.RecordBatch.from_pydict({"a": [a for a, _ in links], "b": [b for _, b in links]})

        for batch in batches:
            bits = batch.column(4).flatten().to_numpy().reshape(-1, BITMAP_WORDS)
            for row, (of, node, group, size) in enumerate(zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True)):
                if of != tile:
                    if sets:
                        yield from close()
                    tile, sets = of, {}
                sets[node] = (group, size, bits[row].copy())
        if sets:
            yield from close()

    rows = members.select("tile", "node", "set_group", "n_shingles", "bits")
    return rows.repartition(tasks(members), "tile").sortWithinPartitions("tile").mapInArrow(join, "a long, b long")


def likely_groups(signed: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``root`` of the sets that links can connect, as far as leading shingles and signatures tell."""
    sets = signed.filter("keys is not null")
    signatures = sets.groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits"))
    of_key = Window.partitionBy("key")
    keys = sets.select("node", F.explode("keys").alias("key")).select("*", F.min("node").over(of_key).alias("centre"), F.max("node").over(of_key).alias("last"))
    shared = stored(keys.filter("centre != last").select("key", "node", "centre").distinct(), "shared-shingles")
    sizes = signatures.select("node", "n_shingles")
    # The smallest set of each key is compared with the others; this connects most copies.  Most pairs already differ too
    # much in size, so only the others carry bitmaps.
    ends = shared.filter("node != centre").select("node", "centre").distinct()
    ends = ends.join(sizes, "node").join(sizes.toDF("centre", "centre_size"), "centre")
    ends = ends.filter(f"n_shingles * {percent} <= centre_size * 100 and centre_size * {percent} <= n_shingles * 100")
    bitmaps = signatures.select("node", "bits")
    pairs = ends.join(bitmaps, "node").join(bitmaps.toDF("centre", "centre_bits"), "centre")
    ones = lambda bits: F.aggregate(bits, F.lit(0), lambda total, word: total + F.bit_count(word))
    common = ones(F.zip_with("bits", "centre_bits", lambda x, y: x.bitwiseAND(y)))
    size, other = F.col("n_shingles"), F.col("centre_size")
    least = (size + other) * (percent / (100 + percent)) - 1e-6
    fits = (common >= ones("bits") - size + least) & (common >= ones("centre_bits") - other + least)
    near = stored(pairs.filter(fits).select(F.col("node").alias("a"), F.col("centre").alias("b")), "likely-pairs")
    # Where a key still has several groups, the sets outside the largest are compared with all of its sets.
    grouped = shared.join(connected_components(near).toDF("node", "set_group"), "node", "left").withColumn("set_group", F.coalesce("set_group", "node"))
    # A set takes part only if the next smaller or larger one with the key is near enough in size.
    by_size, size = Window.partitionBy("key").orderBy("n_shingles"), F.col("n_shingles")
    near_size = (F.lag(size).over(by_size) * 100 >= size * percent) | (F.lead(size).over(by_size) * percent <= size * 100)
    grouped = grouped.join(sizes, "node").withColumn("of_key", F.count("*").over(of_key)).withColumn("near_size", near_size)
    grouped = stored(grouped.filter("near_size and of_key > 2").select("key", "node", "set_group"), "open-shingles")  # two sets alone have been compared
    per_group = grouped.groupBy("key", "set_group").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("sets"))
    per_key = per_group.groupBy("key").agg(
        F.max_by("set_group", F.struct("n", "set_group")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("groups"), F.bit_xor("sets").alias("sets")
    )
    # Keys of the same sets count once.
    open_keys = per_key.filter("groups > 1").groupBy("n", "sets").agg(F.min_by(F.struct("key", "main"), "key").alias("of")).select("of.*", F.ceil(F.col("n") / BLOCK_SETS).alias("blocks"))
    members = grouped.join(open_keys, "key").join(signatures, "node").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    more = likely_pairs_in_tiles(stray_tiles(members.withColumnRenamed("key", "root")), percent)
    return connected_components(near.unionAll(more))


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of shingles of ``words`` words have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links lead to, for each row of ``docs``
    (doc_id, text), and whether the row ``stays`` as the first of its group.  White space separates words; A to Z count as small letters.  A null or empty text, or one without
    words, has no shingles and is linked with nothing.  Rows with the same doc_id are documents of their own.  An
    empty input gives no row.  Other columns are ignored.
    """
    signed = stored(shingle_signatures(docs, words, percent), "shingle-signatures")
    cells = likely_groups(signed, percent)
    sizes = cells.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    cells = cells.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    # One text for each set.
    texts = signed.filter("keys is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    wanted = cells.join(texts, "node").select("root", "blocks", "block", "node", "doc_id")
    bodies = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    members = stored(bodies.join(wanted, F.col("id").eqNullSafe(F.col("doc_id"))).drop("id", "doc_id"), "cell-members")
    # Each block is joined with itself and with the first block of its cell.
    tiles = F.when(F.col("block") == 0, every("blocks")).otherwise(F.array("block"))
    tiled = members.select(F.explode(tiles).alias("part"), "*").withColumn("tile", F.concat_ws(":", "root", "part"))
    links = stored(links_in_tiles(tiled, words, percent), "set-links")
    groups = connected_components(links)
    if not cells.filter("blocks > 1").isEmpty():
        large = members.filter("blocks > 1").join(groups.toDF("node", "set_group"), "node", "left").withColumn("set_group", F.coalesce("set_group", "node"))
        main = large.groupBy("root", "set_group").count().groupBy("root").agg(F.max_by("set_group", F.struct("count", "set_group")).alias("main"))
        groups = connected_components(links.unionAll(links_in_tiles(stray_tiles(large.join(main, "root")), words, percent)))
    documents = signed.drop("keys", "bits").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash")))
    smallest = documents.filter("root is not null").groupBy("root").agg(first.alias("first"))
    stays = F.coalesce((F.col("doc_id") == F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash")), F.col("first").isNull())
    return documents.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"), stays.alias("stays"), "text_hash"
    )


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that ``near_copy_groups`` links to a document that stays, with all their columns."""
    key = lambda text_hash: F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), text_hash)
    gone = near_copy_groups(docs, words, percent).filter("not stays").select(key(F.col("text_hash")).alias("key")).distinct()
    whole = docs.select(key(F.xxhash64("text")).alias("key"), F.struct("*").alias("doc"))
    return whole.join(gone, "key", "left_anti").select("doc.*")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` with 90 % of their three-word shingles in common."""
    return near_copy_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)


ship_by_value(__name__)
