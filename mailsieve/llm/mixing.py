"""Mix the sources of a corpus to target weights, in shards that all hold the same mixture.

Sizes are words.  Each source is dealt at random into blocks of about 256 documents, and its
blocks are put in a pseudo-random order.  A source is taken whole as often as its target allows;
the rest of the target is met by the first blocks of that order and, in the last of them, by
single documents.  Room that these leave goes to documents of later blocks, until it is smaller than
any document left.  A splitting tree then shares the blocks out: each node divides its counts of
blocks per source between two halves of its shards by a multivariate hypergeometric draw, as if
the blocks were drawn blindly from one urn.  Shards take disjoint runs of each source's order.

Everything is a DataFrame operation.  The tree works on one count for each source, not on rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsieve.llm.stored import stored
from mailsieve.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_DOCS = 256
SHARDS = 64  # at least
SHARD_WORDS = 100_000_000  # at most, on average: about 600 MB of text for one task
STEP = 2_147_483_629  # a prime above any number of blocks, so that multiples of it visit every block
SEED = 20


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source: shares of all words by weight, but no more than ``most`` times what it has.

    Sources in code point order, null last, have the weights in turn.  What a full source leaves goes to the
    others by weight.  One row a source: source, source_size, n_docs, target.
    """
    everything = Window.partitionBy()  # one row a source
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
    # Sources fill up in the order of size by weight.  The level of the others rises until the next one isn't full.
    filled = everything.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(filled), F.lit(0))
    left = F.sum("source_size").over(everything) - most * before("source_size")
    level = F.max("level").over(everything)
    return (
        weighed.withColumn("level", left / (F.sum("weight").over(everything) - before("weight")))
        .withColumn("target", F.least(most * F.col("source_size"), level * F.col("weight")).cast("double"))
        .select("source", "source_size", "n_docs", "target")
    )


def log_factorial(n: Column) -> Column:
    """Stirling's series, moved up by 8 where it is exact to twelve digits."""
    y = n + 8.0
    small = math.prod([n + float(k) for k in range(2, 8)], start=n + 1.0)
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) - F.log(small)


def log_choose(n: Column, k: Column) -> Column:
    return log_factorial(n) - log_factorial(k) - log_factorial(n - k)


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``marked`` among ``total`` blocks are in a blind draw of ``drawn``; ``chance`` is uniform in [0, 1)."""
    mean = drawn * marked / F.greatest(total, F.lit(1))
    width = 10 + 10 * F.sqrt(mean * F.greatest(F.lit(0.0), 1 - marked / F.greatest(total, F.lit(1))))
    least = F.greatest(F.lit(0).cast("long"), drawn - total + marked, F.floor(mean - width))
    most = F.greatest(least, F.least(marked, drawn, F.ceil(mean + width)))
    weight = lambda k: F.exp(log_choose(marked, k) + log_choose(total - marked, drawn - k) - log_choose(total, drawn))

    def step(state: Column, k: Column) -> Column:
        sum_to_k = state["sum"] + weight(k)
        return F.struct(sum_to_k.alias("sum"), F.when(sum_to_k < chance, k + 1).otherwise(state["count"]).alias("count"))

    return F.aggregate(F.sequence(least, most), F.struct(F.lit(0.0).alias("sum"), least.alias("count")), step, lambda s: F.least(s["count"], most))


def blind_draw(width: int, seed: int) -> Callable[[Column, Column], Column]:
    """A fold over a node's quotas: how many blocks of each source go to the left half of its ``width`` shards."""

    def draw(state: Column, quota: Column) -> Column:
        chance = F.pmod(F.xxhash64(F.lit(seed), F.lit(width), F.col("shard"), quota["source"]), F.lit(1 << 53)) / float(1 << 53)
        # The count is used twice, so it is drawn once, as the only element of an array.
        count = F.array(hypergeometric(state["total"], quota["blocks"], state["drawn"], chance))
        rest = lambda x: F.struct(
            (state["total"] - quota["blocks"]).alias("total"), (state["drawn"] - x).alias("drawn"), F.concat(state["left"], F.array(x)).alias("left")
        )
        return F.element_at(F.transform(count, rest), 1)

    return draw


def split_quotas(quotas: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Share the blocks of each source (source, blocks) out among ``shards``, a power of two.

    One row a source: ``ends``, for each shard the number of the source's blocks in it and those before it.
    """
    node = quotas.agg(F.array_sort(F.collect_list(F.struct("source", "blocks"))).alias("quotas")).select(F.lit(0).alias("shard"), "quotas")
    width = shards
    while width > 1:
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda n, q: n + q["blocks"])
        start = F.struct(total.alias("total"), F.floor(total / 2).alias("drawn"), F.array().cast("array<bigint>").alias("left"))

        half = width // 2
        left = F.aggregate("quotas", start, blind_draw(width, seed), lambda s: s["left"])
        share = lambda blocks: F.zip_with("quotas", "left", lambda q, x: F.struct(q["source"].alias("source"), blocks(q, x).alias("blocks")))
        halves = F.array(
            F.struct(F.col("shard"), share(lambda q, x: x).alias("quotas")),
            F.struct((F.col("shard") + half).alias("shard"), share(lambda q, x: q["blocks"] - x).alias("quotas")),
        )
        node = node.select("shard", "quotas", left.alias("left")).select(F.explode(halves).alias("half")).select("half.*")
        width = half
    counts = node.select("shard", F.explode("quotas").alias("quota")).select("shard", "quota.*")
    end = F.sum("blocks").over(Window.partitionBy("source").orderBy("shard"))
    ends = F.transform(F.array_sort(F.collect_list(F.struct("shard", "end"))), lambda x: x["end"])
    return counts.withColumn("end", end).groupBy("source").agg(ends.alias("ends"))


def shards_for(words: float, shard_words: int = SHARD_WORDS) -> int:
    """Shards for a mix of so many words, a power of two: they grow in number, not in size."""
    return max(SHARDS, 1 << math.ceil(math.log2(max(1.0, words / shard_words))))


def mix_blocks(sized: DataFrame, shard_words: int = SHARD_WORDS) -> tuple[DataFrame, DataFrame]:
    """Targets of the sources, and for each block the shards that take it.

    ``sized`` has source, size and key, a random number fixed for a document.  A block has ``shards`` (one for
    each time that it is taken whole) and, in a source's last block and later ones, ``last_shard`` and the keys
    ``chosen`` for it.
    """
    targets = stored(source_targets(sized), "mix-targets")
    shards = shards_for(targets.agg(F.sum("target")).first()[0] or 0.0, shard_words)
    times = F.coalesce(F.least(F.lit(MOST_REPEATS), F.floor(F.col("target") / F.col("source_size") + 1e-9)), F.lit(0)).cast("long")
    n_blocks = F.ceil(F.col("n_docs") / BLOCK_DOCS)
    targets = targets.withColumns({"times": times, "n_blocks": n_blocks}).withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("times") * F.col("source_size")))
    dealt = in_blocks(sized, targets)
    place = F.pmod(F.col("block") * STEP + F.xxhash64(F.lit(SEED), "source"), F.col("n_blocks"))
    blocks = (
        dealt.groupBy("source", "block", "n_blocks", "times", "rest").agg(F.sum("size").alias("words")).withColumn("place", place)
        .withColumn("before", F.sum("words").over(Window.partitionBy("source").orderBy("place")) - F.col("words"))
        .withColumn("part", F.when(F.col("before") + F.col("words") <= F.col("rest"), "whole").when(F.col("before") < F.col("rest"), "last"))
    )
    blocks = stored(blocks, "mix-blocks")
    last = blocks.filter("part = 'last'").select("source", "block", "place", F.floor(F.col("rest") - F.col("before")).alias("room"))
    in_last = dealt.alias("d").join(last.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.block") == F.col("b.block")))
    documents = in_last.groupBy("d.source", "d.block", "place", "key", "room").agg(F.sum("size").alias("size")).filter("size > 0")
    fit = lambda s, x: F.when(
        x["size"] <= s["room"], F.struct((s["room"] - x["size"]).alias("room"), F.concat(s["keys"], F.array(x["key"])).alias("keys"))
    ).otherwise(s)
    filled = documents.groupBy("source", "block", "place", "room").agg(F.sort_array(F.collect_list(F.struct("size", "key")), asc=False).alias("documents")).select(
        "source", "block", "place", F.aggregate("documents", F.struct("room", F.array().cast("array<bigint>").alias("keys")), fit).alias("filled")
    )
    filled = stored(filled.select("source", "block", "place", "filled.room", F.col("filled.keys").alias("chosen")), "mix-last")
    chosen = filled.select("source", "block", "chosen").unionByName(fill_from_later(dealt.withColumn("place", place), filled))
    drawn = blocks.groupBy("source").agg(F.sum(F.col("times") + F.when(F.col("part").isNotNull(), 1).otherwise(0)).cast("long").alias("blocks"))
    ends = stored(split_quotas(drawn, shards), "mix-shards")
    shard = lambda turn: F.size(F.filter("ends", lambda end: end <= turn * F.col("n_blocks") + F.col("place")))
    whole = F.when(F.col("times") > 0, F.transform(F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0), F.col("times") - 1)), shard)).otherwise(F.array().cast("array<int>"))
    next_shard = shard(F.col("times"))
    last_shard = F.size(F.filter("ends", lambda end: end < F.element_at("ends", -1)))  # where the source's order ends
    planned = (
        blocks.alias("b").join(ends.alias("e"), F.col("b.source").eqNullSafe(F.col("e.source"))).select("b.*", "ends").alias("b")
        .join(chosen.alias("c"), F.col("b.source").eqNullSafe(F.col("c.source")) & (F.col("b.block") == F.col("c.block")), "left")
        .select(
            "b.source", "b.block",
            F.when(F.col("part") == "whole", F.concat(whole, F.array(next_shard))).otherwise(whole).alias("shards"),
            F.when(F.col("chosen").isNotNull(), last_shard).alias("last_shard"), "chosen",
        )
    )
    return targets, stored(planned, "mix-plan")


def same(*names: str) -> Column:
    """A join of d and b on ``names``, in which null equals null."""
    return reduce(and_, (F.col(f"d.{name}").eqNullSafe(F.col(f"b.{name}")) for name in names))


def fill_from_later(dealt: DataFrame, last: DataFrame) -> DataFrame:
    """Fill the ``room`` that a source's last block leaves from the blocks after it: source, block, chosen.

    Of the documents that fit, those of the next blocks are taken in the source's order, as long as a block's fit
    together.  Then the longest that fits is taken again and again, until the room is smaller than all that are left.
    """
    later = dealt.alias("d").join(last.filter("room > 0").alias("b"), same("source") & (F.col("d.place") > F.col("b.place")) & F.col("size").between(1, F.col("room")))
    fitting = later.groupBy("d.source", "d.block", "d.place", "key", "room").agg(F.sum("size").alias("size")).filter("size <= room")
    fitting = stored(fitting, "mix-later")

    through = F.sum("words").over(Window.partitionBy("source").orderBy("place"))
    together = fitting.groupBy("source", "place", "room").agg(F.sum("size").alias("words")).withColumn("through", through).filter("through <= room")
    ends = together.groupBy("source").agg(F.max("place").alias("end"), F.max("through").alias("used"))
    split = fitting.alias("d").join(ends.alias("b"), same("source"), "left").select(
        "d.source", "block", "place", "key", "size", (F.col("room") - F.coalesce("used", F.lit(0))).alias("room"), F.coalesce(F.col("place") <= F.col("end"), F.lit(False)).alias("taken")
    )
    single = split.filter("not taken and size <= room")

    # Documents of one size are alike, so the choice needs only their number.  There are fewer sizes than words in the room.
    def take(state: Column, x: Column) -> Column:
        n = F.least(x["n"], F.floor(state["room"] / x["size"]))
        more = F.when(n > 0, F.array(F.struct(x["size"].alias("size"), n.alias("n")))).otherwise(F.array().cast("array<struct<size:bigint,n:bigint>>"))
        return F.struct((state["room"] - n * x["size"]).alias("room"), F.concat(state["sizes"], more).alias("sizes"))

    start = F.struct("room", F.array().cast("array<struct<size:bigint,n:bigint>>").alias("sizes"))
    sizes = single.groupBy("source", "room", "size").agg(F.count("*").alias("n")).groupBy("source", "room").agg(
        F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("all")
    ).select("source", F.explode(F.aggregate("all", start, take, lambda s: s["sizes"])).alias("x")).select("source", "x.*")
    alike = single.alias("d").join(sizes.alias("b"), same("source", "size")).groupBy("d.source", "d.size", "n", "block", "place").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    before = F.sum(F.size("keys")).over(Window.partitionBy("source", "size").orderBy("place")) - F.size("keys")
    first = alike.withColumn("left", (F.col("n") - before).cast("int")).filter("left > 0").select("source", "block", F.slice("keys", 1, F.col("left")).alias("keys"))
    whole = split.filter("taken").groupBy("source", "block").agg(F.collect_list("key").alias("keys"))
    return whole.unionByName(first).groupBy("source", "block").agg(F.flatten(F.collect_list("keys")).alias("chosen"))


def in_blocks(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the figures of its source and its block to each row of ``docs``, which has source and key."""
    joined = docs.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    figures = [f"t.{c}" for c in targets.columns if c != "source"]
    return joined.select("d.*", *figures).withColumn("block", F.pmod(F.col("key") , F.col("n_blocks")))


def drawn_shards(docs: DataFrame, targets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``drawn`` to ``docs`` (source, key): the shard of each copy that the mix takes of a document."""
    rows = in_blocks(docs, targets).alias("d").join(
        blocks.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.block") == F.col("b.block"))
    )
    extra = F.when(F.array_contains("chosen", F.col("key")), F.array("last_shard")).otherwise(F.array().cast("array<int>"))
    return rows.select("d.*", F.concat("shards", extra).alias("drawn"))


def document_key() -> Column:
    return F.xxhash64(F.lit(SEED), "doc_id", "text")


def mixed_shares(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """What a mix takes of each row of ``docs`` (doc_id, text, source): size, its source's size and target, words taken.

    A null or empty text has size 0.  Null is a source like others, the last.  Repeated rows are taken equally
    often.  A mix depends on the rows only, so reruns agree.  An empty input gives no row.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), document_key().alias("key")), "mix-sizes")
    return drawn_shards(sized, *mix_blocks(sized, shard_words)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("drawn")).alias("taken"), "source", F.col("drawn").alias("shards")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every taken copy of a document with its columns, dealt to its shard and shuffled there."""
    sized = stored(docs.select("source", word_count(F.col("text")).alias("size"), document_key().alias("key")), "mix-sizes")
    whole = docs.select("source", document_key().alias("key"), F.struct("*").alias("doc"))
    copies = drawn_shards(whole, *mix_blocks(sized)).select("doc", "key", F.posexplode("drawn").alias("copy", "shard"))
    return copies.repartition("shard").sortWithinPartitions("shard", F.xxhash64("key", "copy")).select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all ``documents`` by source."""
    return mixed_shares(read_table(spark, data_dir, "documents"))
