"""Group spelling variants: words one edit apart, led to the form that most people write.

Two words are near if one inserted, deleted or replaced code point turns one into the other.  The
longer of them, ``m`` code points long, then has a common prefix and a common suffix with the other
that together reach ``m - 1``.  So one of the two reaches half of that, and near words meet where
words are dealt by their first or last half.  There, blocks of words are compared as padded matrices
of code points: every word of one block with every word of another at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsieve.llm.stored import stored
from mailsieve.workers import ship_by_value

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

BLOCK_WORDS = 512  # words in a block, unless they are long
BLOCK_CELLS = 1 << 20  # code points in a block
TILE = ["by_end", "m", "whole", "half", "row_block", "column_block"]


def text_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for each run of Latin letters in ``docs`` (doc_id, text), only A-Z lower-cased; null has none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def half_length(m: Column | int) -> Column | int:
    """Code points that the common prefix or the common suffix of near words must reach."""
    return (m / 2).cast("int") if isinstance(m, Column) else m // 2


def common_start(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Number of equal code points before the first difference, for each row word and column word."""
    same = np.ones((len(rows), len(columns)), bool)
    length = np.zeros(same.shape, np.int32 if rows.shape[1] > 250 else np.uint8)
    for place in range(rows.shape[1]):
        same &= rows[:, place, None] == columns[None, :, place]
        if not same.any():
            break
        length += same
    return length


def code_points(words: list[str], m: int) -> np.ndarray:
    return np.array(words, f"U{m}").view(np.uint32).reshape(len(words), m)


def near_words(tile: pd.DataFrame, by_end: bool, m: int) -> Iterator[pd.DataFrame]:
    """For the words of a tile: how many others are near, and the first of these.

    Rows are words of ``m`` code points, columns may be one shorter.  A pair that also meets by its first half is left
    to that meeting, so that it counts once.
    """
    rows, columns = tile[tile["is_row"]], tile[tile["is_column"]]
    if not len(rows) or not len(columns):
        return
    a, b = rows["word"].tolist(), columns["word"].tolist()
    start = common_start(code_points(a, m), code_points(b, m))
    end = common_start(code_points([w[::-1] for w in a], m), code_points([w[::-1] for w in b], m))
    near = start.astype(np.int32) + end >= m - 1
    near &= (start < half_length(m)) if by_end else (start >= half_length(m)) & (start < m)
    shorter = columns["length"].to_numpy() < m
    for words, others, found in ((rows, columns, near), (columns[shorter], rows, near[:, shorter].T)):
        count = found.sum(axis=1)
        hit = count > 0
        if hit.any():
            first = others.iloc[found[hit].argmax(axis=1)]
            yield pd.DataFrame({"word": words["word"].to_numpy()[hit], "n_near": count[hit], "best": first["word"].to_numpy(), "best_n": first["n"].to_numpy()})


def compare_tiles(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the tiles in sorted ``chunks``; small ones of equal ``m`` share a matrix.  Holds one chunk and one tile."""
    rest = None
    for chunk in chain(chunks, [None]):
        parts = [part for part in (rest, chunk) if part is not None and len(part)]
        if not parts:
            continue
        rows = pd.concat(parts, ignore_index=True)
        tile = (rows[TILE] != rows[TILE].shift()).any(axis=1).cumsum().to_numpy()
        complete = len(rows) if chunk is None else int(np.searchsorted(tile, tile[-1]))
        rows, rest, tile = rows.iloc[:complete], rows.iloc[complete:], tile[:complete]
        first = np.searchsorted(tile, tile)
        matrix = np.where(rows["whole"], first // np.clip(BLOCK_CELLS // rows["m"].to_numpy(), 1, BLOCK_WORDS), -tile)
        for (by_end, m, _), together in rows.groupby(["by_end", "m", matrix], sort=False):
            yield from near_words(together, bool(by_end), int(m))


def word_tiles(words: DataFrame) -> DataFrame:
    """Each word of ``words`` (word, n, length) in the tiles that compare it, sorted by tile and within it by falling ``n``."""
    dealt = words.select("*", F.explode(F.array("length", F.col("length") + 1)).alias("m"))
    half = half_length(F.col("m"))
    dealt = dealt.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("by_end"))
    dealt = dealt.withColumn("half", F.xxhash64(F.when(F.col("by_end"), F.right("word", half)).otherwise(F.left("word", half))))

    block = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.lit(BLOCK_CELLS) / F.col("m"))))
    blocks = lambda count: F.ceil(count / block).cast("int")
    sizes = dealt.groupBy("by_end", "m", "half").agg(F.count_if(F.col("length") == F.col("m")).alias("rows"), F.count("*").alias("columns"))
    sizes = sizes.filter("rows > 0 and columns > 1").select("by_end", "m", "half", blocks(F.col("rows")).alias("rows"), blocks(F.col("columns")).alias("columns"))

    tile = lambda row, column, is_row, is_column: F.struct(
        row.cast("int").alias("row_block"), column.cast("int").alias("column_block"), is_row.alias("is_row"), is_column.alias("is_column")
    )
    no, yes, is_long = F.lit(False), F.lit(True), F.col("length") == F.col("m")
    own = lambda count: F.pmod(F.xxhash64("word"), count)
    as_column = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda row: tile(row, own(F.col("columns")), no, yes))
    as_row = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda column: tile(own(F.col("rows")), column, yes, no))
    whole = (F.col("rows") == 1) & (F.col("columns") == 1)
    places = F.when(whole, F.array(tile(F.lit(0), F.lit(0), is_long, yes))).when(is_long, F.concat(as_column, as_row)).otherwise(as_column)
    tiles = dealt.join(sizes, ["by_end", "m", "half"]).select("*", whole.alias("whole"), F.explode(places).alias("tile"))
    tiles = tiles.select("word", "n", "length", *TILE[:4], "tile.*")
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # comparing takes much time for few bytes
    return tiles.repartition(tasks, *TILE).sortWithinPartitions(*TILE, F.desc("n"), "word")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms`` (word, form): where a chain of forms ends.  Each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        later = roots.toDF("root", "later")
        joined = roots.join(later, "root", "left").select("word", F.coalesce("later", "root").alias("root"), F.col("later").isNotNull().alias("moved"))
        joined = stored(joined, "spelling-roots")
        roots = joined.drop("moved")
        if joined.filter("moved").isEmpty():
            return roots


def spelling_variants(occurrences: DataFrame, min_chars: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The form of each distinct word in ``occurrences`` (word), one row for each time it was written.

    Only words of ``min_chars`` code points or more that occur ``min_count`` times take part.  A word's ``form`` is its
    near word with the largest count ``n`` (ties: the first in code-point order), if that is at least ``ratio`` times its
    own; else null.  ``ratio`` must be above 1, so that no chain of forms is closed.  Returns word, form, ``root`` (the last
    form of the chain, or the word itself), n, ``n_near`` (number of near words) and ``form_n``.  Null and empty words are
    ignored, words may be of any length, and an empty input gives no row.  Other columns are ignored.
    """
    counts = occurrences.filter(F.char_length("word") >= max(1, min_chars)).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)
    words = stored(counts.select("word", "n", F.char_length("word").alias("length")), "spelling-words")
    found = word_tiles(words).mapInPandas(compare_tiles, "word string, n_near long, best string, best_n long")
    best = F.min(F.struct((-F.col("best_n")).alias("rank"), "best"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("first"))
    is_form = -F.col("first.rank") >= ratio * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("first.best")).alias("form"), F.when(is_form, -F.col("first.rank")).alias("form_n")
    )
    forms = stored(forms, "spelling-forms")
    roots = last_forms(forms.filter("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


ship_by_value(__name__)
