"""Global row numbering and training batches without a single-task window.

An unpartitioned ``row_number()`` sends every row to one task.  Instead rows
are spread over contiguous key ranges, each range is numbered locally by a
partitioned window, and a prefix sum of the per-range counts (one small row
per range) turns local numbers into global ones.  The ranges lie between
quantiles of the key, so they hold about as many rows each however unevenly
keys are spread.  A row's number doesn't depend on where they lie, so a replay
gives the same sequence.
"""

from __future__ import annotations

import itertools
import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per range of a running sum; a range is summed by one task.
ROWS_PER_RANGE = 2_000_000

# Rows per numbering range.  A range goes to one task with all its columns, so it is shorter.
NUMBERED_PER_RANGE = 20_000


def sequence_number(df: DataFrame, order_col: str, out: str = "seq", rows_per_range: int = NUMBERED_PER_RANGE) -> DataFrame:
    """Add ``out``: the 0-based rank of ``order_col`` (a unique, non-NULL number) over the whole DataFrame."""
    n = df.count()
    if not n:
        return df.withColumn(out, F.lit(None).cast("long")).limit(0)
    ranges = -(-n // rows_per_range)
    if ranges == 1:
        return df.withColumn(out, (F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(order_col)) - 1).cast("long"))
    shares = [k / ranges for k in range(1, ranges)]
    cuts = df.agg(F.percentile_approx(order_col, shares, max(10_000, 10 * ranges))).first()[0]
    splits = [-math.inf, *sorted({float(c) for c in cuts}), math.inf]
    ranged = Bucketizer(splits=splits, inputCol="_key", outputCol="_range").transform(df.withColumn("_key", F.col(order_col).cast("double")))
    ranged = ranged.drop("_key").withColumn("_range", F.col("_range").cast("int"))
    counts = {r["_range"]: r["n"] for r in ranged.groupBy("_range").agg(F.count("*").alias("n")).collect()}
    # Prefix sums over at most `ranges` small numbers.
    starts = itertools.accumulate([0] + [counts.get(k, 0) for k in range(len(splits) - 2)])
    local = F.row_number().over(Window.partitionBy("_range").orderBy(order_col)) - 1
    return ranged.withColumn(out, (F.array(*map(F.lit, starts))[F.col("_range")] + local).cast("long")).drop("_range")


def assign_batches(df: DataFrame, batch_size: int, order_col: str = "msg_id") -> DataFrame:
    """Add ``seq`` (0-based rank by ``order_col``) and ``batch_id = seq div batch_size``."""
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    numbered = sequence_number(df, order_col)
    return numbered.withColumn("batch_id", F.floor(F.col("seq") / F.lit(batch_size)).cast("long"))


def rows_seen(batch_id: Column, batch_size: int, total_rows: Column) -> Column:
    """Training rows in batches 0..batch_id for fixed-size batches (the last one may be short)."""
    return F.least((batch_id + 1) * F.lit(batch_size), total_rows)


def running_sum_before(
    df: DataFrame, order_col: str, value_col: str, out: str, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Add ``out``: the sum of ``value_col`` over rows with a smaller numeric ``order_col`` (unique per row).

    Like ``sequence_number`` this avoids an unpartitioned window: rows are cut
    into equal-width ranges of the key, summed locally, and shifted by the
    totals of the ranges before them.
    """
    stats = df.agg(F.count("*").alias("n"), F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if not n:
        return df.withColumn(out, F.lit(0).cast("long"))
    ranges = max(1, -(-n // rows_per_range))
    span = float(hi - lo)
    if ranges == 1 or span <= 0:
        rng = F.lit(0)
    else:
        rng = F.least(F.floor((F.col(order_col) - F.lit(lo)) / F.lit(span / ranges)), F.lit(ranges - 1))
    ranged = df.withColumn("_range", rng.cast("long"))
    totals = sorted(
        (r["_range"], r["t"] or 0) for r in ranged.groupBy("_range").agg(F.sum(value_col).alias("t")).collect()
    )
    starts = dict(zip([r for r, _ in totals], itertools.accumulate([0] + [t for _, t in totals[:-1]])))
    offset = F.create_map(*[x for r, s in starts.items() for x in (F.lit(r), F.lit(s))])
    local = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    return ranged.withColumn(out, offset[F.col("_range")] + F.coalesce(local, F.lit(0))).drop("_range")


def grouped_running_sum(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_cols: list[str],
    width: int = 100_000,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``{v}_sum`` per value column: the running sum within each group in ``order_col`` order.

    ``order_col`` is an integer key (unique within a group).  A group is cut
    into blocks of ``width`` consecutive key values: each block is summed on
    its own (one task per block, however large the group), the block totals -
    one small row per block - get their own running sum, and each row adds its
    block's offset.  No task ever holds a whole group.
    """
    frame_end = 0 if inclusive else -1
    span = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    if span["lo"] is None or span["hi"] - span["lo"] < width:
        # Every group fits in one block: one window per group, holding at most ``width`` rows.
        w = Window.partitionBy(*group_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, frame_end)
        return df.select("*", *[F.coalesce(F.sum(v).over(w), F.lit(0)).alias(f"{v}_sum") for v in value_cols])
    block = F.floor(F.col(order_col) / F.lit(width)).cast("long")
    blocked = df.withColumn("_block", block)
    totals = blocked.groupBy(*group_cols, "_block").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_block", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in value_cols]
    )
    local = Window.partitionBy(*group_cols, "_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, frame_end)
    summed = blocked.select(
        "*", *[F.coalesce(F.sum(v).over(local), F.lit(0)).alias(f"_l_{v}") for v in value_cols]
    )
    joined = summed.join(offsets, [*group_cols, "_block"])
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_o_{v}") + F.col(f"_l_{v}")).alias(f"{v}_sum") for v in value_cols],
    )
