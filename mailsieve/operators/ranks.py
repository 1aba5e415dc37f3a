"""Find the value at a rank of a distributed column without sorting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1000


def largest_at(df: DataFrame, column: str, ranks: list[int], bins: int = BINS) -> list[float]:
    """The values of ``column`` (finite doubles) at ``ranks``: 1 is the largest, the number of values the smallest.

    Values are counted in bins of equal width.  The bin that holds the rank is cut into bins again, until all its values
    are the same.  A pass moves no row, only ``bins`` counts for each rank.  Nulls take no part.
    """
    rows = df.select(F.col(column).cast("double").alias("value")).filter("value is not null")
    whole = rows.agg(F.min("value").alias("low"), F.max("value").alias("high"), F.count("*").alias("n")).first()
    if any(not 1 <= rank <= whole["n"] for rank in ranks):
        raise ValueError(f"ranks must lie between 1 and {whole['n']}")
    spans = [(whole["low"], whole["high"], rank) for rank in ranks]
    while any(low < high for low, high, _ in spans):
        places = F.array(*(
            F.when(
                F.col("value").between(low, high),
                F.struct(F.lit(k).alias("span"), F.least(F.lit(bins - 1), F.floor((F.col("value") - low) / (high - low) * bins)).alias("bin")),
            )
            for k, (low, high, _) in enumerate(spans) if low < high
        ))
        counted = rows.select("value", F.explode(places).alias("place")).filter("place is not null").groupBy("place.span", "place.bin")
        counts = counted.agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()
        for row in sorted(counts, key=lambda r: r["bin"], reverse=True):
            low, high, rank = spans[row["span"]]
            if rank > row["n"]:
                spans[row["span"]] = low, high, rank - row["n"]
            elif rank > 0:
                spans[row["span"]] = row["low"], row["high"], -rank  # found: lower bins don't matter
        spans = [(low, high, abs(rank)) for low, high, rank in spans]
    return [low for low, _, _ in spans]
