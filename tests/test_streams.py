import os
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from mailsieve.plans.wire import WIRE_SCHEMA, running_word_counts
from mailsieve.sources import wire
from mailsieve.streaming.words import TopWordsSketch


def _split_into_files(spark, table_path, key, out_dir, parts):
    """Write a table as several Parquet files of consecutive keys, the way files land over time."""
    df = spark.read.parquet(table_path)
    ids = sorted(r[key] for r in df.select(key).collect())
    step = -(-len(ids) // parts)
    names = []
    for i in range(0, len(ids), step):
        chunk = df.filter(F.col(key).between(ids[i], ids[min(i + step, len(ids)) - 1])).coalesce(1)
        tmp = f"{out_dir}/_tmp{i}"
        chunk.write.parquet(tmp)
        src = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
        names.append(f"part-{i:06d}.parquet")
        shutil.copy(f"{tmp}/{src}", f"{out_dir}/{names[-1]}")
    return names


def _exact_word_counts(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/wire_lines.parquet")
    return Counter(w for r in lines.select(wire.words(F.col("value")).alias("w")).collect() for w in r.w)


@pytest.mark.parametrize("k", [50, 2000])
def test_frequent_words_error_bounds(spark, sf001, k):
    exact = _exact_word_counts(spark, sf001)
    total = sum(exact.values())
    base = tempfile.mkdtemp(prefix="top-")
    sketch = TopWordsSketch(spark, f"{base}/sketch", k)
    lines = spark.read.parquet(f"{sf001}/wire_lines.parquet").orderBy("line_id").collect()
    chunk = 60
    for epoch, i in enumerate(range(0, len(lines), chunk)):
        part = spark.createDataFrame(lines[i : i + chunk], WIRE_SCHEMA)
        sketch(part, epoch)
    # A replayed epoch leaves the summary unchanged.
    sketch(spark.createDataFrame(lines[(epoch) * chunk :], WIRE_SCHEMA), epoch)
    got = {r.word: r.n_est for r in sketch.frequent(0.005).collect()}
    slack = total / (k + 1)
    for w, n in exact.items():
        if n >= 0.005 * total:
            assert w in got
    for w, est in got.items():
        assert exact[w] <= est <= exact[w] + slack
        assert exact[w] >= 0.0025 * total or k < 400
