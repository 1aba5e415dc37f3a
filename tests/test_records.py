import json
from collections import Counter

from pyspark.sql import functions as F

from mailsieve.operators.batching import assign_batches, sequence_number
from mailsieve.sources import run_logs, wire


def test_sequence_number_over_many_ranges(spark):
    ids = [3, 7, 8, 20, 21, 22, 50, 51, 90, 1000, 1001, 5000]
    df = spark.createDataFrame([(i,) for i in ids], "msg_id long")
    got = {r.msg_id: r.seq for r in sequence_number(df, "msg_id", rows_per_range=2).collect()}
    assert got == {i: n for n, i in enumerate(ids)}


def test_numbering_spreads_crowded_keys_over_tasks(spark):
    # Nearly all keys lie close together, and one lies far away.
    ids = spark.range(100_000).union(spark.range(10**12, 10**12 + 1)).toDF("msg_id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = sequence_number(ids, "msg_id").withColumn("task", F.spark_partition_id())
        rows = numbered.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert all(r.seq == min(r.msg_id, 100_000) for r in rows)
    assert max(Counter(r.task for r in rows).values()) < 70_000


def test_batches_of_long_rows_are_made_by_many_tasks(spark):
    rows = spark.range(60_000).select(F.col("id").alias("msg_id"), F.array_repeat("id", 5).alias("features"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        made = assign_batches(rows, 100).select("msg_id", "batch_id", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert all(r.batch_id == r.msg_id // 100 for r in made)
    assert len({r.task for r in made}) > 1


def test_wire_parse_and_split(spark):
    # Made-up protocol lines for the test.
    rows = [(1, "subj;body;spam"), (2, "a;;b;"), (3, "s;b1;b2;HAM "), (4, "only;two"), (5, "")]
    df = spark.createDataFrame(rows, "line_id long, value string").withColumn("received_at", F.current_timestamp())
    parsed, rejects = wire.parse(df)
    got = {r.line_id: (r.subject, r.message, r.raw_label, r.label) for r in parsed.collect()}
    assert got[1] == ("subj", "body", "spam", 1)
    assert got[2] == ("a", ";b", "", None)
    assert got[3] == ("s", "b1;b2", "HAM ", 0)
    assert sorted(r.line_id for r in rejects.collect()) == [4, 5]
    pieces = df.select("line_id", F.posexplode(wire.pieces(F.col("value"))).alias("pos", "piece"))
    by_line = {}
    for r in pieces.collect():
        by_line.setdefault(r.line_id, []).append((r.pos, r.piece))
    assert [p for _, p in sorted(by_line[2])] == ["a", "", "b", ""]
    assert [p for _, p in sorted(by_line[5])] == [""]
    for line_id, value in rows:
        assert ";".join(p for _, p in sorted(by_line[line_id])) == value


def test_score_log_parsing(spark):
    # Made-up log lines for the test.
    lines = ["loss=hinge batch=100", "SGDClassifier()", "0.5\r", "", "nan", "SCORE 0.75", "  -1e-3 ", "Accuracy: 0.9", "[[1 2]", " [3 4]]", ".5"]
    df = spark.createDataFrame(
        [(i, 1, "f.txt", i + 1, line) for i, line in enumerate(lines)],
        "log_line_id long, run_id int, file_name string, line_no int, line string",
    )
    got = [(r.point, r.score) for r in run_logs.parse_scores(df).orderBy("point").collect()]
    assert got == [(1, 0.5), (2, None), (3, 0.75), (4, -0.001), (5, 0.5)]


def test_grouped_running_sum_blocks(spark):
    from mailsieve.operators.batching import grouped_running_sum

    rows = [(g, i, (i * 7 + ord(g)) % 5) for g in ("a", "b") for i in range(0, 40, 3)]
    df = spark.createDataFrame(rows, "g string, k long, v long")
    for width in (4, 1000):
        got = {(r.g, r.k): r.v_sum for r in grouped_running_sum(df, ["g"], "k", ["v"], width=width).collect()}
        for g, k, _ in rows:
            assert got[(g, k)] == sum(v for gg, kk, v in rows if gg == g and kk <= k)


def test_score_logs_from_files(spark, tmp_path):
    # Made-up log files for the test: one bare, one with a header and CRLF endings.
    (tmp_path / "nb_100_r1.txt").write_text("0.5\n0.75\nnan\n0.8\n")
    (tmp_path / "pa_100_r2.txt").write_bytes(b"loss settings\r\nPassiveAggressive()\r\nSCORE 0.9\r\n\r\n0.95\r\n")
    lines = run_logs.read_log_files(spark, str(tmp_path / "*.txt"), run_id=1)
    got = {}
    for r in run_logs.parse_scores(lines).collect():
        got.setdefault(r.file_name, []).append((r.point, r.score))
    assert sorted(got["nb_100_r1.txt"]) == [(1, 0.5), (2, 0.75), (3, None), (4, 0.8)]
    assert sorted(got["pa_100_r2.txt"]) == [(1, 0.9), (2, 0.95)]
