from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from mailsieve.sources.model_store import ModelStore


def state(spark, first: int, last: int, weight: float) -> DataFrame:
    return spark.range(first, last).select(F.col("id").alias("batch_id"), F.lit(weight).alias("weight"))


def weights(store: ModelStore) -> dict:
    return {r.batch_id: r.weight for r in store.read_all("nb").collect()}


def test_a_version_written_again_replaces_the_old_one(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    assert store.newest("nb") is None and store.read_latest("nb") is None and store.versions("nb").count() == 0
    store.write_versions("nb", state(spark, 0, 500, 1.0), "batch_id")
    store.write_versions("nb", state(spark, 499, 501, 2.0), "batch_id")
    assert weights(store) == {k: 1.0 if k < 499 else 2.0 for k in range(501)}
    assert store.latest_version("nb", below=499) == 498 and store.read_version("nb", 499).first().weight == 2.0
    assert len(list(Path(tmp_path).rglob("part-*.parquet"))) < 20


def test_a_crash_before_the_marker_leaves_the_old_version(spark, tmp_path, monkeypatch):
    store = ModelStore(spark, str(tmp_path))
    store.write_versions("nb", state(spark, 0, 3, 1.0), "batch_id")
    write = DataFrameWriter.parquet

    def crash(self, path, *args, **kwargs):
        if path.endswith("/versions"):
            raise OSError("lost")
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", crash)
    with pytest.raises(OSError):
        store.write_versions("nb", state(spark, 2, 4, 2.0), "batch_id")
    monkeypatch.undo()
    assert weights(store) == {0: 1.0, 1: 1.0, 2: 1.0} and store.latest_version("nb") == 2
    store.write_versions("nb", state(spark, 2, 4, 3.0), "batch_id")
    assert weights(store) == {0: 1.0, 1: 1.0, 2: 3.0, 3: 3.0}


def test_rows_seen_can_come_with_the_state(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    state = spark.createDataFrame([(0, 0, 10), (0, 1, 10), (1, 0, 15)], "version long, cluster int, rows_seen long")
    store.write_versions("kmeans", state)
    assert {r.version: r.rows_seen for r in store.versions("kmeans").collect()} == {0: 10, 1: 15}
