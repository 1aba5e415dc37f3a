"""Versioned model store: every write is a table of its own, which may hold many versions.

Layout below the store root::

    {root}/{model}/state/attempt=A/part-*.parquet  state rows of the versions that attempt A wrote
    {root}/{model}/versions/part-*.parquet         markers: version, rows_seen, settings, attempt

A version becomes visible only once its marker exists, and markers are
written after the state.  Each write goes to a folder of its own and changes no
earlier one.  So a version can be written again, e.g. when a streaming batch is
replayed after a failure: until the new marker is there, readers get the old
state, and a write that fails half-way leaves nothing that they see.  Readers
take the newest version, or a named one, and refuse a version whose feature
settings differ from what they expect.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from mailsieve.session import scratch_path

VERSION = "version"


class SettingsMismatch(ValueError):
    """A stored model was built with other feature settings than the caller uses."""


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession, name: str) -> "ModelStore":
        """A new store for one job, in a fresh folder below the session's shared work folder.

        Jobs that must resume from earlier versions open their store by path instead.
        """
        return cls(spark, scratch_path(spark, f"model-store-{name}"))

    def _state_path(self, model: str) -> str:
        return f"{self.root}/{model}/state"

    def _versions_path(self, model: str) -> str:
        return f"{self.root}/{model}/versions"

    def write_versions(
        self,
        model: str,
        state: DataFrame,
        version_col: str = VERSION,
        settings: dict | None = None,
        rows_seen: DataFrame | None = None,
    ) -> None:
        """Write ``state`` (any number of versions, keyed by ``version_col``) and mark them complete.

        ``rows_seen`` gives ``(version, rows_seen)`` for every version written; without it they
        are read off the state as it was written, which may have a column ``rows_seen``.
        """
        attempt = f"run-{uuid.uuid4().hex}"  # never read as a number
        path = f"{self._state_path(model)}/attempt={attempt}"
        state = state.withColumn(version_col, F.col(version_col).cast("long")).withColumnRenamed(version_col, VERSION)
        # As few files as the size allows, each with the versions in order, so that readers skip most row groups.
        state.hint("rebalance", F.col(VERSION)).sortWithinPartitions(VERSION).write.parquet(path)
        if rows_seen is not None:
            versions = rows_seen.withColumnRenamed(version_col, VERSION)
        else:
            stored = self.spark.read.parquet(path)
            seen = F.max("rows_seen") if "rows_seen" in stored.columns else F.lit(None)
            versions = stored.groupBy(VERSION).agg(seen.alias("rows_seen"))
        # Markers are appended as one small file per write; readers keep the newest marker of a version.
        marker = versions.repartition(1).select(
            F.col(VERSION).cast("long").alias(VERSION),
            F.col("rows_seen").cast("long").alias("rows_seen"),
            F.lit(json.dumps(settings or {}, sort_keys=True)).alias("settings"),
            F.lit(attempt).alias("attempt"),
            F.lit(True).alias("complete"),
            F.current_timestamp().alias("written_at"),
        )
        marker.write.mode("append").parquet(self._versions_path(model))

    def has_versions(self, model: str) -> bool:
        """Whether any version marker of ``model`` was ever written (a file-system check, no Spark job)."""
        return self._exists(self._versions_path(model))

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))

    def versions(self, model: str) -> DataFrame:
        """Complete versions of ``model``: ``version, rows_seen, settings, attempt, complete`` (newest marker of each)."""
        found = ["rows_seen", "settings", "attempt", "complete"]
        try:
            markers = self.spark.read.parquet(self._versions_path(model))
        except AnalysisException:
            return self.spark.createDataFrame([], "version long, rows_seen long, settings string, attempt string, complete boolean")
        newest = markers.filter("complete").groupBy(VERSION).agg(F.max_by(F.struct(*found), "written_at").alias("m"))
        return newest.select(VERSION, *(f"m.{name}" for name in found))

    def newest(self, model: str, below: int | None = None, settings: dict | None = None) -> Row | None:
        """The newest complete version (optionally below ``below``); checks its settings against ``settings``."""
        if not self.has_versions(model):
            return None
        versions = self.versions(model)
        row = (versions if below is None else versions.filter(F.col(VERSION) < below)).orderBy(F.desc(VERSION)).first()
        if row is not None and settings is not None:
            self.check_settings(json.loads(row["settings"]), settings)
        return row

    def latest_version(self, model: str, below: int | None = None, settings: dict | None = None) -> int | None:
        row = self.newest(model, below, settings)
        return None if row is None else int(row[VERSION])

    @staticmethod
    def check_settings(stored: dict, expected: dict) -> None:
        for key, value in expected.items():
            if key in stored and stored[key] != value:
                raise SettingsMismatch(f"stored model has {key}={stored[key]!r}, expected {value!r}")

    def read_state(self, model: str, found: Row) -> DataFrame:
        """State rows of the version that ``found``, a row of ``versions``, describes."""
        state = self.spark.read.parquet(f"{self._state_path(model)}/attempt={found['attempt']}")
        return state.filter(F.col(VERSION) == F.lit(found[VERSION])).drop(VERSION)

    def read_version(self, model: str, version: int) -> DataFrame | None:
        row = self.versions(model).filter(F.col(VERSION) == version).first()
        return None if row is None else self.read_state(model, row)

    def read_latest(self, model: str, below: int | None = None, settings: dict | None = None) -> DataFrame | None:
        row = self.newest(model, below, settings)
        return None if row is None else self.read_state(model, row)

    def read_all(self, model: str, version_col: str = "batch_id") -> DataFrame:
        """State rows of every complete version, with the version as ``version_col``."""
        state = self.spark.read.parquet(self._state_path(model))
        done = self.versions(model).select(VERSION, "attempt")
        return state.join(done, [VERSION, "attempt"], "left_semi").drop("attempt").withColumnRenamed(VERSION, version_col)

    def read_between(self, model: str, first: int, last: int) -> DataFrame:
        """State rows of the complete versions from ``first`` to ``last``; reads only the writes that hold them."""
        done = self.versions(model).filter(F.col(VERSION).between(first, last)).select(VERSION, "attempt")
        attempts = [row["attempt"] for row in done.select("attempt").distinct().collect()]
        state = self.spark.read.parquet(self._state_path(model)).filter(F.col("attempt").isin(attempts) & F.col(VERSION).between(first, last))
        return state.join(done, [VERSION, "attempt"], "left_semi").drop("attempt")
