"""Session helpers: the shared work folder and reproducible scratch paths.

Jobs that cut lineage, keep streaming checkpoints or store model versions write
below the folder named by ``spark.checkpoint.dir``.  On a cluster that folder
must be on shared storage, so it is read from the session and never invented.
Only a local-mode session without the setting gets a private folder, which is
what tests and single-machine runs want.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the shared work folder of this session, creating a local one only in local mode."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # getCheckpointDir() points at a per-application sub-folder; keep its parent.
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running mailsieve jobs"
        )
    local = tempfile.mkdtemp(prefix="mailsieve-")
    sc.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the work folder for one job's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder so lost executors recompute nothing upstream."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str, folders: tuple[str, ...] = ()) -> DataFrame:
    """``df`` as a table in the work folder: computed once, however often it is read.

    Its last columns may be ``folders``: a filter on them then reads only what it needs.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
