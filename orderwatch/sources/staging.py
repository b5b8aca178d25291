"""Materialising intermediate results in the cluster's shared checkpoint folder.

A staged result is written as Parquet and read back, which cuts its lineage: a lost executor
then re-reads files instead of recomputing the detector. The folder comes from the session's
``spark.checkpoint.dir`` (or the context's checkpoint directory), so every executor sees it.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Folders written by ``stage`` in this process, by the table that reads them.
_STAGED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir; fails when none is configured."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own scratch folder
        # serves every task there.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderwatch-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "orderwatch stages results under spark.checkpoint.dir; set it to a folder "
            "shared by all executors (or call SparkContext.setCheckpointDir)")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder for one run's outputs."""
    return f"{shared_folder(spark)}/orderwatch/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str, view: bool = True) -> DataFrame:
    """Write df once to a fresh folder, read it back and expose it as temp view ``name``.

    Replaces any earlier view of that name, so a rerun sees only its own rows.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"stage-{name}")
    df.write.mode("errorifexists").parquet(path)
    staged = spark.read.parquet(path)
    _STAGED[staged] = path
    if view:
        staged.createOrReplaceTempView(name)
    return staged


def discard(*staged: DataFrame) -> None:
    """Delete the copies that ``stage`` wrote for these tables, which nothing may read any more.

    Tables that ``stage`` didn't return are left alone.
    """
    for df in staged:
        path = _STAGED.pop(df, None)
        if path is not None:
            delete_folder(df.sparkSession, path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this library wrote in the same run, wherever Spark can reach it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
