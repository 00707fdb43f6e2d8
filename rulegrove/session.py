"""Session-level helpers: the shared work folder and materialised
tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_RUN_ID = uuid.uuid4().hex[:12]


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables and state snapshots are written below it, so that a
    lost executor never takes the only copy of a level with it.  A local-mode
    session without a checkpoint folder gets a fresh one of its own; a cluster
    session without one is an error, since a machine-local folder is not
    visible to the other nodes.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rulegrove-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder on the shared "
        "file system before running rulegrove jobs on a cluster"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the work root for one intermediate table."""
    return f"{work_root(spark)}/rulegrove-{_RUN_ID}/{name}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    This cuts the lineage of iterative jobs (one level of mining depends on
    the previous one), so a lost executor recomputes at most one step, and it
    gives adaptive execution exact sizes for the next step.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for the files a job writes as its visible output."""
    return scratch_path(spark, name)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
