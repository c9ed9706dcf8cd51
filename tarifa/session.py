"""Session-level locations shared by all jobs."""

from __future__ import annotations

import tempfile
import time
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by all executors.

    A local session without one gets a temporary folder; a cluster session
    without one is an error, since a machine-local folder would not be
    visible to executors on other hosts.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarifa-checkpoints-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder for one run of a job."""
    return f"{shared_root(spark)}/tarifa-work/{label}-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows known to the driver as a DataFrame that is part of the plan, so no task starts Python to read them."""
    names = [part.split()[0] for part in schema.split(", ")]
    columns = [pa.array(values) for values in zip(*rows, strict=True)] or [pa.nulls(0)] * len(names)
    return spark.createDataFrame(pa.table(columns, names), schema)


def materialize(df: DataFrame, label: str = "materialized") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back, cutting its lineage.

    Used where several steps read one expensive intermediate: it is computed
    once, and a lost executor re-reads the files instead of recomputing.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
