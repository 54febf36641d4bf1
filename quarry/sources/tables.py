"""Access to the Parquet tables a job reads, and to the shared work folder.

Tables live as ``<tables_dir>/<name>.parquet``. Reading through
``spark.read.parquet`` keeps column pruning and filter pushdown available to
every job: each job selects only the columns it needs, and Catalyst pushes
scalar predicates into the scan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` under ``tables_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written collections and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``, or else the checkpoint folder
    set on the context, or else the warehouse, which all executors share too.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under :func:`work_dir` for one run of ``job``."""
    return f"{work_dir(spark)}/quarry/{job}/{uuid.uuid4().hex}"
