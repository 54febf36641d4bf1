"""Cutting a plan's lineage so that a lost executor costs no recomputation."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import run_dir, work_dir


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Removes the shuffle files of each query that ends inside."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the session's shared checkpoint folder.

    The shuffle files it was computed from are removed at once: nothing reads them
    again, and a job of many steps would otherwise fill the executors' disks.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_dir(spark))
    with _shuffles_removed(spark):
        return df.select("*").checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like :func:`saved`, but as a compressed Parquet table, for results about as large as the input."""
    path = run_dir(df.sparkSession, "steps")
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
